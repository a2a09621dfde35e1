"""Data quality audits of the declared constraints, and warehouse maintenance jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.combine import union_all
from tracklake.plans import audits, backlog, expiry, monitoring, upkeep
from tracklake.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    ENTITIES,
    FACT_SONGS,
    LINEAGE_FIELDS,
    PLAYLIST_SNAPSHOTS,
    SONG,
    STAGING_ARTISTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from tracklake.sources.warehouse import Warehouse, read_tables


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in each table's declared primary key (its first column)."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            spec, audits.find_duplicate_keys(warehouse.read(spec), spec.columns[0])
        )
        for spec in WAREHOUSE_TABLES
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in staged songs and facts with no matching album, artist or song."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        audits.find_orphan_keys(
            warehouse.read(child), warehouse.read(parent), column
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(column).alias("column_name"),
            "missing_id",
            F.lit(parent.name).alias("parent_table"),
            "row_count",
        )
        for child, column, parent in audits.FOREIGN_KEYS
    )


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files with null ids that would violate the star schema's NOT NULL constraints."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            spec, audits.count_nulls_by_file(warehouse.read(spec), columns)
        )
        for spec, columns in audits.REQUIRED_COLUMNS
    )


def audit_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their declared column length in the staging and star schema tables."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            spec, audits.find_length_violations(warehouse.read(spec).drop("src_file"))
        )
        for spec in WAREHOUSE_TABLES
    )


def staging_null_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily null rate of each staging column and flag spikes."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            entity.staging,
            monitoring.compute_null_trend(warehouse.read(entity.staging), entity),
        )
        for entity in ENTITIES
    )


def backlog_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog and its age at the landing, transform, load and merge stages."""
    warehouse = Warehouse(spark, data_dir)
    return backlog.summarize_backlog(
        warehouse.read(PLAYLIST_SNAPSHOTS),
        warehouse.raw_store(),
        warehouse.csv_store(),
        warehouse,
    )


def dimension_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ids the next refresh will insert into each dimension and which columns it will update."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            entity.dimension,
            upkeep.get_pending_changes(
                warehouse.read(entity.staging), warehouse.read(entity.dimension), entity
            ),
        )
        for entity in ENTITIES
    )


def stale_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose popularity or duration, fixed at insert time, no longer matches staging."""
    return upkeep.find_stale_facts(
        *read_tables(spark, data_dir, FACT_SONGS, STAGING_SONGS)
    )


def backfill_missing_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the artists referenced by facts but missing from the dimension."""
    warehouse = Warehouse(spark, data_dir)
    branch = warehouse.branch(FACT_SONGS, DIM_ARTISTS, STAGING_ARTISTS)
    return upkeep.backfill_artists(branch, warehouse.read(PLAYLIST_SNAPSHOTS))


def compact_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the song staging table with identical rows deduplicated."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.branch().publish(
        "compacted_songs", upkeep.compacted_songs(warehouse.read(STAGING_SONGS))
    )


def expire_staging_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 26)
) -> DataFrame:
    """Archive old staging rows that no merge needs to history tables, and return the retained rows."""
    branch = Warehouse(spark, data_dir).branch(*STAGING_TABLES)
    expiry.expire_staging(branch, cutoff)
    song_columns = ["album_id", "artist_id", "popularity"]
    retained_df = union_all(
        _with_table_name(entity.staging, branch.read(entity.staging)).select(
            "table_name",
            F.col(entity.id_column).alias("record_id"),
            F.col(entity.name_column).alias("record_name"),
            *(song_columns if entity == SONG else []),
            *LINEAGE_FIELDS.names,
        )
        for entity in ENTITIES
    )
    return retained_df.select(
        "table_name", "record_id", "record_name", *song_columns, *LINEAGE_FIELDS.names
    )


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group song ids that are different releases of the same recording."""
    return upkeep.find_duplicate_recordings(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_SONGS)
    )


def _with_table_name(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(F.lit(spec.name).alias("table_name"), "*")
