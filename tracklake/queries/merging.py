"""Queries that set up the warehouse and merge staging into the star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions.clock import timestamp_literal
from tracklake.operators.combine import union_all
from tracklake.plans import catalog, flows, load, star
from tracklake.schema import (
    ALBUM,
    ARTIST,
    FACT_SONGS,
    RAW_FILES,
    SONG,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Entity,
)
from tracklake.sources.scratch import materialize
from tracklake.sources.warehouse import Warehouse

_FACT_COLUMNS_WITH_NAMES = [
    *FACT_SONGS.columns,
    "song_name",
    "album_name",
    "artist_name",
]
_SUMMARY_METRICS_SQL = """
    SELECT 'most_popular_artists' AS report, artist_name AS label, total_popularity::DOUBLE AS value
    FROM reports.most_popular_artists
    UNION ALL
    SELECT 'artists_by_total_duration', artist_name, total_duration_ms FROM reports.artists_by_total_duration
    UNION ALL
    SELECT 'popularity_by_release_year', release_year::STRING, average_popularity
    FROM reports.popularity_by_release_year
"""


def setup_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create or replace the staging and analytics tables from `data_dir`, and profile their columns."""
    source = Warehouse(spark, data_dir)
    catalog.initialize_warehouse(source.branch(location=location), source)
    return catalog.profile_tables(spark)


def merge_dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the album dimension with the latest staged values of each album, and return it."""
    return _merge_and_read_dimension(spark, data_dir, ALBUM)


def merge_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the artist dimension with the latest staged values of each artist, and return it."""
    return _merge_and_read_dimension(spark, data_dir, ARTIST)


def merge_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the song dimension with the latest staged values of each song, and return it."""
    return _merge_and_read_dimension(spark, data_dir, SONG)


def merge_fact_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the earliest staged row for each new (song, album, artist) key, and return the fact table."""
    branch = Warehouse(spark, data_dir).branch(STAGING_SONGS, FACT_SONGS)
    star.merge_facts(branch)
    return branch.read(FACT_SONGS)


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into albums, artists, songs and facts in that order, and return the denormalized facts."""
    branch = Warehouse(spark, data_dir).branch(*WAREHOUSE_TABLES)
    star.refresh_star(branch)
    return star.denormalize_star(branch)


def live_sql_reports(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 19, 4)
) -> DataFrame:
    """Query three report views initially, after merging rows loaded before `cutoff`, and after merging the rest."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(*STAR_TABLES)
    catalog.register_tables(branch)
    results = [materialize(spark.sql(_SUMMARY_METRICS_SQL))]
    is_before_cutoff = F.col("loaded_at") < timestamp_literal(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        run_concurrently(
            spark,
            *(
                partial(
                    branch.table(spec).append, source.read(spec).filter(batch_filter)
                )
                for spec in STAGING_TABLES
            )
        )
        results.append(
            materialize(flows.refresh_and_query(branch, _SUMMARY_METRICS_SQL))
        )
    return union_all(
        df.select(F.lit(refresh_round).alias("refresh_round"), "*")
        for refresh_round, df in enumerate(results)
    )


def rebuild_star_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 2, 19)
) -> DataFrame:
    """Rebuild a point-in-time star schema using only the staging rows loaded before `as_of`."""
    source = Warehouse(spark, data_dir)
    branch = source.branch()
    star.rebuild_star(source, branch, as_of)
    return star.denormalize_star(branch).select(_FACT_COLUMNS_WITH_NAMES)


def csv_to_artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new CSV files, refresh the star schema, and report song counts and popularity by artist name."""
    source = Warehouse(spark, data_dir)
    return flows.load_refresh_and_report(
        source.csv_store(), source.branch(load.LOAD_HISTORY, *WAREHOUSE_TABLES)
    )


def snapshots_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending snapshots into the star schema via CSV files and empty staging, and return the denormalized facts."""
    branch = Warehouse(spark, data_dir).branch(RAW_FILES, *STAR_TABLES)
    flows.run_pipeline(branch.raw_store(), branch.csv_store(), branch)
    return star.denormalize_star(branch).select(_FACT_COLUMNS_WITH_NAMES)


def _merge_and_read_dimension(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    branch = Warehouse(spark, data_dir).branch(entity.staging, entity.dimension)
    star.merge_dimension(branch, entity)
    return branch.read(entity.dimension)
