"""Queries for loading CSV files into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.paths import current_path_timestamp
from tracklake.operators.combine import union_all
from tracklake.operators.csv_checks import (
    consolidate_file_parts,
    bad_records,
    validate_files,
    get_first_arrivals,
    filter_by_entity_prefix,
)
from tracklake.plans import load, monitoring
from tracklake.schema import (
    ALBUM,
    ARTIST,
    ENTITIES,
    LINEAGE_FIELDS,
    SONG,
    STAGING_SONGS,
    STAGING_TABLES,
    Entity,
)
from tracklake.sources.csv_folder import read_csv, write_csv
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming import ingest
from tracklake.streaming.runner import await_all


def load_staging_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new album file atomically and only once, and return the staged rows."""
    return _load_entity(spark, data_dir, ALBUM)


def load_staging_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new artist file atomically and only once, and return the staged rows."""
    return _load_entity(spark, data_dir, ARTIST)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new song file atomically and only once, and return the staged rows."""
    return _load_entity(spark, data_dir, SONG)


def auto_ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into the three staging tables as they arrive, and return the load history."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(load.LOAD_HISTORY)
    await_all(ingest.start_load(source.csv_store(), branch))
    return branch.read(load.LOAD_HISTORY).select(load.LOAD_RESULT_SCHEMA.names)


def recover_rejected_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the valid records from song files that the loader rejects."""
    source = Warehouse(spark, data_dir)
    branch = source.branch(load.LOAD_HISTORY, load.BAD_RECORDS)
    load.recover_rejected(source.csv_store(), branch, SONG)
    return branch.read(STAGING_SONGS).drop("loaded_at")


def csv_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bad record in the CSV files with its position, reason and column."""
    return bad_records(_get_validated_files(spark, data_dir)).drop("record_text")


def csv_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all three CSV files of each transform run arrived and can be loaded."""
    return monitoring.check_run_completeness(_get_validated_files(spark, data_dir))


def export_songs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged songs as interchange CSV files, and read them back."""
    output_dir = new_scratch_path(spark, "export")
    run_timestamp = current_path_timestamp()
    write_csv(
        Warehouse(spark, data_dir).read(STAGING_SONGS), SONG, output_dir, run_timestamp
    )
    return read_csv(spark, SONG, output_dir, [run_timestamp])


def load_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging load latency and the number of out-of-order and duplicate file loads."""
    warehouse = Warehouse(spark, data_dir)
    lineage = union_all(
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"), *LINEAGE_FIELDS.names
        )
        for spec in STAGING_TABLES
    )
    return monitoring.compute_load_delays(lineage)


def _load_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    source = Warehouse(spark, data_dir)
    branch = source.branch(load.LOAD_HISTORY)
    load.load_new_files(source.csv_store(), branch, [entity])
    return branch.read(entity.staging)


def _get_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = filter_by_entity_prefix(
        Warehouse(spark, data_dir).csv_store().arrivals(), ENTITIES
    )
    return consolidate_file_parts(validate_files(get_first_arrivals(arrivals)))
