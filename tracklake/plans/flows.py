"""End-to-end pipelines. Every stage is resumable, so an interrupted pipeline can simply be rerun."""

from pyspark.sql import DataFrame

from tracklake.plans.load import load_new_files
from tracklake.plans.reports import artist_report, artist_totals
from tracklake.plans.star import refresh_star
from tracklake.plans.transform import transform_pending_per_snapshot
from tracklake.schema import DIM_ARTISTS, FACT_SONGS, STANDARD_FORMAT, SnapshotFormat
from tracklake.sources.file_store import FileStore
from tracklake.sources.warehouse import Warehouse


def load_refresh_and_report(csv_store: FileStore, warehouse: Warehouse) -> DataFrame:
    """Load new CSV files, refresh the star schema, and report songs and popularity by artist name."""
    load_new_files(csv_store, warehouse)
    refresh_star(warehouse)
    return artist_report(
        artist_totals(warehouse.read(FACT_SONGS)), warehouse.read(DIM_ARTISTS)
    )


def run_pipeline(
    raw_store: FileStore,
    csv_store: FileStore,
    warehouse: Warehouse,
    strict: bool = False,
    form: SnapshotFormat = STANDARD_FORMAT,
) -> None:
    """Transform pending snapshots to CSV, one run per snapshot, then load staging and refresh the star schema."""
    transform_pending_per_snapshot(raw_store, csv_store, warehouse, strict, form)
    load_new_files(csv_store, warehouse)
    refresh_star(warehouse)


def refresh_and_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Refresh the star schema, then run a SQL statement against the tables registered by `catalog.register_tables`."""
    refresh_star(warehouse)
    return warehouse.spark.sql(statement)
