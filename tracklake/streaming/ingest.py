"""Streaming file ingestion: transform snapshots into CSV files, and load CSV files into staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.paths import archive_path, is_pending
from tracklake.operators.flatten import flatten_documents
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.plans.load import include_related_file_parts, load_batch
from tracklake.plans.transform import (
    build_csv_files,
    archive_or_quarantine,
    quarantine_rejects,
)
from tracklake.schema import (
    ENTITIES,
    LONG,
    STANDARD_FORMAT,
    STRING,
    SnapshotFormat,
    TableSpec,
    build_struct,
)
from tracklake.sources.file_store import FileStore
from tracklake.sources.scratch import spooled
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    Pace,
    start_foreach_batch,
)

TRANSFORM_LOG = TableSpec(
    "transform_log",
    build_struct(
        file_path=STRING,
        status=STRING,
        song_rows=LONG,
        album_rows=LONG,
        artist_rows=LONG,
        broken_items=LONG,
        archive_path=STRING,
    ),
    ("file_path",),
)


def start_transform(
    raw: FileStore,
    csv: FileStore,
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    form: SnapshotFormat = STANDARD_FORMAT,
) -> StreamingQuery:
    """Transform each incoming snapshot into three CSV files, record it in `transform_log`, then archive it."""

    def transform_files(files_df: DataFrame, tag: str) -> None:
        # Archiving adds files to the store, so every batch is followed by one with no pending files.
        if files_df.isEmpty():
            return
        with spooled(
            flatten_documents(
                deduplicate_by_max(files_df, ["file_path"], ["revision"]), form
            )
        ) as documents_df:
            quarantine_rejects(documents_df, warehouse, tag)
            csv.put(build_csv_files(documents_df, F.col("arrived_at"), form), tag)
            warehouse.table(TRANSFORM_LOG).upsert(_build_log_entries(documents_df), tag)
            archive_or_quarantine(documents_df, raw, tag)

    return _start_file_stream(
        raw,
        is_pending(F.col("file_path"), form),
        warehouse,
        "transform",
        pace,
        transform_files,
    )


def start_load(
    csv: FileStore, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Load each incoming CSV file into its staging table exactly once, and record every path in `load_history`."""

    def load_files(files_df: DataFrame, tag: str) -> None:
        load_batch(
            include_related_file_parts(csv, files_df) if pace.max_files else files_df,
            warehouse,
            tag,
        )

    return _start_file_stream(csv, F.lit(True), warehouse, "load", pace, load_files)


def _start_file_stream(
    store: FileStore,
    file_filter: Column,
    warehouse: Warehouse,
    name: str,
    pace: Pace,
    handler: BatchHandler,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, tag: str) -> None:
        for sub_batch in store.deliveries(batch_df, tag, file_filter, pace.max_files):
            handler(*sub_batch)

    return start_foreach_batch(
        store.stream(file_filter, pace.max_files), warehouse, name, pace, process_batch
    )


def _build_log_entries(documents_df: DataFrame) -> DataFrame:
    is_readable = F.col("readable")
    return documents_df.select(
        "file_path",
        F.when(is_readable, "transformed").otherwise("unreadable").alias("status"),
        *(
            F.array_size(entity.name).alias(f"{entity.name}_rows")
            for entity in ENTITIES
        ),
        F.when(is_readable, F.array_size("rejects")).otherwise(0).alias("broken_items"),
        F.when(is_readable, archive_path(F.col("file_path"))).alias("archive_path"),
    )
