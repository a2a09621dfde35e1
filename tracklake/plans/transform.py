"""Transform pending JSON snapshots into song, album and artist CSV files.

Each run first records its input files in a manifest. If it is interrupted, the next call resumes it
with the same files, regardless of any that arrived since, and without duplicating writes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions import paths
from tracklake.functions.clock import microsecond_interval, timestamp_literal
from tracklake.functions.csv_text import to_csv_document
from tracklake.logs import log_counts
from tracklake.operators.flatten import (
    REJECT_SCHEMA,
    flatten_documents,
    extract_batch_records,
    extract_rejects,
)
from tracklake.operators.ordered import (
    RunningAggregate,
    row_count,
    with_running_aggregates,
)
from tracklake.schema import (
    ENTITIES,
    STANDARD_FORMAT,
    STRING,
    SnapshotFormat,
    TableSpec,
    build_struct,
)
from tracklake.sources.csv_folder import write_csv
from tracklake.sources.file_store import FILE_VERSION_SCHEMA, FileStore
from tracklake.sources.runs import Run
from tracklake.sources.scratch import materialize, spooled
from tracklake.sources.table import new_tag
from tracklake.sources.warehouse import Warehouse

TRANSFORM_RUNS = TableSpec("transform_runs", FILE_VERSION_SCHEMA)
QUARANTINE = TableSpec(
    "quarantine", build_struct(build_struct(file_path=STRING), REJECT_SCHEMA)
)

_CsvWriter = Callable[[DataFrame, Run], None]


class RejectedInputError(ValueError):
    """Raised in strict mode when a batch contains an unreadable document or a malformed item."""


def transform_pending(
    raw_store: FileStore,
    output_dir: str,
    warehouse: Warehouse,
    strict: bool = False,
    form: SnapshotFormat = STANDARD_FORMAT,
) -> list[str]:
    """Transform all pending snapshots into CSV files under `output_dir` in one run, then archive them.

    Returns the timestamps of the runs that wrote files, or an empty list if nothing was pending.
    """

    def write_output(documents: DataFrame, run: Run) -> None:
        datasets = [
            (extract_batch_records(documents, entity), entity) for entity in ENTITIES
        ]
        run_concurrently(
            warehouse.spark,
            *(
                partial(write_csv, records, entity, output_dir, run.stamp)
                for records, entity in datasets
            ),
        )

    return _run_transform(raw_store, warehouse, write_output, strict, form)


def transform_pending_per_snapshot(
    raw_store: FileStore,
    csv_store: FileStore,
    warehouse: Warehouse,
    strict: bool = False,
    form: SnapshotFormat = STANDARD_FORMAT,
) -> list[str]:
    """Like `transform_pending`, but write three CSV files per snapshot, timestamped from its file name.

    The loader rejects entire files, so a bad record then affects one snapshot's file rather than the whole batch's.
    """

    def write_output(documents: DataFrame, run: Run) -> None:
        csv_store.put(
            build_csv_files(
                documents, timestamp_literal(paths.parse_timestamp(run.stamp)), form
            ),
            run.tag,
        )

    return _run_transform(raw_store, warehouse, write_output, strict, form)


def quarantine_rejects(
    documents: DataFrame,
    warehouse: Warehouse,
    tag: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the rejects from flattened documents to the quarantine table and return them.

    In strict mode, any reject then fails the batch before it has other side effects.
    """
    quarantine = warehouse.table(QUARANTINE)
    tag = tag or new_tag()
    quarantine.append(extract_rejects(documents), tag)
    rejects = quarantine.written_by(tag)
    log_counts(f"rejects of {tag}", rejects, "reason")
    if strict and (first_reject := rejects.first()):
        raise RejectedInputError(
            f"{first_reject.file_path}: {first_reject.reason}; see the table {QUARANTINE.name} for all"
        )
    return rejects


def build_csv_files(
    documents: DataFrame, written_at: Column, form: SnapshotFormat
) -> DataFrame:
    """Build the three CSV files for each readable document, as file store rows."""
    readable_documents = documents.filter("readable").withColumn(
        "arrived_at", written_at
    )
    path_columns = [F.col(name) for name in ("file_path", "arrived_at", "run_at")]
    file_structs = (
        F.struct(
            paths.document_csv_path(entity, *path_columns).alias("file_path"),
            to_csv_document(F.col(entity.name), entity.fields).alias("content"),
        )
        for entity in ENTITIES
    )
    timestamped = readable_documents.join(
        materialize(_assign_run_times(readable_documents, form)), "file_path"
    )
    return timestamped.select("arrived_at", F.inline(F.array(*file_structs)))


def archive_or_quarantine(
    documents: DataFrame, raw_store: FileStore, tag: str, archive_all: bool = False
) -> None:
    """Move only the given documents from the pending folder to the archive, or to quarantine if unreadable.

    With `archive_all`, unreadable documents are both archived and quarantined.
    """
    path = F.col("file_path")
    is_readable = F.col("readable")
    destinations = F.when(is_readable | archive_all, paths.archive_path(path)), F.when(
        ~is_readable, paths.quarantine_path(path)
    )
    raw_store.move(
        documents,
        documents.withColumn(
            "file_path", F.explode(F.array_compact(F.array(*destinations)))
        ),
        tag,
    )


def _assign_run_times(documents: DataFrame, form: SnapshotFormat) -> DataFrame:
    """Return `file_path` and `run_at`: the file name's timestamp plus a microsecond offset that preserves path order.

    If a name has no timestamp, one is derived from adjacent paths, or from the earliest arrival time if no name has
    one. Paths are range-partitioned into blocks, even within the same second, so a task processes either one block
    or one row per block.
    """
    file_name = F.substr("file_path", F.lit(len(paths.PENDING_FOLDER) + 1))
    with_stems = documents.select(
        "file_path",
        "arrived_at",
        F.left(file_name, F.lit(len(form.prefix) + 20)).alias("stem"),
    )
    sort_columns = ["stem", "file_path"]
    # Range partition boundaries are sampled, so materialize the blocks to keep them stable for all steps below.
    blocks = materialize(
        with_stems.repartitionByRange(*sort_columns).withColumn(
            "block", F.spark_partition_id()
        )
    )
    offset = microsecond_interval(F.coalesce("earlier", F.lit(0)))
    numbered = with_running_aggregates(
        blocks, [], "block", sort_columns, earlier=row_count()
    )
    numbered = materialize(
        numbered.withColumn(
            "origin", paths.extract_document_timestamp(F.col("stem"), form) - offset
        )
    )
    fallback_start = (
        numbered.groupBy("stem")
        .agg(F.max("origin").alias("origin"), F.min("arrived_at").alias("arrived_at"))
        .agg(F.coalesce(F.min("origin"), F.min("arrived_at")))
    )
    start = F.coalesce(F.greatest("origin", "before"), fallback_start.scalar())
    with_running_max = with_running_aggregates(
        numbered,
        [],
        "block",
        ["earlier"],
        before=RunningAggregate(F.max, F.col("origin")),
    )
    return with_running_max.select("file_path", (start + offset).alias("run_at"))


def _run_transform(
    raw_store: FileStore,
    warehouse: Warehouse,
    write_output: _CsvWriter,
    strict: bool,
    form: SnapshotFormat,
) -> list[str]:
    run_log = warehouse.run_log("transform")
    run_timestamps = []
    for run in run_log.due():
        manifest = _get_or_create_manifest(raw_store, warehouse, run, form)
        if not manifest.isEmpty():
            with spooled(
                flatten_documents(raw_store.fetch(manifest), form)
            ) as documents:
                try:
                    quarantine_rejects(documents, warehouse, run.tag, strict)
                except RejectedInputError:
                    # A rejected run is not resumed. Its files stay pending so that a new run picks up any fixes.
                    run_log.finish(run)
                    raise
                write_output(documents, run)
                archive_or_quarantine(documents, raw_store, run.tag, archive_all=True)
            run_timestamps.append(run.stamp)
        run_log.finish(run)
    return run_timestamps


def _get_or_create_manifest(
    raw_store: FileStore, warehouse: Warehouse, run: Run, form: SnapshotFormat
) -> DataFrame:
    """Return the manifest of files that were pending when the run first started, creating it if needed."""
    manifests = warehouse.table(TRANSFORM_RUNS)
    manifests.append(
        raw_store.listing().filter(paths.is_pending(F.col("file_path"), form)), run.tag
    )
    return manifests.written_by(run.tag)
