"""Land music service API responses as JSON documents and move them between the raw folders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.paths import (
    ARCHIVE_FOLDER,
    PENDING_FOLDER,
    QUARANTINE_FOLDER,
    replace_path_prefix,
    snapshot_path,
)
from tracklake.functions.snapshot_json import serialize_snapshot
from tracklake.logs import logger
from tracklake.operators.merge import anti_join, semi_join
from tracklake.schema import (
    SNAPSHOT_DOCUMENT_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
    build_struct,
)
from tracklake.sources.file_store import FileStore
from tracklake.sources.scratch import materialize, materialize_with_metrics
from tracklake.sources.table import new_tag
from tracklake.sources.warehouse import Warehouse

FAILED_CALLS = TableSpec(
    "failed_calls", build_struct(playlist_id=STRING, fetched_at=TIMESTAMP_NTZ)
)
LANDED_FILES = TableSpec(
    "landed", build_struct(file_path=STRING, fetched_at=TIMESTAMP_NTZ)
)


def land_snapshots(
    snapshots: DataFrame, raw_store: FileStore, warehouse: Warehouse
) -> None:
    """Write each response unchanged to the pending folder, keeping the latest of any calls within the same second.

    Calls with null items are failures. They are logged and recorded in `failed_calls` without failing the job.
    The `landed` table tracks stored responses so that none is written or queued for processing twice.
    """
    tag = new_tag()
    has_failed = F.array_size("items.added_at").isNull()
    responses = snapshots.filter(~has_failed).withColumn(
        "file_path", snapshot_path(F.col("playlist_id"), F.col("fetched_at"))
    )
    landed_table = warehouse.table(LANDED_FILES)
    latest_calls = responses.groupBy("file_path").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    new_calls, metrics = materialize_with_metrics(
        _filter_unstored_responses(latest_calls, raw_store, landed_table.read()),
        digest=F.hex(F.bit_xor(F.xxhash64(*LANDED_FILES.columns))),
    )
    if metrics["digest"]:
        documents = semi_join(
            responses, new_calls, LANDED_FILES.columns
        ).dropDuplicates(LANDED_FILES.columns)
        files = documents.withColumns(
            {"arrived_at": F.col("fetched_at"), "content": serialize_snapshot()}
        )
        # The tag is derived from the responses, so a run interrupted between these writes retries only the second.
        raw_store.put(files, f"land-{metrics['digest']}")
        landed_table.append(new_calls)

    failures_table = warehouse.table(FAILED_CALLS)
    failed_calls = snapshots.filter(has_failed).select(FAILED_CALLS.columns).distinct()
    failures_table.append(
        anti_join(failed_calls, failures_table.read(), FAILED_CALLS.columns), tag
    )
    if failure_count := failures_table.written_by(tag).count():
        logger.warning(
            "%d calls failed and stored nothing; see the table %s",
            failure_count,
            FAILED_CALLS.name,
        )


def describe_documents(files: DataFrame) -> DataFrame:
    """Return the pagination fields, item count and ordered song ids of each landed document."""
    return files.select(
        "file_path", F.from_json("content", SNAPSHOT_DOCUMENT_SCHEMA).alias("document")
    ).select(
        "file_path",
        "document.total",
        "document.next_page",
        F.array_size("document.items").alias("item_count"),
        F.array_join("document.items.track.id", ",").alias("song_ids"),
    )


def archive_pending_folder(raw_store: FileStore) -> DataFrame:
    """Move all currently pending files to the archive and return their `file_path` and `moved_from`."""
    return _move_folder(raw_store, PENDING_FOLDER, ARCHIVE_FOLDER)


def requeue_quarantined(raw_store: FileStore) -> DataFrame:
    """Move quarantined documents back to the pending folder. Use after fixing them or the declared schema."""
    return _move_folder(raw_store, QUARANTINE_FOLDER, PENDING_FOLDER)


def _filter_unstored_responses(
    responses: DataFrame, raw_store: FileStore, landed: DataFrame
) -> DataFrame:
    """Drop responses whose path already has the same or a later call from that second in `landed` or the raw store."""
    stored = (
        raw_store.arrivals()
        .select(F.col("file_path").alias("stored_path"), "arrived_at")
        .union(landed)
    )
    fetched_at = F.col("fetched_at")
    is_same_or_newer = F.col("arrived_at").between(
        fetched_at, fetched_at + F.lit(timedelta(seconds=1))
    )
    return responses.join(
        stored,
        (F.col("file_path") == F.col("stored_path")) & is_same_or_newer,
        "left_anti",
    )


def _move_folder(raw_store: FileStore, source: str, target: str) -> DataFrame:
    """List `source` once and move those files, leaving later arrivals. If interrupted, the next call moves the rest."""
    source_files = materialize(
        raw_store.listing().filter(F.col("file_path").startswith(source))
    )
    new_path = replace_path_prefix(F.col("file_path"), source, target)
    raw_store.move(
        source_files,
        raw_store.fetch(source_files).withColumn("file_path", new_path),
        new_tag(),
    )
    return source_files.select(
        new_path.alias("file_path"), F.col("file_path").alias("moved_from")
    )
