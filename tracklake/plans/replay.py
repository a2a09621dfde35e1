"""Rebuild staging from retained raw snapshots to recover from a transform bug or a lost table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions.paths import (
    ARCHIVE_FOLDER,
    PENDING_FOLDER,
    extract_document_timestamp,
)
from tracklake.operators.flatten import flatten_documents, extract_rejects
from tracklake.operators.merge import anti_join
from tracklake.plans.transform import QUARANTINE
from tracklake.schema import ENTITIES, STANDARD_FORMAT, STRING, Entity, SnapshotFormat
from tracklake.sources.file_store import FileStore
from tracklake.sources.scratch import materialize, spooled
from tracklake.sources.warehouse import Warehouse


def replay_archive(
    raw_store: FileStore, target: Warehouse, form: SnapshotFormat = STANDARD_FORMAT
) -> None:
    """Overwrite the staging and quarantine tables of `target` by reprocessing all archived and pending snapshots.

    Each document is a separate run, with its file name as `src_file` and the timestamp in that name as `src_ts`.
    Files are deduplicated by name, keeping the readable one whose path sorts first. The raw store is not modified.
    """
    path = F.col("file_path")
    file_name = F.substring_index("file_path", "/", -1)
    is_replayable = path.startswith(ARCHIVE_FOLDER) | path.startswith(PENDING_FOLDER)
    snapshots = raw_store.listing().filter(
        is_replayable
        & path.endswith(".json")
        & extract_document_timestamp(file_name, form).isNotNull()
    )
    lineage = {
        "src_file": file_name,
        "src_ts": extract_document_timestamp(file_name, form),
        "loaded_at": F.col("arrived_at"),
    }
    flattened = flatten_documents(
        raw_store.fetch(materialize(snapshots)), form
    ).withColumns(lineage)

    with spooled(flattened.drop("content")) as documents:
        target.table(QUARANTINE).replace(extract_rejects(documents))
        readable = documents.filter("readable")
        first_paths = readable.groupBy("src_file").agg(F.min(path).alias("file_path"))
        duplicate_paths = materialize(
            anti_join(readable.select(path), first_paths, ["file_path"])
        )
        deduplicated = anti_join(readable, duplicate_paths, ["file_path"])
        writes = (
            partial(
                target.table(entity.staging).replace,
                _extract_records(deduplicated, entity),
            )
            for entity in ENTITIES
        )
        run_concurrently(target.spark, *writes)


def _extract_records(documents: DataFrame, entity: Entity) -> DataFrame:
    """Extract an entity's records, converting empty strings to null to match a CSV round trip."""
    string_columns = {
        field.name: F.nullif(field.name, F.lit(""))
        for field in entity.fields
        if field.dataType == STRING
    }
    return documents.select(
        F.inline(entity.name), "src_file", "src_ts", "loaded_at"
    ).withColumns(string_columns)
