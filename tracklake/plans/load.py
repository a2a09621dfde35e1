"""Load CSV files into staging. Each path is processed once, and each file is loaded atomically.

A run written as a folder of part files is treated as a single file with a single load status.
A batch's results are first committed to the load history in one atomic write. Staging rows are then written
under the same tag, so after an interruption the history identifies exactly which rows remain to be loaded.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions.clock import truncate_to_day
from tracklake.functions.paths import extract_csv_timestamp, whole_file
from tracklake.logs import log_counts
from tracklake.operators.csv_checks import (
    consolidate_file_parts,
    bad_records,
    validate_files,
    get_first_arrivals,
    build_staging_rows,
    filter_by_entity_prefix,
)
from tracklake.operators.merge import semi_join
from tracklake.schema import (
    DATE,
    ENTITIES,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    Entity,
    TableSpec,
    build_struct,
)
from tracklake.sources.file_store import FILE_VERSION_SCHEMA, FileStore
from tracklake.sources.scratch import materialize, spooled
from tracklake.sources.table import Table
from tracklake.sources.warehouse import Warehouse

LOAD_RESULT_SCHEMA = build_struct(
    file_path=STRING,
    entity=STRING,
    first_arrived_at=TIMESTAMP_NTZ,
    status=STRING,
    rows_loaded=LONG,
)
RECORD_ERROR_SCHEMA = build_struct(
    record_number=LONG, reason=STRING, column_name=STRING
)

# The history row of a rejected file also identifies its first invalid record.
LOAD_HISTORY = TableSpec(
    "load_history",
    build_struct(LOAD_RESULT_SCHEMA, RECORD_ERROR_SCHEMA),
    ("src_day", "file_path"),
    build_struct(src_day=DATE),
)
BAD_RECORDS = TableSpec(
    "bad_records",
    build_struct(
        build_struct(file_path=STRING, entity=STRING),
        RECORD_ERROR_SCHEMA,
        record_text=STRING,
    ),
)


def load_new_files(
    csv_store: FileStore, warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Resume any interrupted load, then load new files under the entities' prefixes."""
    history = warehouse.table(LOAD_HISTORY)
    run_log = warehouse.run_log("load")
    for run in run_log.due():
        if history.has(run.tag):
            load_batch(csv_store.arrivals(), warehouse, run.tag)
        else:
            load_batch(
                _find_unprocessed_arrivals(csv_store, history, entities),
                warehouse,
                run.tag,
                entities,
            )
        run_log.finish(run)


def load_batch(
    arrivals: DataFrame,
    warehouse: Warehouse,
    tag: str,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Validate files not yet in the load history and load the valid ones. Idempotent for a given tag."""
    history = warehouse.table(LOAD_HISTORY)
    processed_files = history.read_recent(
        arrivals, truncate_to_day(extract_csv_timestamp(F.col("file_path")))
    )
    with spooled(
        validate_files(
            _resolve_batch_files(arrivals, history, tag, processed_files), entities
        )
    ) as parts:
        validated = consolidate_file_parts(parts)
        history.append(_verdicts(validated), tag)
        run_concurrently(
            warehouse.spark,
            *(
                partial(_append_to_staging, validated, warehouse, entity, "loaded", tag)
                for entity in entities
            ),
        )
    log_counts(f"files of {tag}", history.written_by(tag), "status")


def include_related_file_parts(csv_store: FileStore, arrivals: DataFrame) -> DataFrame:
    """Expand `arrivals` to all parts and arrivals of the same files, so that each file is validated as a whole."""
    files = arrivals.select(
        whole_file(F.col("file_path")).alias("file_path")
    ).distinct()
    return csv_store.fetch(
        materialize(
            _filter_arrivals_by_file(
                csv_store.arrivals(), files, "left_semi"
            ).distinct()
        )
    )


def recover_rejected(
    csv_store: FileStore, warehouse: Warehouse, entity: Entity
) -> None:
    """Stage the valid records of an entity's rejected files exactly once and write invalid ones to `bad_records`."""
    bad_records_table = warehouse.table(BAD_RECORDS)
    run_log = warehouse.run_log(f"recover-{entity.name}")
    loaded_files = (
        warehouse.read(LOAD_HISTORY)
        .filter(F.col("status") == "loaded")
        .select("file_path")
    )
    for run in run_log.due():
        processed_files = loaded_files.union(
            bad_records_table.read().select("file_path").distinct()
        )
        files = _resolve_batch_files(
            filter_by_entity_prefix(csv_store.arrivals(), [entity]),
            bad_records_table,
            run.tag,
            processed_files,
        )
        with spooled(validate_files(files, [entity])) as parts:
            validated = consolidate_file_parts(parts)
            bad_records_table.append(
                bad_records(validated).withColumn("entity", F.lit(entity.name)), run.tag
            )
            _append_to_staging(validated, warehouse, entity, "rejected", run.tag)
        run_log.finish(run)


def _find_unprocessed_arrivals(
    csv_store: FileStore, history: Table, entities: Sequence[Entity]
) -> DataFrame:
    """Return the entities' arrivals missing from the load history, matching by path to avoid reading old content."""
    arrivals = filter_by_entity_prefix(csv_store.arrivals(), entities)
    if not history.write_count():
        return arrivals
    return csv_store.fetch(
        materialize(
            _filter_arrivals_by_file(arrivals, history.read(), "left_anti").distinct()
        )
    )


def _resolve_batch_files(
    arrivals: DataFrame, log_table: Table, tag: str, processed_files: DataFrame
) -> DataFrame:
    """Return the files an interrupted batch recorded in `log_table`, or all unprocessed files for a new batch."""
    batch_arrivals = _filter_arrivals_by_file(
        arrivals,
        *(
            (log_table.written_by(tag), "left_semi")
            if log_table.has(tag)
            else (processed_files, "left_anti")
        ),
    )
    return semi_join(get_first_arrivals(arrivals), batch_arrivals, ["file_path"])


def _filter_arrivals_by_file(
    arrivals: DataFrame, files: DataFrame, join_type: str
) -> DataFrame:
    """Return the keys of the arrivals that belong to one of `files` ('left_semi') or to none of them ('left_anti')."""
    file_paths = files.select(F.col("file_path").alias("whole_file"))
    return arrivals.select(FILE_VERSION_SCHEMA.names).join(
        file_paths, whole_file(F.col("file_path")) == F.col("whole_file"), join_type
    )


def _append_to_staging(
    validated: DataFrame, warehouse: Warehouse, entity: Entity, status: str, tag: str
) -> None:
    warehouse.table(entity.staging).append(
        build_staging_rows(validated, entity, status), tag
    )


def _verdicts(validated: DataFrame) -> DataFrame:
    return (
        validated.groupBy(
            "file_path",
            "entity",
            "status",
            truncate_to_day(F.col("src_ts")).alias("src_day"),
        )
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.sum(
                F.when(F.col("status") == "loaded", F.array_size("sound")).otherwise(0)
            ).alias("rows_loaded"),
            F.min(F.get("bad", 0).dropFields("record_text")).alias("first_fault"),
        )
        .select("*", "first_fault.*")
    )
