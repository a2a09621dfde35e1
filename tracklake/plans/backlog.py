"""Backlog size and age for each pipeline stage. Check this first when reports go stale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import all_not_null
from tracklake.functions.paths import (
    archive_path,
    extract_csv_entity,
    is_pending,
    snapshot_path,
)
from tracklake.operators.combine import union_all
from tracklake.operators.merge import anti_join, get_latest_versions, diff_rows
from tracklake.plans.load import LOAD_HISTORY
from tracklake.schema import ENTITIES, FACT_SONGS, STAGING_SONGS, STAGING_TABLES, Entity
from tracklake.sources.file_store import FileStore
from tracklake.sources.warehouse import Warehouse


def summarize_backlog(
    snapshots: DataFrame,
    raw_store: FileStore,
    csv_store: FileStore,
    warehouse: Warehouse,
) -> DataFrame:
    """Return one row per backlogged stage, with the count of `waiting` files or keys and their oldest and newest times.

    `updates` counts pending keys that already exist in a dimension with different values. File contents are not read.
    """
    backlogs = {
        "land": _find_unlanded_documents(snapshots, raw_store),
        "transform": _find_untransformed_files(raw_store),
        "load": _find_unloaded_files(csv_store, warehouse),
        **{
            f"merge_{entity.dimension.name}": _find_unapplied_changes(warehouse, entity)
            for entity in ENTITIES
        },
        f"merge_{FACT_SONGS.name}": _find_unmerged_facts(warehouse),
    }
    return (
        union_all(
            backlog.withColumn("stage", F.lit(stage))
            for stage, backlog in backlogs.items()
        )
        .groupBy("stage")
        .agg(
            F.count("*").alias("waiting"),
            F.count_if(F.col("action") == "UPDATE").alias("updates"),
            F.min("since").alias("oldest_since"),
            F.max("since").alias("newest_since"),
        )
    )


def _find_unlanded_documents(snapshots: DataFrame, raw_store: FileStore) -> DataFrame:
    """Return documents from successful API calls that are neither pending nor archived."""
    successful_responses = snapshots.filter(F.array_size("items.added_at") >= 0)
    with_paths = successful_responses.withColumn(
        "file_path", snapshot_path(F.col("playlist_id"), F.col("fetched_at"))
    )
    not_pending = anti_join(
        _get_earliest_time_by_key(with_paths, ["file_path"], "fetched_at"),
        raw_store.arrivals(),
        ["file_path"],
    )
    with_archive_paths = not_pending.withColumn(
        "file_path", archive_path(F.col("file_path"))
    )
    return anti_join(with_archive_paths, raw_store.arrivals(), ["file_path"])


def _find_untransformed_files(raw_store: FileStore) -> DataFrame:
    pending = raw_store.listing().filter(is_pending(F.col("file_path")))
    return (
        raw_store.arrivals()
        .join(pending, pending.columns, "left_semi")
        .withColumnRenamed("arrived_at", "since")
    )


def _find_unloaded_files(csv_store: FileStore, warehouse: Warehouse) -> DataFrame:
    """Return timestamped CSV files that appear in neither the load history nor staging.

    Staging is checked too because a restore can leave staged rows without load history.
    """
    files = _get_earliest_time_by_key(
        csv_store.arrivals(), ["file_path"], "arrived_at"
    ).filter(extract_csv_entity(F.col("file_path")).isNotNull())
    staged_files = union_all(
        warehouse.read(spec).select("src_file") for spec in STAGING_TABLES
    ).distinct()
    return anti_join(
        files,
        warehouse.read(LOAD_HISTORY).select("file_path").union(staged_files),
        ["file_path"],
    )


def _find_unapplied_changes(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return pending dimension changes. Inserts date from the id's first load, updates from its latest version's."""
    spec = entity.dimension
    staged = warehouse.read(entity.staging)
    changes = diff_rows(
        warehouse.read(spec),
        get_latest_versions(staged, spec),
        spec,
        with_deletes=False,
    )
    load_times = (
        _get_earliest_time_by_key(staged, [*spec.key, "src_ts"], "loaded_at")
        .groupBy(*spec.key)
        .agg(
            F.min("since").alias("first_load"),
            F.max_by("since", "src_ts").alias("latest_run"),
        )
    )
    pending_since = F.when(F.col("action") == "INSERT", F.col("first_load")).otherwise(
        F.col("latest_run")
    )
    return changes.join(load_times, list(spec.key)).select(
        "action", pending_since.alias("since")
    )


def _find_unmerged_facts(warehouse: Warehouse) -> DataFrame:
    staged_keys = _get_earliest_time_by_key(
        warehouse.read(STAGING_SONGS).filter(all_not_null(FACT_SONGS.key)),
        FACT_SONGS.key,
        "loaded_at",
    )
    return anti_join(staged_keys, warehouse.read(FACT_SONGS), FACT_SONGS.key)


def _get_earliest_time_by_key(
    df: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    return df.groupBy(*key).agg(F.min(time_column).alias("since"))
