"""Staging retention: move old rows to history tables unless a merge could still select them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import run_concurrently
from tracklake.functions.clock import timestamp_literal
from tracklake.functions.columns import all_not_null
from tracklake.operators.survivors import nulls_last
from tracklake.schema import ENTITIES, FACT_SONGS, SONG, Entity, TableSpec
from tracklake.sources.scratch import cached, materialize
from tracklake.sources.warehouse import Warehouse


def get_expired_table_spec(staging_spec: TableSpec) -> TableSpec:
    return TableSpec(f"expired_{staging_spec.name}", staging_spec.schema)


def expire_staging(warehouse: Warehouse, cutoff: datetime) -> None:
    """Archive staging rows loaded before `cutoff` (UTC), except those that determine a star schema row.

    Merging the retained rows produces the same star schema as merging all rows. Must not run concurrently with a load.
    """
    run_concurrently(
        warehouse.spark,
        *(
            partial(_expire_entity_rows, warehouse, entity, cutoff)
            for entity in ENTITIES
        ),
    )


def _expire_entity_rows(warehouse: Warehouse, entity: Entity, cutoff: datetime) -> None:
    staging = warehouse.table(entity.staging)
    history = warehouse.table(get_expired_table_spec(entity.staging))
    # History rows tagged with the current staging version come from a run interrupted before it updated staging.
    if history.has(version_tag := f"v{staging.version()}"):
        staging.retain(staging.read().exceptAll(history.written_by(version_tag)))
    with cached(_with_retention_flag(staging.read(), entity, cutoff)) as flagged_rows:
        expired_rows = flagged_rows.filter(~F.col("stays"))
        if not expired_rows.isEmpty():
            history.append(expired_rows, f"v{staging.version()}")
            staging.retain(flagged_rows.filter("stays"))


def _with_retention_flag(
    staged: DataFrame, entity: Entity, cutoff: datetime
) -> DataFrame:
    """Add a `stays` flag for rows that are recent or rank first for a dimension or fact key, including ties."""
    ranking_rules = [
        (entity.dimension.key, F.max, F.struct("src_ts", *entity.dimension.attributes))
    ]
    if entity == SONG:
        ranking_rules.append(
            (
                FACT_SONGS.key,
                F.min,
                F.struct(*nulls_last(["src_ts", *FACT_SONGS.attributes])),
            )
        )
    flagged_rows = staged.withColumn(
        "stays", F.col("loaded_at") >= timestamp_literal(cutoff)
    )
    for key, agg_func, sort_key in ranking_rules:
        top_ranked = materialize(
            staged.filter(all_not_null(key))
            .groupBy(*key)
            .agg(agg_func(sort_key).alias("winner"))
        )
        is_retained = F.col("stays") | F.equal_null(sort_key, "winner")
        flagged_rows = (
            flagged_rows.join(top_ranked, list(key), "left")
            .withColumn("stays", is_retained)
            .drop("winner")
        )
    return flagged_rows
