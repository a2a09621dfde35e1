"""Merge staging rows into the star schema. Dimensions keep the latest version of a key; facts keep the first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import all_not_null, is_distinct_from
from tracklake.operators.survivors import deduplicate_by_max, deduplicate_by_min
from tracklake.schema import TableSpec


def get_null_key_rows(staged: DataFrame, target: TableSpec) -> DataFrame:
    """Return the staging rows that cannot be merged into `target` because a key column is null."""
    return staged.filter(~all_not_null(target.key))


def get_latest_versions(staged: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return the latest staged row for each id, with `src_ts` renamed to `version_ts`.

    Timestamp ties are broken by the highest attribute values. Also supports streaming DataFrames, keeping
    one row of state per id.
    """
    versions = staged.filter(all_not_null(dimension.key)).select(
        *dimension.columns, F.col("src_ts").alias("version_ts")
    )
    return deduplicate_by_max(
        versions, dimension.key, ["version_ts", *dimension.attributes]
    )


def get_newer_versions(
    staged: DataFrame, existing: DataFrame, dimension: TableSpec
) -> DataFrame:
    """Return the latest staged versions that are new or supersede the existing row.

    Uses the same ordering as `get_latest_versions`, so late-arriving files never overwrite newer data.
    """
    key = list(dimension.key)
    version = F.struct("version_ts", *dimension.attributes)
    existing_versions = semi_join(existing, staged, key).select(
        *key, version.alias("rival")
    )
    candidates = get_latest_versions(staged, dimension).join(
        existing_versions, key, "left"
    )
    return candidates.filter(F.isnull("rival") | (version > F.col("rival"))).drop(
        "rival"
    )


def get_first_versions(
    staged: DataFrame, fact: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Return the first staged row per key by `order_by`, with `inserted_at`. Ties go to the lowest measures."""
    columns = dict.fromkeys([*fact.columns, *order_by, "loaded_at"])
    first_versions = deduplicate_by_min(
        staged.filter(all_not_null(fact.key)).select(*columns),
        fact.key,
        [*order_by, *fact.attributes],
    )
    return first_versions.select(*fact.columns, F.col("loaded_at").alias("inserted_at"))


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` on `key`. Matched rows are fully replaced, even where `source` has nulls."""
    attributes = [column for column in target.columns if column not in key]
    old = target.select(*key, F.struct(*attributes).alias("old"))
    new = source.select(*key, F.struct(*attributes).alias("new"))
    merged = old.join(new, list(key), "full").select(
        *key, F.coalesce("new", "old").alias("kept")
    )
    return merged.select(*key, "kept.*").select(target.columns)


def anti_join(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `existing`, i.e. those an insert-only merge would add."""
    return df.join(existing.select(*key), list(key), "left_anti")


def semi_join(df: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `batch`. Spark broadcasts a small batch's keys, avoiding a shuffle of `df`."""
    return df.join(batch.select(*key).distinct(), list(key), "left_semi")


def diff_rows(
    before: DataFrame, after: DataFrame, spec: TableSpec, with_deletes: bool = True
) -> DataFrame:
    """Compare two versions of a table and return one row per changed key.

    The result contains the key, `action` (INSERT, UPDATE or DELETE), `changed_columns` for updates, and
    the attributes as the structs `old` and `new`.
    """
    old = before.select(*spec.key, F.struct(*spec.attributes).alias("old"))
    new = after.select(*spec.key, F.struct(*spec.attributes).alias("new"))
    action = (
        F.when(F.isnull("old"), "INSERT")
        .when(F.isnull("new"), "DELETE")
        .otherwise("UPDATE")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(is_distinct_from(f"old.{name}", f"new.{name}"), name)
            for name in spec.attributes
        ),
    )
    return (
        old.join(new, list(spec.key), "full" if with_deletes else "right")
        .filter(is_distinct_from("old", "new"))
        .select(
            *spec.key,
            action.alias("action"),
            F.when(action == "UPDATE", changed_columns).alias("changed_columns"),
            "old",
            "new",
        )
    )
