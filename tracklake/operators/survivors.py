"""Deterministic deduplication that keeps one complete row per key.

Both operators use aggregations, so map-side partial aggregation leaves one row per key in each task
before the shuffle. A heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key, compared left to right. Nulls sort lowest."""
    return _deduplicate(
        df, key, F.max(F.struct(*order_by, *_get_remaining_columns(df, key, order_by)))
    )


def deduplicate_by_min(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest `order_by` values per key, compared left to right. Nulls sort last."""
    return _deduplicate(
        df,
        key,
        F.min(
            F.struct(*nulls_last(order_by), *_get_remaining_columns(df, key, order_by))
        ),
    )


def nulls_last(order_by: Sequence[str]) -> list[Column | str]:
    """Return the fields of a struct that sorts by the `order_by` columns with nulls last."""
    return [
        field
        for column in order_by
        for field in (F.isnull(column).alias(f"_no_{column}"), column)
    ]


def _get_remaining_columns(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        column for column in df.columns if column not in key and column not in order_by
    ]


def _deduplicate(df: DataFrame, key: Sequence[str], row_aggregate: Column) -> DataFrame:
    columns = [
        column if column in key else f"_survivor.{column}" for column in df.columns
    ]
    return df.groupBy(*key).agg(row_aggregate.alias("_survivor")).select(*columns)
