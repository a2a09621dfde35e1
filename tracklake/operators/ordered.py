"""Ordered window calculations that avoid sorting all rows of a key in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """An `aggregate` (F.sum, F.min or F.max) of `value` over all preceding rows, or following rows if `after`."""

    aggregate: Callable[[Column], Column]
    value: Column
    after: bool = False


def previous_row(*columns: str) -> RunningAggregate:
    """Build an aggregate that returns the previous row's `columns` as a struct. The first must be the sort key."""
    return RunningAggregate(F.max, F.struct(*columns))


def row_count(after: bool = False) -> RunningAggregate:
    return RunningAggregate(F.sum, F.lit(1).cast("bigint"), after)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    block_column: str,
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_by`. An empty window frame gives null.

    `block_column` splits a key's rows into consecutive ranges, such as days. Partial aggregates are
    computed per block and accumulated across the key. Each block is then processed independently,
    seeded with one extra row that summarizes the other blocks. A task therefore handles either one block
    of a hot key or one row per block. The result stays partitioned by key and block.
    """

    def build_window_columns(
        partition_by: Sequence[str],
        sort_prefix: list[Column],
        sort_columns: Sequence[str],
    ) -> dict[str, Column]:
        return {
            name: spec.aggregate(F.col(name)).over(
                _build_preceding_window(
                    partition_by,
                    [*sort_prefix, *map(F.desc if spec.after else F.asc, sort_columns)],
                )
            )
            for name, spec in aggregates.items()
        }

    seed_rows = (
        rows.groupBy(*key, block_column)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {**build_window_columns(key, [], [block_column]), "_own": F.lit(False)}
        )
    )
    return (
        rows.withColumns(
            {
                **{name: spec.value for name, spec in aggregates.items()},
                "_own": F.lit(True),
            }
        )
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            build_window_columns([*key, block_column], [F.asc("_own")], order_by)
        )
        .filter("_own")
        .drop("_own")
    )


def with_island_start(
    intervals: DataFrame,
    key: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: Column,
) -> DataFrame:
    """Add `chain_start`, the earliest start of each island of intervals that overlap or are at most `max_gap` apart.

    This sorts all intervals of a key, so callers should pre-aggregate rows into a few intervals: one per
    day, per bucket narrower than `max_gap`, or per island within a block.
    """
    order_by = [F.asc(start_column), F.asc(end_column)]
    previous_max_end = F.max(end_column).over(_build_preceding_window(key, order_by))
    marked_intervals = intervals.withColumn(
        "chain_start",
        F.when(
            previous_max_end.isNull()
            | (F.col(start_column) - max_gap > previous_max_end),
            F.col(start_column),
        ),
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return marked_intervals.withColumn(
        "chain_start", F.max("chain_start").over(running_window)
    )


def _build_preceding_window(
    partition_by: Sequence[str], order_by: list[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
