"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly.

    Spark does not eliminate common subexpressions inside array lambdas or across CASE branches.
    """
    return F.transform(F.array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(F.col(column).isNotNull() for column in columns)


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's IS DISTINCT FROM."""
    return ~F.equal_null(left, right)


def fingerprint(columns: Iterable[str], seed: int) -> Column:
    """Return a 64-bit hash of the columns. Includes a null flag per column because Spark's hashes skip nulls."""
    return F.xxhash64(
        F.lit(seed),
        *(part for column in columns for part in (F.isnull(column), column))
    )


def deduplicate_array_by_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by the field `key`, keeping the first occurrence. Null keys compare equal."""
    sorted_entries = F.sort_array(
        F.transform(
            entries,
            lambda entry, index: F.struct(
                entry[key].alias("key"), index.alias("place"), entry.alias("entry")
            ),
        )
    )

    def keep_first_per_key(rows: Column) -> Column:
        return F.filter(
            rows,
            lambda row, index: (index == 0)
            | is_distinct_from(row["key"], F.get(rows, index - 1)["key"]),
        )

    return bind(sorted_entries, keep_first_per_key)["entry"]
