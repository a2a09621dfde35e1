"""Exact set similarity joins that avoid generating every pair of sets with a common element.

The input is a DataFrame of distinct (`owner`, `element`) rows. All joins use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): when elements are sorted by ascending frequency, sets with
enough overlap must share an element in their prefixes. The most frequent elements therefore count
towards the overlap but are never used to generate candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.combine import union_all
from tracklake.operators.ordered import (
    RunningAggregate,
    row_count,
    with_running_aggregates,
)
from tracklake.operators.skew import (
    salt,
    tiled_join,
    with_group_aggregates,
    with_sparse_group_aggregates,
)
from tracklake.sources.scratch import materialize

# Sets larger than this are sorted across multiple tasks.
ELEMENTS_PER_TASK = 100_000
_ORDER_BLOCKS = 1024
# Up to this element frequency, pairing owners directly is cheaper than replicating them per group.
FEW_HOLDERS = 4


def find_overlapping_pairs(members: DataFrame) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` sharing at least two elements, with `shared`, `size_a` and `size_b`.

    Candidate generation excludes each set's most frequent element. Of the two excluded elements, only
    the rarer can be missing from a pair's overlap count, so a single lookup completes the count.
    """
    sort_key = F.struct("holders", "element")
    ranked = materialize(
        with_group_aggregates(
            _with_element_frequency(members),
            ["owner"],
            "element",
            size=(F.sum, F.lit(1)),
            last=(F.max, sort_key),
        )
    )
    prefixes = ranked.filter(F.col("element") != F.col("last.element"))
    candidates = (
        _join_on_element(prefixes, prefixes, ["owner", "size", "last"])
        .filter(F.col("owner_a") < F.col("owner_b"))
        .withColumns(
            {
                "owner": F.when(
                    F.col("last_a") < F.col("last_b"), F.col("owner_b")
                ).otherwise(F.col("owner_a")),
                "element": F.least("last_a", "last_b")["element"],
            }
        )
        .groupBy("owner_a", "owner_b", "size_a", "size_b", "owner", "element")
        .agg(F.count("*").alias("met"))
    )
    membership_lookup = ranked.select("owner", "element", F.lit(1).alias("held"))
    return (
        candidates.join(membership_lookup, ["owner", "element"], "left")
        .select(
            "owner_a",
            "owner_b",
            (F.col("met") + F.coalesce("held", F.lit(0))).alias("shared"),
            "size_a",
            "size_b",
        )
        .filter(F.col("shared") >= 2)
    )


def find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with Jaccard similarity >= `threshold`, plus `shared`, `size_a` and `size_b`.

    Identical sets are deduplicated by a 128-bit digest before comparison, so a large group of duplicates
    costs only the pairs that it adds to the result.
    """
    digest = F.concat_ws(
        "-", *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "element"))) for seed in (1, 2))
    )
    digests = members.groupBy("owner").agg(
        digest.alias("digest"), F.count("*").alias("size")
    )
    owners = materialize(
        with_group_aggregates(
            digests,
            ["digest"],
            "owner",
            copies=(F.sum, F.lit(1)),
            original=(F.min, F.col("owner")),
        )
    )
    canonical_sets = owners.filter(F.col("owner") == F.col("original"))
    self_pairs = canonical_sets.filter(F.col("copies") > 1).select(
        "owner", "owner", "size", "size", "size"
    )
    pairs = _find_similar_distinct_sets(
        members.join(canonical_sets.select("owner", "size"), "owner"), threshold
    )
    return _expand_to_duplicate_sets(pairs.union(self_pairs), owners)


def find_weighted_overlap_pairs(
    members: DataFrame, groups: DataFrame, threshold: int, *aggregates: Column
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` that share a group and have a total overlap `weight` >= `threshold`.

    `groups` contains distinct (`owner`, `group`) rows. Each set is sorted once and each pair is scored once, however
    many groups they belong to. Each member has a decimal `weight`; a shared element contributes the smaller of its
    two weights. Members also need `holders` (element frequency) and `size` (set size), which may be upper bounds.
    `aggregates` are additional aggregations of `element` over each pair's intersection.
    """
    ranked = _with_running_aggregates_by_frequency(
        materialize(members), later=RunningAggregate(F.sum, F.col("weight"), after=True)
    )
    # The total weight from a pair's first shared element onwards must reach the threshold in both sets.
    in_prefix = F.col("weight") + F.coalesce("later", F.lit(0)) >= threshold
    ranked = materialize(ranked.select(*members.columns, in_prefix.alias("in_prefix")))
    candidates = _find_pairs_within_groups(ranked.filter("in_prefix"), groups)

    def select_element_weights(suffix: str) -> DataFrame:
        return ranked.select("owner", "element", "weight").toDF(
            f"owner_{suffix}", "element", f"weight_{suffix}"
        )

    return (
        candidates.join(select_element_weights("a"), "owner_a")
        .join(select_element_weights("b"), ["owner_b", "element"])
        .groupBy(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
        )
        .agg(F.sum(F.least("weight_a", "weight_b")).alias("weight"), *aggregates)
        .filter(F.col("weight") >= threshold)
    )


def jaccard() -> Column:
    """Return the Jaccard similarity of a pair from `find_overlapping_pairs` or `find_similar_pairs`."""
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _with_running_aggregates_by_frequency(
    members: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per set in global element frequency order. Requires `holders` and `size` columns."""
    with_sort_keys = members.withColumn(
        "rarity", F.col("holders") * _ORDER_BLOCKS + salt("element", _ORDER_BLOCKS)
    )
    with_sort_keys = with_sort_keys.withColumn(
        "block", F.when(F.col("size") > ELEMENTS_PER_TASK, F.col("rarity")).otherwise(0)
    )
    return with_running_aggregates(
        with_sort_keys, ["owner"], "block", ["rarity", "element"], **aggregates
    )


def _find_similar_distinct_sets(members: DataFrame, threshold: float) -> DataFrame:
    size, suffix_length = F.col("size"), F.col("rest")
    ranked = _with_running_aggregates_by_frequency(
        _with_element_frequency(members), earlier=row_count()
    )
    ranked = materialize(
        ranked.select(
            "owner",
            "element",
            "holders",
            size,
            (size - F.coalesce("earlier", F.lit(0))).alias("rest"),
        )
    )

    # `rest` counts an element and all later ones: the maximum overlap if this is the first shared element.
    # Relax the bounds slightly so that floating-point error cannot drop a pair exactly on the threshold.
    relaxed_threshold = threshold - 1e-9
    min_overlap_ratio = relaxed_threshold / (1 + relaxed_threshold)
    shared_elements = ranked.filter(F.col("holders") > 1)
    smaller_set_prefixes = shared_elements.filter(
        suffix_length >= 2 * min_overlap_ratio * size
    )
    larger_set_prefixes = shared_elements.filter(
        suffix_length >= relaxed_threshold * size
    )
    pair_columns = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = (
        _join_on_element(
            smaller_set_prefixes, larger_set_prefixes, ["owner", "size", "rest"]
        )
        .filter(_is_smaller_set_first())
        .filter(
            F.least("rest_a", "rest_b")
            >= min_overlap_ratio * (F.col("size_a") + F.col("size_b"))
        )
        .select(*pair_columns)
        .distinct()
    )
    return (
        candidates.join(
            shared_elements.select(F.col("owner").alias("owner_a"), "element"),
            "owner_a",
        )
        .join(
            shared_elements.select(F.col("owner").alias("owner_b"), "element"),
            ["owner_b", "element"],
            "left_semi",
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared"))
        .filter(jaccard() >= threshold)
    )


def _expand_to_duplicate_sets(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to all pairs of their duplicates."""

    def select_duplicates(suffix: str) -> DataFrame:
        return owners.select("original", "owner", "copies").toDF(
            f"original_{suffix}", f"owner_{suffix}", "copies"
        )

    left_expanded = (
        pairs.withColumnsRenamed({"owner_a": "original_a", "owner_b": "original_b"})
        .join(owners.select(F.col("owner").alias("original_b"), "copies"), "original_b")
        .join(select_duplicates("a").drop("copies"), "original_a")
    )
    expanded = tiled_join(
        left_expanded,
        select_duplicates("b"),
        "original_b",
        "copies",
        ("owner_a", "owner_b"),
    )
    return expanded.filter(
        (F.col("original_a") != F.col("original_b")) | _is_ordered_pair()
    ).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        F.when(_is_ordered_pair(), F.col("size_a"))
        .otherwise(F.col("size_b"))
        .alias("size_a"),
        F.when(_is_ordered_pair(), F.col("size_b"))
        .otherwise(F.col("size_a"))
        .alias("size_b"),
    )


def _is_ordered_pair() -> Column:
    return F.col("owner_a") < F.col("owner_b")


def _is_smaller_set_first() -> Column:
    return (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & _is_ordered_pair()
    )


def _with_element_frequency(members: DataFrame) -> DataFrame:
    return with_group_aggregates(
        members, ["element"], "owner", holders=(F.sum, F.lit(1))
    )


def _join_on_element(
    left: DataFrame, right: DataFrame, columns: list[str]
) -> DataFrame:
    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "element",
            "holders",
            *(F.col(name).alias(f"{name}_{suffix}") for name in columns),
        )

    return tiled_join(
        select_with_suffix(left, "a"),
        select_with_suffix(right, "b"),
        "element",
        "holders",
        ("owner_a", "owner_b"),
    )


def _find_pairs_within_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return distinct (`owner_a`, `owner_b`) pairs that share an element and a group, with the smaller set first."""
    is_rare = F.col("holders") <= FEW_HOLDERS
    columns = ["owner", "size", "element"]
    pair_columns = ["owner_a", "owner_b"]
    members_by_group = materialize(
        members.filter(~is_rare).select(*columns).join(groups, "owner")
    )
    frequent_members = with_sparse_group_aggregates(
        members_by_group, ["element", "group"], holders=F.count("*")
    ).filter(F.col("holders") > 1)
    join_input = union_all(
        [members.filter(is_rare).select(*columns, "holders"), frequent_members]
    )
    join_input = join_input.withColumn("element", F.struct("element", "group"))
    return (
        _join_on_element(join_input, join_input, ["owner", "size"])
        .filter(_is_smaller_set_first())
        .select(*pair_columns)
        .distinct()
        .join(groups.withColumnRenamed("owner", "owner_a"), "owner_a")
        .join(
            groups.withColumnRenamed("owner", "owner_b"),
            ["owner_b", "group"],
            "left_semi",
        )
        .select(*pair_columns)
        .distinct()
    )
