"""Linear-time detection of large cliques of mutually similar sets.

Jaccard distance is a metric. By the triangle inequality, sets within half the distance threshold of a centroid are
within the threshold of each other and need no pairwise comparison. A block's centroid contains the elements found
in a majority of its sets. For edited copies of one text, this corresponds to the original text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.scratch import materialize


def find_cliques(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return at most one (`set_id`, `clique`) row per set. Any two sets in a clique are at least `percent` similar.

    `members` has `set_id`, `block` and `block_size`; `sets` has `set_id` and a non-empty `shingles` array.
    A centroid is less than twice the average set size in its block, regardless of the number of sets.
    """
    member_shingles = materialize(
        members.join(sets.select("set_id", "shingles"), "set_id")
    )
    centroids = materialize(
        member_shingles.select(
            "block", "block_size", F.explode("shingles").alias("shingle")
        )
        .groupBy("block", "block_size", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("block_size"))
        .groupBy("block")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    intersection_size = F.col("shared")
    union_size = F.size("shingles") - intersection_size + F.size("centre")
    proximity_flags = materialize(
        member_shingles.join(centroids, "block", "left")
        .withColumn(
            "shared", F.size(F.array_intersect("shingles", "centre")).cast("bigint")
        )
        .select(
            "set_id",
            "block",
            (200 * intersection_size >= (100 + percent) * union_size).alias("is_near"),
        )
    )
    return (
        proximity_flags.filter("is_near")
        .groupBy("set_id")
        .agg(F.min("block").alias("clique"))
    )


def with_core_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add a nullable `clique` column and an `in_core` flag marking the members of each block's largest clique."""
    members = materialize(members.join(cliques, "set_id", "left"))
    sizes = members.dropna(subset="clique").groupBy("block", "clique").count()
    core_cliques = materialize(
        sizes.groupBy("block").agg(
            F.max(F.struct("count", "clique"))["clique"].alias("core")
        )
    )
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))
    return members.join(core_cliques, "block", "left").select(
        "set_id", "block", "clique", in_core.alias("in_core")
    )
