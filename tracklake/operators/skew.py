"""Salting and repartitioning helpers for skewed keys and small, compute-heavy inputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources.scratch import materialize_with_metrics

# Approximate row count at which a key is considered hot, and the equivalent count in the sample.
HOT_GROUP_ROWS = 20_000
_SAMPLED_ROWS = 20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(column: str, num_buckets: Column | int) -> Column:
    """Return a salt that assigns each row to one of `num_buckets` buckets by hashing `column`.

    Unlike a random salt, a hash gives each row the same value when a task is recomputed.
    """
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


def explode_salts(num_buckets: Column) -> Column:
    """Replicate a row once per salt value so that it joins to every bucket of a salted group."""
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cores to parallelize expensive parsing.

    Text compresses so well that a single split can take minutes to process. Large inputs are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, scan.columns[0])
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    salt_column: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, given as `name=(F.sum | F.min | F.max, value)`. Keys must be non-null.

    Each group is salted by `salt_column`. Only the partial aggregates are combined in a single task,
    and the results are joined back on key and salt.
    """
    salted = rows.withColumn(
        "_salt", salt(salt_column, 4 * get_shuffle_partitions(rows))
    )
    group_window = Window.partitionBy(*key)
    aggregates_by_salt = (
        salted.groupBy(*key, "_salt")
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: aggregate(F.col(name)).over(group_window)
                for name, (aggregate, _) in aggregates.items()
            }
        )
    )
    return salted.join(aggregates_by_salt, [*key, "_salt"]).select(
        *rows.columns, *aggregates
    )


def with_sparse_group_aggregates(
    materialized: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, optimized for data where most groups are small.

    Keys must be non-null, and `materialized` is scanned multiple times.

    Small groups use a window, which shuffles once; joining aggregates back would shuffle nearly every row twice.
    Rows with hot keys are not shuffled because their few aggregates are broadcast. Sampling only selects the
    strategy for each group; both strategies are exact.
    """
    sample_counts = (
        materialized.sample(_SAMPLED_ROWS / HOT_GROUP_ROWS, seed=0)
        .groupBy(*key)
        .count()
    )
    hot_keys, metrics = materialize_with_metrics(
        sample_counts.filter(F.col("count") >= _SAMPLED_ROWS).select(*key),
        keys=F.count("*"),
    )
    window_columns = {
        name: aggregate.over(Window.partitionBy(*key))
        for name, aggregate in aggregates.items()
    }
    if not metrics["keys"]:
        return materialized.withColumns(window_columns)
    hot_rows, other_rows = (
        materialized.join(F.broadcast(hot_keys), list(key), how)
        for how in ("left_semi", "left_anti")
    )
    hot_aggregates = hot_rows.groupBy(*key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    combined = other_rows.withColumns(window_columns).unionByName(
        materialized.join(F.broadcast(hot_aggregates), list(key))
    )
    return combined.select(*materialized.columns, *aggregates)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    members: tuple[str, str],
    tile_rows: int = 512,
) -> DataFrame:
    """Inner join on `key`, distributing the output evenly even for skewed many-to-many keys.

    Both sides must have the `size` column, holding the same upper bound on the key's row count. Each side
    is salted by its column in `members` into buckets of about `tile_rows` rows, and each pair of buckets
    (a tile) is joined independently. Keys that fit in one tile are not replicated.
    """
    num_buckets = F.ceil(F.col(size) / tile_rows)

    def partition_into_tiles(
        df: DataFrame, salt_column: str, bucket_column: str, other_bucket_column: str
    ) -> DataFrame:
        return (
            df.withColumn(bucket_column, salt(salt_column, num_buckets))
            .withColumn(other_bucket_column, explode_salts(num_buckets))
            .drop(size)
            .repartition(get_shuffle_partitions(df), key, "_left", "_right")
        )

    left_tiles = partition_into_tiles(left, members[0], "_left", "_right")
    right_tiles = partition_into_tiles(right, members[1], "_right", "_left")
    return left_tiles.join(right_tiles, [key, "_left", "_right"]).drop(
        "_left", "_right"
    )
