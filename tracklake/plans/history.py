"""Catalog history derived from staging, which the star schema does not retain.

Rows are first reduced to one per id and run. Each window partition then holds a single day of an id,
or its daily or weekly aggregates, so even a heavily skewed song is never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.clock import truncate_to_day, truncate_to_week
from tracklake.functions.columns import all_not_null, any_of, is_distinct_from
from tracklake.operators.ordered import (
    RunningAggregate,
    previous_row,
    row_count,
    with_running_aggregates,
)
from tracklake.operators.survivors import deduplicate_by_max
from tracklake.schema import INT, TableSpec


def rated(staged_songs: DataFrame) -> DataFrame:
    """Return the rows with a non-null `song_id` and `popularity`."""
    return staged_songs.filter(all_not_null(["song_id", "popularity"]))


def build_scd2_history(staged: DataFrame, dimension: TableSpec) -> DataFrame:
    """Build a type 2 slowly changing dimension with each version of each id and its validity period."""
    key = dimension.key
    attributes = dimension.attributes
    order_by = ["src_ts"]
    valid_rows = staged.filter(all_not_null(key)).select(*dimension.columns, "src_ts")
    deduplicated = deduplicate_by_max(
        valid_rows, [*key, "src_ts"], attributes
    ).withColumn("day", truncate_to_day(F.col("src_ts")))
    changes = (
        with_running_aggregates(
            deduplicated,
            key,
            "day",
            order_by,
            before=previous_row("src_ts", *attributes),
        )
        .filter(
            F.isnull("before")
            | any_of(is_distinct_from(name, f"before.{name}") for name in attributes)
        )
        .drop("before")
    )
    next_valid_from = RunningAggregate(F.min, F.col("src_ts"), after=True)
    return with_running_aggregates(
        changes, key, "day", order_by, earlier=row_count(), valid_to=next_valid_from
    ).select(
        *key,
        (F.coalesce("earlier", F.lit(0)) + 1).cast(INT).alias("version_number"),
        *attributes,
        F.col("src_ts").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def daily_popularity(staged_songs: DataFrame) -> DataFrame:
    """Compute each song's daily closing, min and max popularity, with a 7-day moving average of the closing value."""
    run_stats = (
        rated(staged_songs)
        .groupBy("song_id", "src_ts")
        .agg(F.min("popularity").alias("low"), F.max("popularity").alias("high"))
    )
    daily_stats = run_stats.groupBy(
        "song_id", truncate_to_day(F.col("src_ts")).alias("src_day")
    ).agg(
        F.max_by("high", "src_ts").alias("closing_popularity"),
        F.min("low").alias("min_popularity"),
        F.max("high").alias("max_popularity"),
        F.count("*").alias("runs"),
    )
    rolling_window = (
        Window.partitionBy("song_id")
        .orderBy(F.unix_date("src_day"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumn(
        "average_7d", F.avg("closing_popularity").over(rolling_window)
    )


def find_weekly_movers(staged_songs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the songs whose closing popularity rose or fell most between consecutive calendar weeks."""
    week = F.col("week_start")
    change = F.col("popularity_change")
    week_start = truncate_to_week(F.col("src_ts")).alias("week_start")
    observations = rated(staged_songs).select(
        "song_id", week_start, "src_ts", "popularity"
    )
    weekly_latest = deduplicate_by_max(
        observations, ["song_id", "week_start"], ["src_ts", "popularity"]
    )
    prior_week_window = (
        Window.partitionBy("song_id").orderBy(F.unix_date(week)).rangeBetween(-7, -7)
    )
    rank_window = Window.partitionBy(week, "direction").orderBy(
        F.abs(change).desc(), "song_id"
    )
    return (
        weekly_latest.withColumn(
            "popularity_change",
            F.col("popularity") - F.max("popularity").over(prior_week_window),
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(week, "direction", "place", "song_id", "popularity", change)
    )


def compute_addition_lift(staged_songs: DataFrame) -> DataFrame:
    """Compare a song's mean closing popularity in the week before and after each day it was added to a playlist.

    Additions and popularity observations share one row per song and day, so window frames replace a range join.
    """
    observation = F.struct("src_ts", "popularity").alias("reading")
    observations = rated(staged_songs).select(
        "song_id", truncate_to_day(F.col("src_ts")).alias("day"), observation
    )
    additions = staged_songs.filter(all_not_null(["song_id", "song_added"])).select(
        "song_id",
        truncate_to_day(F.col("song_added")).alias("day"),
        F.lit(True).alias("was_added"),
    )
    song_window = Window.partitionBy("song_id").orderBy(F.unix_date("day"))
    windows = {
        "before": song_window.rangeBetween(-7, -1),
        "after": song_window.rangeBetween(1, 7),
    }
    return (
        observations.unionByName(additions, allowMissingColumns=True)
        .groupBy("song_id", "day")
        .agg(
            F.max("reading")["popularity"].alias("closing"),
            F.max("was_added").alias("was_added"),
        )
        .withColumns(
            {
                f"days_{period}": F.count("closing").over(window)
                for period, window in windows.items()
            }
        )
        .withColumns(
            {
                f"popularity_{period}": F.avg("closing").over(window)
                for period, window in windows.items()
            }
        )
        .filter(
            F.col("was_added") & (F.col("days_before") > 0) & (F.col("days_after") > 0)
        )
        .withColumn("lift", F.try_divide("popularity_after", "popularity_before"))
        .withColumnRenamed("day", "added_day")
        .drop("closing", "was_added")
    )
