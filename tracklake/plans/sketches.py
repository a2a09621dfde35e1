"""Approximate aggregations using mergeable sketches. The input is scanned once and only sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import truncate_to_day, truncate_to_week
from tracklake.schema import DATE, LONG
from tracklake.sources.scratch import materialize_with_metrics

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 500
# A count's error is at most 3.5 times the total row count divided by this value.
_TRACKED_ARTISTS = 8192
_SKETCH_GROUPS = 1024

_CATALOG_ID_COLUMNS = {"songs": "song_id", "albums": "album_id", "artists": "artist_id"}
_PERCENTILES = (10, 50, 90, 99)


def estimate_catalog_size(staged_songs: DataFrame) -> DataFrame:
    """Estimate distinct songs, albums and artists per day, per week and overall by merging daily HLL sketches."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
        )

    def build_period(grain: str, start: Column) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"), start.cast(DATE).alias("period_start")
        )

    day = F.col("day")
    periods = F.array(
        build_period("day", day),
        build_period("week", truncate_to_week(day)),
        build_period("all", F.lit(None)),
    )
    return (
        staged_songs.groupBy(truncate_to_day(F.col("src_ts")).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                build_hll_sketch(column).alias(name)
                for name, column in _CATALOG_ID_COLUMNS.items()
            ),
        )
        .select(F.inline(periods), "row_count", *_CATALOG_ID_COLUMNS)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _CATALOG_ID_COLUMNS
            ),
        )
    )


def duration_quantiles(facts: DataFrame, albums: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of fact durations for each release year."""
    quantiles = F.percentile_approx(
        "duration_ms",
        [percentile / 100 for percentile in _PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return (
        facts.filter(F.isnotnull("duration_ms"))
        .join(albums, "album_id")
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(
            F.count("*").alias("facts"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_frequent_artists(
    staged_songs: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return artists whose estimated share of rows is at least `min_share`. The error is under 0.05% of rows.

    Sketches are merged in groups so that no single task merges those of all input splits. Summing the
    per-group estimates also sums their errors, so the overall error bound is unchanged.
    """
    top_artists = F.call_function(
        "approx_top_k",
        F.col("artist_id"),
        F.lit(_TRACKED_ARTISTS),
        F.lit(_TRACKED_ARTISTS),
    )
    group_estimates, metrics = materialize_with_metrics(
        staged_songs.filter(F.isnotnull("artist_id"))
        .select("artist_id", (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(top_artists.alias("heaviest"), F.count("*").alias("rows")),
        total_rows=F.sum("rows"),
    )
    return (
        group_estimates.select(F.inline("heaviest"))
        .groupBy(F.col("item").alias("artist_id"))
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.lit(metrics["total_rows"]).cast(LONG).alias("total_rows"),
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )
