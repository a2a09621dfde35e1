"""Predict the popularity of newly added songs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import truncate_to_day, timestamp_literal
from tracklake.models.linear import DIGITS, fit_linear_regression
from tracklake.schema import FACT_SONGS
from tracklake.sources.scratch import materialize

# Exponential decay time constants for the recency features, in days. The model learns a weight for each.
_DECAY_DAYS = (365, 1460)

# Pseudo-counts that shrink artist and album effects toward zero when they are based on few songs.
_PRIOR_SONGS = {"artist_id": 1.0, "album_id": 4.0}


def predicted_popularity(
    facts: DataFrame, albums: DataFrame, songs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict popularity for facts added at or after `cutoff`, training only on earlier facts.

    A linear regression on release date, album size and duration provides the baseline. It is adjusted by
    the smoothed mean residual per artist, then by the smoothed mean of the remaining residual per album.
    """
    enriched_facts = (
        facts.drop("duration_ms")
        .join(
            albums.select("album_id", "release_date", "total_tracks"),
            "album_id",
            "left",
        )
        .join(songs.select("song_id", "duration_ms"), "song_id", "left")
    )
    df = materialize(enriched_facts.filter(F.isnotnull("song_added")))
    popularity = F.col("popularity")
    estimate = F.col("estimate")
    is_recent = F.col("song_added") >= timestamp_literal(cutoff)
    is_train = ~is_recent & popularity.isNotNull()

    df = df.withColumn(
        "estimate",
        fit_linear_regression(
            df.filter(is_train), _build_features(cutoff), popularity, 50.0
        ),
    )
    for key, pseudo_count in _PRIOR_SONGS.items():
        # Sum as decimals so that the result is independent of row order.
        residual_sum = F.sum((popularity - estimate).cast(f"decimal(28,{DIGITS})"))
        effects = (
            df.filter(is_train)
            .groupBy(key)
            .agg((residual_sum / (F.count("*") + pseudo_count)).alias("effect"))
        )
        df = df.join(materialize(effects), key, "left")
        df = df.withColumn(
            "estimate", estimate + F.coalesce("effect", F.lit(0.0))
        ).drop("effect")

    return df.filter(is_recent).select(
        *FACT_SONGS.key,
        popularity.alias("actual_popularity"),
        F.least(F.greatest(estimate, F.lit(0.0)), F.lit(100.0)).alias(
            "predicted_popularity"
        ),
    )


def _build_features(cutoff: datetime) -> list[Column]:
    """Build the feature columns. A missing release date falls back to the date added, with separate weights."""
    is_undated = F.isnull("release_date")
    effective_date = F.coalesce("release_date", truncate_to_day(F.col("song_added")))
    age_days = F.greatest(
        F.datediff(truncate_to_day(timestamp_literal(cutoff)), effective_date), F.lit(0)
    )
    features = [is_undated]
    for decay_days in _DECAY_DAYS:
        features += [
            F.when(condition, F.exp(-age_days / decay_days)).otherwise(0.0)
            for condition in (is_undated, ~is_undated)
        ]
    for size in (F.col("total_tracks"), F.col("duration_ms") / 60_000):
        features += [size.isNull(), F.log1p(F.greatest(size, F.lit(0)))]
    return features
