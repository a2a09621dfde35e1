"""Predict which songs will be removed from a playlist."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import timestamp_literal
from tracklake.models.linear import fit_logistic_regression
from tracklake.sources.scratch import materialize


def predict_exit_probabilities(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each song in a playlist's first snapshot is missing from its last.

    Trains a logistic regression on playlists first fetched before `cutoff` and scores the rest.
    Features come from the first snapshot only.
    """
    examples = materialize(_build_examples(snapshots))
    is_train = F.col("first_read") < timestamp_literal(cutoff)
    probability = fit_logistic_regression(
        examples.filter(is_train), _feature_columns(), F.col("exited")
    )
    return examples.filter(~is_train).select(
        "playlist_id", "song_id", "exited", probability.alias("exit_probability")
    )


def _build_examples(snapshots: DataFrame) -> DataFrame:
    snapshot = F.struct(
        "fetched_at",
        F.col("items.track.id").alias("songs"),
        F.col("items.track.popularity").alias("popularity"),
    )
    index, song_id = F.col("index"), F.col("song_id")
    popularity = F.get("first.popularity", index)
    return (
        snapshots.filter(F.array_size("items.track.id") > 0)
        .groupBy("playlist_id")
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .filter(F.col("first.fetched_at") < F.col("last.fetched_at"))
        .select("*", F.posexplode("first.songs").alias("index", "song_id"))
        .filter(F.array_position("first.songs", song_id) == index + 1)
        .select(
            "playlist_id",
            song_id,
            (F.array_position("last.songs", song_id) == 0).alias("exited"),
            F.col("first.fetched_at").alias("first_read"),
            index,
            F.array_size("first.songs").alias("length"),
            popularity.alias("popularity"),
            F.array_size(
                F.filter("first.popularity", lambda other: other > popularity)
            ).alias("more_popular"),
        )
    )


def _feature_columns() -> list[Column]:
    length = F.col("length")
    relative_position = (F.col("index") + 0.5) / length
    return [
        relative_position,
        relative_position * relative_position,
        F.coalesce("popularity", F.lit(0)) / 100,
        F.isnull("popularity"),
        F.col("more_popular") / length,
        1 / length,
    ]
