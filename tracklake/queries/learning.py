"""Queries that fit a model and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.models import aliases, exits, popularity, recommendations, segments
from tracklake.plans import reports
from tracklake.schema import (
    DIM_ALBUMS,
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGS,
    PLAYLIST_SNAPSHOTS,
    RELEASE_CREDITS,
    STAGING_ARTISTS,
)
from tracklake.sources.warehouse import Warehouse, read_tables


def predict_song_popularity(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Predict the popularity of recently added songs using earlier songs and album features."""
    return popularity.predicted_popularity(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS, DIM_SONGS), cutoff
    )


def segment_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into five segments by catalog size, popularity and era."""
    return segments.cluster_artists(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS)
    )


def recommend_playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten songs for each playlist based on similar playlists."""
    return recommendations.recommend_songs(
        *read_tables(spark, data_dir, PLAYLIST_SNAPSHOTS)
    )


def predict_playlist_exits(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 4)
) -> DataFrame:
    """Predict which songs will be removed from newer playlists, using a model trained on older ones."""
    return exits.predict_exit_probabilities(
        *read_tables(spark, data_dir, PLAYLIST_SNAPSHOTS), cutoff
    )


def match_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve artist ids to acts, merging spelling variants and separating distinct artists that share a name."""
    sources = read_tables(
        spark,
        data_dir,
        DIM_ARTISTS,
        STAGING_ARTISTS,
        PLAYLIST_SNAPSHOTS,
        RELEASE_CREDITS,
    )
    return aliases.artist_acts(*sources)


def most_popular_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song counts and total popularity by act, running alias matching if no acts have been published."""
    warehouse = Warehouse(spark, data_dir)
    is_published = warehouse.table(aliases.ARTIST_ACTS).write_count() > 0
    acts = (
        warehouse.read(aliases.ARTIST_ACTS)
        if is_published
        else match_artist_aliases(spark, data_dir)
    )
    return reports.popularity_by_act(warehouse.read(FACT_SONGS), acts)
