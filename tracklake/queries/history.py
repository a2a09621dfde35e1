"""Queries on how songs and artists changed across the staged runs."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import history
from tracklake.schema import DIM_ARTISTS, DIM_SONGS, STAGING_ARTISTS, STAGING_SONGS
from tracklake.sources.warehouse import Warehouse, read_tables


def song_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each song, with a validity period for each version."""
    source = Warehouse(spark, data_dir)
    return source.branch().publish(
        "song_versions",
        history.build_scd2_history(source.read(STAGING_SONGS), DIM_SONGS),
    )


def artist_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of artist names and URLs, which explains changes in reports grouped by name."""
    source = Warehouse(spark, data_dir)
    return source.branch().publish(
        "artist_versions",
        history.build_scd2_history(source.read(STAGING_ARTISTS), DIM_ARTISTS),
    )


def daily_song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each song's daily popularity with a seven-day moving average."""
    source = Warehouse(spark, data_dir)
    return source.branch().publish(
        "daily_popularity", history.daily_popularity(source.read(STAGING_SONGS))
    )


def weekly_popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten largest popularity gains and drops."""
    return history.find_weekly_movers(*read_tables(spark, data_dir, STAGING_SONGS))


def playlist_addition_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a song's popularity in the week before and the week after it was added to a playlist."""
    return history.compute_addition_lift(*read_tables(spark, data_dir, STAGING_SONGS))
