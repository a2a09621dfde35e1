"""Reports, scorecards and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import reports, scorecards, sketches
from tracklake.schema import (
    DIM_ALBUMS,
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGS,
    STAGING_SONGS,
)
from tracklake.sources.warehouse import Warehouse, read_tables


def top_songs_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular songs, sorting null popularity first and breaking ties by name."""
    return reports.top_songs(*read_tables(spark, data_dir, FACT_SONGS, DIM_SONGS))


def average_song_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average song duration in the fact table."""
    return reports.average_duration(*read_tables(spark, data_dir, FACT_SONGS))


def songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs by artist name, including artists with no songs."""
    return reports.song_counts_by_artist(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ARTISTS)
    )


def album_popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's popularity with its album name, most popular first."""
    return reports.popularity_beside_album(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS)
    )


def most_popular_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total song popularity by artist name."""
    return reports.popularity_by_artist(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ARTISTS)
    )


def popularity_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average song popularity by album release year."""
    return reports.popularity_by_year(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS)
    )


def artists_by_total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total song duration by artist name."""
    return reports.duration_by_artist(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ARTISTS, DIM_SONGS)
    )


def songs_added_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs added in each month."""
    return reports.additions_by_month(*read_tables(spark, data_dir, FACT_SONGS))


def longest_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album name with the longest total song duration."""
    return reports.longest_albums(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS, DIM_SONGS)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard cube: totals by release decade and year added, with all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    cube_df = scorecards.era_cube(
        warehouse.read(FACT_SONGS), warehouse.read(DIM_ALBUMS)
    )
    return warehouse.branch().publish("dashboard_cube", cube_df)


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist reports by id, so that namesakes stay apart, with rank and share of popularity."""
    return scorecards.build_artist_scorecards(
        *read_tables(spark, data_dir, DIM_ARTISTS, FACT_SONGS, DIM_SONGS)
    )


def album_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each album's track coverage in playlists and its popularity distribution."""
    return scorecards.build_album_scorecards(
        *read_tables(spark, data_dir, DIM_ALBUMS, FACT_SONGS)
    )


def top_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's three most popular songs."""
    return scorecards.get_top_songs_by_artist(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_SONGS, DIM_ARTISTS)
    )


def approx_distinct_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of staged songs, albums and artists per day, per week and overall."""
    return sketches.estimate_catalog_size(*read_tables(spark, data_dir, STAGING_SONGS))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of song duration by release year."""
    return sketches.duration_quantiles(
        *read_tables(spark, data_dir, FACT_SONGS, DIM_ALBUMS)
    )


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that account for roughly 0.5% or more of the staged rows, with estimated counts."""
    return sketches.estimate_frequent_artists(
        *read_tables(spark, data_dir, STAGING_SONGS)
    )
