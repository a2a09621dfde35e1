"""Queries on playlist snapshots: items, changes over time and artist collaborations."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import collaboration, playlists
from tracklake.schema import PLAYLIST_SNAPSHOTS
from tracklake.sources.warehouse import Warehouse


def flatten_snapshot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per valid playlist item, with its playlist, timestamp and position."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.branch().publish(
        "snapshot_items", playlists.flatten_items(warehouse.read(PLAYLIST_SNAPSHOTS))
    )


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, popularity, era and top artist of each playlist's current tracks."""
    return playlists.build_playlist_profiles(_snapshots(spark, data_dir))


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs added, removed or moved between consecutive snapshots of a playlist."""
    return playlists.compute_position_changes(_snapshots(spark, data_dir))


def playlist_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover per playlist and count the redundant fetches that found no changes."""
    return playlists.compute_daily_turnover(_snapshots(spark, data_dir))


def playlist_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period a song spent in a playlist, with its length and best position."""
    return playlists.stays(_snapshots(spark, data_dir))


def songs_listed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of songs that co-occur in at least two playlists."""
    return playlists.find_related_songs(_snapshots(spark, data_dir))


def approx_similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate playlists: pairs that share at least half of their songs."""
    return playlists.find_similar_playlists(_snapshots(spark, data_dir))


def song_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song-to-artist bridge table, including featured artists."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.branch().publish(
        "song_credits", collaboration.song_credits(warehouse.read(PLAYLIST_SNAPSHOTS))
    )


def artist_playlist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's reach across the current playlists, including featured appearances."""
    return collaboration.compute_playlist_reach(_snapshots(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into the connected components of the collaboration graph."""
    return collaboration.find_collaboration_groups(
        collaboration.build_artist_graph(_snapshots(spark, data_dir))
    )


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by their PageRank in the collaboration graph."""
    return collaboration.compute_artist_influence(
        collaboration.build_artist_graph(_snapshots(spark, data_dir))
    )


def artist_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the most connected artist."""
    return collaboration.compute_collaboration_distance(
        collaboration.build_artist_graph(_snapshots(spark, data_dir))
    )


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(PLAYLIST_SNAPSHOTS)
