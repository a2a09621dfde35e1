"""Queries that run a streaming job over all available staging rows and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.combine import union_all
from tracklake.schema import ENTITIES, FACT_SONGS, WAREHOUSE_TABLES
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming import activity, merges
from tracklake.streaming.runner import await_all


def staging_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row appended to the staging tables as a change feed, exactly once."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(merges.start_change_feed(branch))
    return merges.read_change_feed(branch)


def incremental_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert new staging rows into the three dimensions, handling out-of-order arrivals."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(*(merges.start_dimension_merge(branch, entity) for entity in ENTITIES))
    dimensions_df = union_all(
        branch.table(entity.dimension)
        .read()
        .withColumnsRenamed(
            {
                entity.id_column: "record_id",
                entity.name_column: "name",
                "external_url": "url",
            }
        )
        .withColumn("table_name", F.lit(entity.dimension.name))
        for entity in ENTITIES
    )
    return dimensions_df.select(
        "table_name",
        "record_id",
        "name",
        "url",
        "release_date",
        "total_tracks",
        "duration_ms",
        "version_ts",
    )


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert facts as staging rows arrive, keeping the first row received for each composite key."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(merges.start_fact_merge(branch))
    return branch.table(FACT_SONGS).read()


def stream_artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain song counts and popularity by artist name, handling renames and late-arriving artists."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(merges.start_artist_report(branch))
    return branch.read(merges.ARTIST_REPORT)


def stream_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each song once when it is first staged, unless it already exists in the warehouse."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(merges.start_new_songs(branch))
    return branch.read(merges.NEW_SONGS)


def stream_daily_artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily popularity metrics per artist, including data from late and reloaded files."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(activity.start_daily_artist_popularity(branch))
    return branch.read(activity.DAILY_ARTIST_POPULARITY)


def stream_current_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten songs ranked by their latest popularity."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(activity.start_top_songs(branch))
    return branch.read(activity.CURRENT_TOP_SONGS)


def stream_song_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each song's appearances across staged runs."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(activity.start_song_sessions(branch))
    return branch.read(activity.SONG_SESSIONS)


def stream_popularity_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sudden changes in a song's popularity between consecutive runs."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(activity.start_popularity_jumps(branch))
    return branch.read(activity.POPULARITY_JUMPS)


def stream_album_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cases where a staged song's album arrived late or is missing from the same run."""
    branch = _branch_warehouse(spark, data_dir)
    await_all(activity.start_album_arrivals(branch))
    return activity.read_album_arrivals(branch)


def _branch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir).branch(*WAREHOUSE_TABLES)
