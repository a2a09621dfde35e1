"""Standard reports on the star schema.

Facts are pre-aggregated by id before joining a dimension, so a skewed artist or album key contributes
one row to the join. Sorts treat null as the largest value, and a secondary sort key spreads frequent values
across tasks. Reports grouped by name combine ids that share a name; `scorecards` has the same metrics by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import truncate_to_month


def top_songs(facts: DataFrame, songs: DataFrame, limit: int = 10) -> DataFrame:
    return (
        facts.join(songs, "song_id")
        .select("song_name", "popularity")
        .orderBy(F.desc_nulls_first("popularity"), F.asc_nulls_last("song_name"))
        .limit(limit)
    )


def average_duration(facts: DataFrame) -> DataFrame:
    return facts.agg(F.avg("duration_ms").alias("average_duration_ms"))


def artist_totals(facts: DataFrame) -> DataFrame:
    """Return `total_songs` and `total_popularity` for each `artist_id`."""
    return facts.groupBy("artist_id").agg(
        F.count("*").alias("total_songs"), F.sum("popularity").alias("total_popularity")
    )


def sum_totals(totals: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the output of `artist_totals` by `group_columns`."""
    return totals.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in ("total_songs", "total_popularity"))
    )


def artist_report(totals: DataFrame, artists: DataFrame) -> DataFrame:
    """Aggregate `artist_totals` by artist name, excluding artists missing from the dimension."""
    return sum_totals(totals.join(artists, "artist_id"), "artist_name")


def song_counts_by_artist(facts: DataFrame, artists: DataFrame) -> DataFrame:
    return (
        artists.join(artist_totals(facts), "artist_id", "left")
        .groupBy("artist_name")
        .agg(F.coalesce(F.sum("total_songs"), F.lit(0)).alias("total_songs"))
        .orderBy(F.desc("total_songs"), "artist_name")
    )


def popularity_by_artist(facts: DataFrame, artists: DataFrame) -> DataFrame:
    report = artist_report(artist_totals(facts), artists)
    return report.drop("total_songs").orderBy(
        F.desc_nulls_first("total_popularity"), "artist_name"
    )


def popularity_by_act(facts: DataFrame, acts: DataFrame) -> DataFrame:
    """Sum songs and popularity by act. `models.aliases` merges spelling variants and separates same-name artists."""
    report = sum_totals(
        artist_totals(facts).join(acts, "artist_id"), "act_id", "act_name"
    )
    return report.orderBy(F.desc_nulls_first("total_popularity"), "act_id")


def popularity_beside_album(facts: DataFrame, albums: DataFrame) -> DataFrame:
    return (
        facts.join(albums, "album_id")
        .orderBy(F.desc_nulls_first("popularity"), "song_id")
        .select("name", "popularity")
    )


def popularity_by_year(facts: DataFrame, albums: DataFrame) -> DataFrame:
    return (
        facts.groupBy("album_id")
        .agg(F.sum("popularity").alias("total"), F.count("popularity").alias("rated"))
        .join(albums, "album_id")
        .groupBy(F.year("release_date").alias("release_year"))
        .agg(F.try_divide(F.sum("total"), F.sum("rated")).alias("average_popularity"))
        .orderBy(F.asc_nulls_last("release_year"))
    )


def duration_by_artist(
    facts: DataFrame, artists: DataFrame, songs: DataFrame
) -> DataFrame:
    artist_names = artists.select("artist_id", "artist_name")
    return _duration_by_name(facts, songs, artist_names).orderBy(
        F.desc_nulls_first("total_duration_ms"), "artist_name"
    )


def additions_by_month(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(truncate_to_month(F.col("song_added")).alias("month_added"))
        .agg(F.count("*").alias("songs_added"))
        .orderBy(F.asc_nulls_last("month_added"))
    )


def longest_albums(
    facts: DataFrame, albums: DataFrame, songs: DataFrame, limit: int = 1
) -> DataFrame:
    album_names = albums.select("album_id", F.col("name").alias("album_name"))
    return (
        _duration_by_name(facts, songs, album_names)
        .orderBy(
            F.desc_nulls_first("total_duration_ms"), F.asc_nulls_last("album_name")
        )
        .limit(limit)
    )


def _duration_by_name(
    facts: DataFrame, songs: DataFrame, name_lookup: DataFrame
) -> DataFrame:
    """Sum the song dimension's durations, counted once per fact row, by the name in `name_lookup` (id, name)."""
    id_column, name_column = name_lookup.columns
    return (
        facts.select(id_column, "song_id")
        .join(songs, "song_id")
        .groupBy(id_column)
        .agg(F.sum("duration_ms").alias("duration_ms"))
        .join(name_lookup, id_column)
        .groupBy(name_column)
        .agg(F.sum("duration_ms").alias("total_duration_ms"))
    )
