"""Playlist analytics on snapshots, which retain the playlist, fetch time and position that the star schema drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import truncate_to_day, to_epoch_hours
from tracklake.functions.columns import is_distinct_from
from tracklake.functions.items import album_artist_id, item_rejection_reason
from tracklake.functions.values import date_precision, parse_date, parse_time
from tracklake.operators.ordered import (
    previous_row,
    row_count,
    with_island_start,
    with_running_aggregates,
)
from tracklake.operators.set_overlap import (
    jaccard,
    find_overlapping_pairs,
    find_similar_pairs,
)
from tracklake.schema import INT, LONG
from tracklake.sources.scratch import materialize

_SNAPSHOT_KEY = ["playlist_id", "fetched_at"]

# Hours of a playlist's history that are sorted in a single task.
_HOURS_PER_BLOCK = 6


def flatten_items(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and flatten them to one typed row per valid item."""
    item = F.col("item")
    track = F.col("item.track")
    album = F.col("item.track.album")
    return (
        snapshots.dropDuplicates(_SNAPSHOT_KEY)
        .select(*_SNAPSHOT_KEY, F.posexplode("items").alias("item_index", "item"))
        .filter(item_rejection_reason(item).isNull())
        .select(
            *_SNAPSHOT_KEY,
            "item_index",
            track["id"].alias("song_id"),
            track["name"].alias("song_name"),
            track["duration_ms"].alias("duration_ms"),
            track["popularity"].cast(LONG).alias("popularity"),
            parse_time(item["added_at"]).alias("song_added"),
            album["id"].alias("album_id"),
            album["name"].alias("album_name"),
            parse_date(album["release_date"]).alias("release_date"),
            date_precision(album["release_date"]).alias("release_precision"),
            album_artist_id(track).alias("artist_id"),
            F.coalesce(F.array_size(track["artists"]), F.lit(0)).alias("track_artists"),
        )
    )


def compute_position_changes(snapshots: DataFrame) -> DataFrame:
    """Return the songs added, removed or moved between consecutive snapshots of a playlist.

    Only arrays of ids are shuffled, and each pair of arrays is compared within a single row.
    """
    old_pos = F.col("old_position")
    new_pos = F.col("new_position")
    return (
        _pair_consecutive_lists(snapshots)
        .filter(F.col("songs") != F.col("before.songs"))
        .withColumn(
            "song_id",
            F.explode(F.array_compact(F.array_union("songs", "before.songs"))),
        )
        .select(
            *_SNAPSHOT_KEY,
            F.col("before.fetched_at").alias("previous_fetched_at"),
            "song_id",
            _get_song_position("before.songs").alias("old_position"),
            _get_song_position("songs").alias("new_position"),
        )
        .filter(is_distinct_from(old_pos, new_pos))
        .withColumn(
            "change_type",
            F.when(old_pos.isNull(), "added")
            .when(new_pos.isNull(), "removed")
            .otherwise("moved"),
        )
    )


def compute_daily_turnover(snapshots: DataFrame) -> DataFrame:
    """Count each playlist's daily fetches, unchanged fetches and songs added or removed, excluding its first fetch."""

    def count_difference(songs_col: str, exclude_col: str) -> Column:
        return F.sum(
            F.array_size(F.array_except(F.array_compact(songs_col), exclude_col))
        )

    return (
        _pair_consecutive_lists(snapshots)
        .groupBy("playlist_id", truncate_to_day(F.col("fetched_at")).alias("fetch_day"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("songs") == F.col("before.songs")).alias("idle_fetches"),
            count_difference("songs", exclude_col="before.songs").alias("songs_added"),
            count_difference("before.songs", exclude_col="songs").alias(
                "songs_removed"
            ),
        )
    )


def stays(snapshots: DataFrame) -> DataFrame:
    """Return each interval of consecutive snapshots in which a playlist contains a song (gaps and islands).

    Snapshots are numbered and islands are first found within each time block, where rows are already colocated.
    Only those islands are then shuffled to be merged across blocks.
    """
    numbered = with_running_aggregates(
        _get_song_lists(snapshots),
        ["playlist_id"],
        "block",
        ["fetched_at"],
        number=row_count(),
    )
    snapshot_number = F.coalesce("number", F.lit(0))
    occurrences = numbered.select(
        "playlist_id",
        "block",
        F.posexplode("songs").alias("best_index", "song_id"),
        snapshot_number.alias("first_number"),
        snapshot_number.alias("last_number"),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
    ).filter(F.isnotnull("song_id"))

    def merge_intervals(intervals: DataFrame, key: list[str]) -> DataFrame:
        return (
            with_island_start(intervals, key, "first_number", "last_number", F.lit(1))
            .groupBy(*key, "chain_start")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("first_number", "first_seen", "best_index")
                ),
                *(F.max(name).alias(name) for name in ("last_number", "last_seen")),
            )
        )

    latest_fetches = (
        _get_successful_snapshots(snapshots)
        .groupBy("playlist_id")
        .agg(F.max("fetched_at").alias("last_seen"))
    )
    return (
        merge_intervals(
            merge_intervals(occurrences, ["playlist_id", "block", "song_id"]),
            ["playlist_id", "song_id"],
        )
        .join(
            latest_fetches.withColumn("is_latest", F.lit(True)),
            ["playlist_id", "last_seen"],
            "left",
        )
        .select(
            "playlist_id",
            "song_id",
            "first_seen",
            "last_seen",
            (F.col("last_number") - F.col("first_number") + 1).alias("snapshots"),
            (F.col("best_index") + 1).alias("best_position"),
            F.isnotnull("is_latest").alias("ongoing"),
        )
    )


def build_playlist_profiles(snapshots: DataFrame) -> DataFrame:
    """Summarize duration, popularity, release year and top artist of valid items in each playlist's latest snapshot."""
    latest_fetches = (
        _get_successful_snapshots(snapshots)
        .groupBy("playlist_id")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    valid_items = F.filter("items", lambda item: item_rejection_reason(item).isNull())
    track = F.col("track")
    top_artist = F.col("top_artist_id")
    top_artist_track_count = F.size(
        F.filter("credited", lambda artist: artist == top_artist)
    )
    return (
        snapshots.join(materialize(latest_fetches), _SNAPSHOT_KEY, "left_semi")
        .dropDuplicates(["playlist_id"])
        .select(*_SNAPSHOT_KEY, F.explode_outer(valid_items["track"]).alias("track"))
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            F.count(track).alias("tracks"),
            F.sum("track.duration_ms").alias("total_duration_ms"),
            F.avg("track.popularity").alias("average_popularity"),
            F.median(F.year(parse_date(track["album"]["release_date"]))).alias(
                "median_release_year"
            ),
            F.size(F.collect_set(album_artist_id(track))).cast(LONG).alias("artists"),
            F.mode(album_artist_id(track), deterministic=True).alias("top_artist_id"),
            F.collect_list(album_artist_id(track)).alias("credited"),
        )
        .withColumn(
            "top_artist_share",
            F.when(top_artist.isNotNull(), top_artist_track_count / F.col("tracks")),
        )
        .drop("credited")
    )


def get_playlist_songs(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (`playlist_id`, `song_id`) pairs across all snapshots."""
    playlist_songs = snapshots.select(
        "playlist_id", F.explode("items.track.id").alias("song_id")
    )
    return playlist_songs.filter(F.isnotnull("song_id")).distinct()


def find_related_songs(snapshots: DataFrame) -> DataFrame:
    """Return all pairs of songs that co-occur in at least two playlists."""
    memberships = materialize(get_playlist_songs(snapshots).toDF("element", "owner"))
    pairs = find_overlapping_pairs(memberships).select(
        "owner_a", "owner_b", "shared", jaccard()
    )
    return pairs.toDF("song_a", "song_b", "shared_playlists", "jaccard")


def find_similar_playlists(snapshots: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pairs of playlists whose song sets have a Jaccard similarity of at least `threshold`."""
    memberships = materialize(get_playlist_songs(snapshots).toDF("owner", "element"))
    pairs = find_similar_pairs(memberships, threshold).select(
        "owner_a", "owner_b", "shared", jaccard()
    )
    return pairs.toDF("playlist_a", "playlist_b", "shared_songs", "jaccard")


def _get_successful_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots of successful API calls, with their ordered track ids as `songs`."""
    return snapshots.select(
        *_SNAPSHOT_KEY, F.col("items.track.id").alias("songs")
    ).filter(F.array_size("songs") >= 0)


def _get_song_lists(snapshots: DataFrame) -> DataFrame:
    block = F.floor(to_epoch_hours(F.col("fetched_at")) / _HOURS_PER_BLOCK)
    return (
        _get_successful_snapshots(snapshots)
        .dropDuplicates(_SNAPSHOT_KEY)
        .withColumn("block", block)
    )


def _pair_consecutive_lists(snapshots: DataFrame) -> DataFrame:
    """Pair each song list with the previous one as `before`, dropping each playlist's first snapshot."""
    previous = previous_row("fetched_at", "songs")
    song_lists = with_running_aggregates(
        _get_song_lists(snapshots),
        ["playlist_id"],
        "block",
        ["fetched_at"],
        before=previous,
    )
    return song_lists.filter(F.isnotnull("before"))


def _get_song_position(songs_col: str) -> Column:
    return F.nullif(F.array_position(songs_col, F.col("song_id")), F.lit(0)).cast(INT)
