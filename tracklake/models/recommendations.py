"""Recommend songs for playlists using collaborative filtering over groups of similar playlists.

Playlists are grouped by several independent MinHashes of their songs (Das, Datar, Garg and Rajaram, 2007).
The more rare songs two playlists share, the more often they land in the same group. A song's score is its
maximum share of playlists in any of these groups. There is no pairwise comparison, so the cost scales
with the number of playlist-song rows, regardless of how popular a song is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.merge import anti_join
from tracklake.operators.skew import explode_salts, salt, with_group_aggregates
from tracklake.schema import LONG
from tracklake.sources.scratch import materialize, materialize_with_metrics

_NUM_GROUPINGS = 16

# A global group of all playlists pads short recommendation lists. It has a lower weight than the MinHash groups.
_GLOBAL_GROUPING = -1
_GLOBAL_GROUP_WEIGHT = 0.3

# Larger groups are salted into shards, and the group's top songs are replicated to each shard.
MEMBERS_PER_SHARD = 1000

_GROUP_KEY = ["grouping", "anchor"]


def recommend_songs(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` songs per playlist that are in another playlist's earliest snapshot but not in its own."""
    playlist_songs, metrics = materialize_with_metrics(
        _get_earliest_playlist_songs(snapshots), longest=F.max("length")
    )
    members = materialize(_assign_taste_groups(playlist_songs))

    # A playlist excludes only its own songs, so each group needs at most `limit` plus the longest playlist's length.
    top_songs = _get_top_songs_by_group(
        playlist_songs, members, depth=limit + (metrics["longest"] or 0)
    )
    num_shards = F.ceil(F.col("members") / MEMBERS_PER_SHARD)
    scores = (
        members.withColumn("shard", salt("playlist_id", num_shards))
        .join(
            top_songs.withColumn("shard", explode_salts(num_shards)),
            [*_GROUP_KEY, "shard"],
        )
        .groupBy("playlist_id", "song_id", "holders")
        .agg(F.max("share").alias("score"))
    )
    candidates = anti_join(scores, playlist_songs, ["playlist_id", "song_id"])
    return _get_top_n_per_key(candidates, ["playlist_id"], "score", limit).select(
        "playlist_id", "place", "song_id", "score"
    )


def _get_earliest_playlist_songs(snapshots: DataFrame) -> DataFrame:
    """Return the songs in each playlist's earliest non-empty snapshot.

    `length` is the snapshot's distinct song count, and `holders` is the number of playlists containing the song.
    """
    playlist_songs = (
        snapshots.withColumn(
            "songs", F.array_distinct(F.array_compact("items.track.id"))
        )
        .filter(F.array_size("songs") > 0)
        .groupBy("playlist_id")
        .agg(F.min_by("songs", "fetched_at").alias("songs"))
        .select(
            "playlist_id",
            F.explode("songs").alias("song_id"),
            F.array_size("songs").alias("length"),
        )
    )
    return with_group_aggregates(
        playlist_songs, ["song_id"], "playlist_id", holders=(F.sum, F.lit(1))
    )


def _assign_taste_groups(playlist_songs: DataFrame) -> DataFrame:
    """Return each playlist's group memberships, with the group size in `members`.

    Groups are keyed by a weighted MinHash of the songs shared with other playlists, favouring rare songs.
    """

    def build_group_key(grouping: int, anchor: Column) -> Column:
        return F.struct(F.lit(grouping).alias("grouping"), anchor.alias("anchor"))

    def build_minhash_key(grouping: int) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(grouping), "song_id"), 11) + 1
        ) / float(2**53)
        weighted_hash = F.when(F.col("holders") > 1, -F.log(uniform) * F.col("holders"))
        return build_group_key(grouping, F.min_by(F.xxhash64("song_id"), weighted_hash))

    groups = F.array(
        build_group_key(_GLOBAL_GROUPING, F.lit(0).cast(LONG)),
        *map(build_minhash_key, range(_NUM_GROUPINGS))
    )
    memberships = (
        playlist_songs.groupBy("playlist_id")
        .agg(groups.alias("groups"))
        .select("playlist_id", F.inline("groups"))
        .filter(F.isnotnull("anchor"))
    )
    return with_group_aggregates(
        memberships, _GROUP_KEY, "playlist_id", members=(F.sum, F.lit(1))
    )


def _get_top_songs_by_group(
    playlist_songs: DataFrame, members: DataFrame, depth: int
) -> DataFrame:
    """Return each group's `depth` most frequent songs and their `share` of members, excluding songs all members have."""
    song_counts = (
        playlist_songs.join(members, "playlist_id")
        .groupBy(*_GROUP_KEY, "members", "song_id", "holders")
        .agg(F.count("*").alias("listings"))
        .filter(F.col("listings") < F.col("members"))
    )
    weight = F.when(
        F.col("grouping") == _GLOBAL_GROUPING, _GLOBAL_GROUP_WEIGHT
    ).otherwise(1.0)
    share = weight * F.col("listings") / (F.col("members") + 1)
    return (
        _get_top_n_per_key(song_counts, _GROUP_KEY, "listings", depth)
        .withColumn("share", share)
        .drop("place")
    )


def _get_top_n_per_key(
    rows: DataFrame, key: list[str], score_column: str, limit: int
) -> DataFrame:
    """Return the top songs per key, with their rank in `place`. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy(key).orderBy(
        F.desc(score_column), F.desc("holders"), "song_id"
    )
    return rows.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= limit
    )
