"""Artist collaboration analytics: song credits and the graph of artists who share tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.clock import interval_since_epoch
from tracklake.functions.columns import is_distinct_from, deduplicate_array_by_key
from tracklake.operators import graph
from tracklake.operators.survivors import deduplicate_by_min
from tracklake.schema import STRING
from tracklake.sources.scratch import materialize

# Number of artists from a single lineup whose edges are generated by one task.
_ARTISTS_PER_TILE = 64


def song_credits(snapshots: DataFrame) -> DataFrame:
    """Build the bridge table from songs to all their track artists, using the latest listing of each song."""
    tracks = F.arrays_zip(
        F.col("items.track.id").alias("song_id"),
        F.col("items.track.artists").alias("credits"),
        F.col("items.track.album.artists").alias("album_credits"),
    )
    listings = (
        snapshots.select(
            "playlist_id", "fetched_at", F.posexplode(tracks).alias("index", "track")
        )
        .filter(F.isnotnull("track.song_id") & (F.array_size("track.credits") > 0))
        .select(
            "track.song_id",
            (-interval_since_epoch(F.col("fetched_at"))).alias("age"),
            "playlist_id",
            "index",
            F.transform(
                "track.credits",
                lambda credit, index: F.struct(
                    credit["id"].alias("artist_id"),
                    (index + 1).alias("credit_order"),
                    credit["name"].alias("artist_name"),
                ),
            ).alias("credits"),
            F.get("track.album_credits.id", 0).alias("album_artist_id"),
        )
    )
    return (
        deduplicate_by_min(listings, ["song_id"], ["age", "playlist_id", "index"])
        .select(
            "song_id",
            F.inline(deduplicate_array_by_key(F.col("credits"), "artist_id")),
            "album_artist_id",
        )
        .filter(F.isnotnull("artist_id"))
        .withColumn("is_album_artist", F.equal_null("artist_id", "album_artist_id"))
        .drop("album_artist_id")
    )


def compute_playlist_reach(snapshots: DataFrame) -> DataFrame:
    """Compute each track artist's playlist, listing and guest counts and best position in the latest snapshots."""
    listings = (
        snapshots.select(
            "playlist_id", "fetched_at", F.col("items.track.artists").alias("lineups")
        )
        .filter(F.array_size("lineups") >= 0)
        .groupBy("playlist_id")
        .agg(
            F.max_by(
                F.transform("lineups", lambda credits: credits["id"]), "fetched_at"
            ).alias("lineups")
        )
        .select("playlist_id", F.posexplode("lineups").alias("index", "lineup"))
        .withColumn("artist_id", F.explode(F.array_distinct(F.array_compact("lineup"))))
    )
    return listings.groupBy("artist_id").agg(
        F.count_distinct("playlist_id").alias("playlists"),
        F.count("*").alias("listings"),
        F.count_if(is_distinct_from("artist_id", F.get("lineup", 0))).alias(
            "guest_listings"
        ),
        (F.min("index") + 1).alias("best_position"),
    )


def build_artist_graph(snapshots: DataFrame) -> DataFrame:
    """Build the edge list of artists credited on the same track and materialize it to scratch storage.

    Lineups are deduplicated before they are exploded, and large lineups are split across several tasks.
    """
    lineups = (
        snapshots.select(F.explode("items.track.artists").alias("credits"))
        .select(
            F.sort_array(
                F.array_except("credits.id", F.array(F.lit(None).cast(STRING)))
            ).alias("lineup")
        )
        .filter(F.array_size("lineup") > 0)
    )
    tile_starts = F.sequence(F.lit(1), F.array_size("lineup"), F.lit(_ARTISTS_PER_TILE))
    return materialize(
        lineups.withColumn("start", F.explode(tile_starts))
        .distinct()
        .select(
            F.explode(F.slice("lineup", "start", _ARTISTS_PER_TILE)).alias("node"),
            "lineup",
        )
        .select("node", F.explode("lineup").alias("neighbour"))
        .distinct()
    )


def find_collaboration_groups(edges: DataFrame) -> DataFrame:
    """Group artists into the connected components of the collaboration graph."""
    components = graph.connected_components(edges).join(
        graph.compute_degrees(edges), "node"
    )
    return components.toDF("artist_id", "group_id", "group_size", "collaborators")


def compute_artist_influence(edges: DataFrame) -> DataFrame:
    """Compute PageRank for every artist with at least one collaborator."""
    return graph.page_rank(edges).toDF("artist_id", "collaborators", "score")


def compute_collaboration_distance(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length from each artist to the highest-degree artist, or null if unreachable."""
    degrees = graph.compute_degrees(edges)
    origin = materialize(
        degrees.orderBy(F.desc("degree"), "node").limit(1).select("node")
    )
    return degrees.join(graph.compute_hop_counts(edges, origin), "node", "left").select(
        F.col("node").alias("artist_id"), origin.scalar().alias("origin_id"), "hops"
    )
