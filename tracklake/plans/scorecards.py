"""Dashboard metrics on the star schema, aggregated by id and by era."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.ordered import RunningAggregate, with_running_aggregates
from tracklake.schema import INT
from tracklake.sources.scratch import materialize

# Maximum number of distinct totals in a block, which is ranked by a single task.
_TOTALS_PER_BLOCK = 4096

# Labels for the cube's grouping levels, indexed by Spark's grouping id.
_GROUPING_LEVELS = ("decade_year", "decade", "year", "total")


def build_artist_scorecards(
    artists: DataFrame, facts: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return totals, popularity rank and popularity share for every artist in the dimension."""
    totals = (
        facts.drop("duration_ms")
        .join(songs.select("song_id", "duration_ms"), "song_id", "left")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("total_songs"),
            F.count_distinct("album_id").alias("albums"),
            F.sum("popularity").alias("total_popularity"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )
    scorecards = materialize(
        artists.select("artist_id", "artist_name")
        .join(totals, "artist_id", "left")
        .fillna(0)
    )
    return scorecards.join(
        materialize(_rank_popularity_totals(scorecards)), "total_popularity"
    ).select(*scorecards.columns, "popularity_rank", "popularity_share")


def build_album_scorecards(albums: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each album's track coverage in playlists and its minimum, median and maximum popularity.

    The exact median stores one counter per distinct popularity value rather than one entry per fact row.
    """
    song_counts = facts.groupBy("album_id").agg(
        F.count_distinct("song_id").alias("songs")
    )
    popularity_stats = facts.groupBy("album_id").agg(
        F.min("popularity").alias("min_popularity"),
        F.median("popularity").alias("median_popularity"),
        F.max("popularity").alias("max_popularity"),
    )
    song_count = F.coalesce("songs", F.lit(0))
    total_tracks = F.col("total_tracks")
    return (
        albums.join(song_counts, "album_id", "left")
        .join(popularity_stats, "album_id", "left")
        .select(
            "album_id",
            "name",
            total_tracks,
            song_count.alias("songs"),
            F.when(total_tracks > 0, song_count / total_tracks).alias("coverage"),
            *popularity_stats.columns[1:],
        )
    )


def get_top_songs_by_artist(
    facts: DataFrame, songs: DataFrame, artists: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each artist's most popular songs. Spark applies the limit in every task before the shuffle."""
    popularity_window = Window.partitionBy("artist_id").orderBy(
        F.desc("popularity"), "song_id"
    )
    return (
        facts.filter(F.isnotnull("popularity"))
        .groupBy("artist_id", "song_id")
        .agg(F.max("popularity").alias("popularity"))
        .withColumn("song_rank", F.row_number().over(popularity_window))
        .filter(F.col("song_rank") <= limit)
        .join(artists, "artist_id", "left")
        .join(songs, "song_id", "left")
        .select(
            "artist_id",
            "song_rank",
            "song_id",
            "popularity",
            "song_name",
            "artist_name",
        )
    )


def era_cube(facts: DataFrame, albums: DataFrame) -> DataFrame:
    """Aggregate facts by release decade and year added, with subtotals for each and a grand total."""
    decades = albums.select(
        "album_id",
        (F.floor(F.year("release_date") / 10) * 10).cast(INT).alias("release_decade"),
    )
    cube = (
        facts.join(decades, "album_id", "left")
        .withColumn("added_year", F.year("song_added"))
        .cube("release_decade", "added_year")
        .agg(
            F.get(F.lit(list(_GROUPING_LEVELS)), F.grouping_id().cast(INT)).alias(
                "grain"
            ),
            F.count("*").alias("facts"),
            F.count_distinct("song_id").alias("songs"),
            F.count_distinct("artist_id").alias("artists"),
            F.avg("popularity").alias("average_popularity"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )
    return cube.select(
        "grain", *(column for column in cube.columns if column != "grain")
    )


def _rank_popularity_totals(scorecards: DataFrame) -> DataFrame:
    """Compute the rank and share of each distinct popularity total, which avoids sorting the artists.

    A single task processes one row per block of totals. Populating n blocks requires a grand total of about
    2,000 * n^2, so even with a trillion facts that task handles at most roughly 200,000 rows.
    """
    total = F.col("total_popularity")
    artist_count = F.col("artists")
    histogram = scorecards.groupBy(total).agg(F.count("*").alias("artists"))
    running_totals = with_running_aggregates(
        histogram.withColumn("block", F.floor(total / _TOTALS_PER_BLOCK)),
        [],
        "block",
        ["total_popularity"],
        artists_ahead=RunningAggregate(F.sum, artist_count, after=True),
        sum_ahead=RunningAggregate(F.sum, total * artist_count, after=True),
        sum_behind=RunningAggregate(F.sum, total * artist_count),
    ).fillna(0)
    return running_totals.select(
        total,
        (F.col("artists_ahead") + 1).alias("popularity_rank"),
        F.try_divide(
            total, F.col("sum_ahead") + total * artist_count + F.col("sum_behind")
        ).alias("popularity_share"),
    )
