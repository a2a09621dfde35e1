"""Dividing artists into segments by catalog size, popularity and era."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import all_not_null
from tracklake.models.linear import DIGITS
from tracklake.sources.scratch import materialize_with_metrics

_ARTISTS_PER_TASK = 500_000
_MIN_TASKS = 4
_SEED = 1


def cluster_artists(
    facts: DataFrame, albums: DataFrame, segments: int = 5
) -> DataFrame:
    """k-means on each artist's log number of facts, mean popularity and mean release year, standardised.

    k-means draws its start from each partition. The points are therefore partitioned and sorted by id
    alone, which gives the same segments on any cluster and for any order of the input.
    """
    coordinates = [
        F.log("facts"),
        F.col("average_popularity"),
        F.col("average_release_year"),
    ]
    artists, found = materialize_with_metrics(
        facts.join(albums, "album_id")
        .filter(all_not_null(["popularity", "release_date"]))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("facts"),
            F.avg("popularity").alias("average_popularity"),
            F.avg(F.year("release_date")).alias("average_release_year"),
        ),
        artists=F.count("*"),
        means=F.array(*map(F.avg, coordinates)),
        deviations=F.array(*map(F.stddev_pop, coordinates)),
    )
    if found["artists"] < 2:
        return artists.withColumn("segment", F.lit(0))

    point = F.array(
        *map(_standardise, coordinates, found["means"], found["deviations"])
    )
    points = artists.withColumn("point", array_to_vector(point))
    tasks = max(_MIN_TASKS, ceil(found["artists"] / _ARTISTS_PER_TASK))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=segments,
        seed=_SEED,
        maxIter=100,
        tol=0.01,
    )
    model = k_means.fit(
        points.repartition(tasks, "artist_id").sortWithinPartitions("artist_id")
    )
    return model.transform(points).drop("point")


def _standardise(value: Column, mean: float, deviation: float) -> Column:
    mean = round(mean, DIGITS)
    deviation = round(deviation, DIGITS)
    return (value - mean) / deviation if deviation else F.lit(0.0)
