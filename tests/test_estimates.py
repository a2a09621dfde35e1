"""Tests that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.rows import read_rows
from tracklake.plans.sketches import duration_quantiles, estimate_frequent_artists
from tracklake.queries import reports


@pytest.fixture(scope="module", params=["large", "odd", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_are_within_five_percent(spark, folder):
    songs_by_period = defaultdict(list)
    for song in read_rows(folder, "staging_songs"):
        day = song["src_ts"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            songs_by_period[period].append(song)

    estimates = reports.approx_distinct_catalog(spark, folder).collect()
    assert len(estimates) == len(songs_by_period)
    for estimate in estimates:
        songs = songs_by_period[estimate.grain, estimate.period_start]
        assert estimate.row_count == len(songs)
        for entity in ("song", "album", "artist"):
            exact_count = len({song[f"{entity}_id"] for song in songs} - {None})
            assert estimate[f"{entity}s"] == pytest.approx(exact_count, rel=0.05)


def test_quantiles_are_observed_durations_within_one_percent_rank_error(spark, folder):
    release_dates = {
        album["album_id"]: album["release_date"]
        for album in read_rows(folder, "dim_albums")
    }
    durations_by_year = defaultdict(list)
    for fact in read_rows(folder, "fact_songs"):
        if fact["duration_ms"] is not None and fact["album_id"] in release_dates:
            durations_by_year[
                getattr(release_dates[fact["album_id"]], "year", None)
            ].append(fact["duration_ms"])

    estimates = reports.approx_duration_quantiles(spark, folder).collect()
    assert len(estimates) == len(durations_by_year)
    for year, fact_count, *quantiles in estimates:
        durations = sorted(durations_by_year[year])
        tolerance = 0.01 * fact_count + 1
        assert fact_count == len(durations)
        assert quantiles == sorted(quantiles)
        for probability, duration in zip([0.1, 0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = bisect_left(durations, duration) + 1
            max_rank = bisect_right(durations, duration)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * fact_count
                <= max_rank + tolerance
            )


def test_finds_all_frequent_artists_with_counts_within_tolerance(spark, folder):
    counts = Counter(
        song["artist_id"]
        for song in read_rows(folder, "staging_songs")
        if song["artist_id"] is not None
    )
    total = counts.total()
    estimates = reports.approx_frequent_artists(spark, folder).collect()
    assert {row.artist_id for row in estimates} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for artist_id, estimated_rows, total_rows in estimates:
        assert total_rows == total
        assert counts[artist_id] >= 0.004 * total
        assert estimated_rows == pytest.approx(counts[artist_id], abs=0.001 * total)


def test_finds_frequent_artist_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    artist_id = (
        F.when(row_id % 200 == 0, "frequent")
        .when(row_id % 300 == 1, "rarer")
        .otherwise(row_id.cast("string"))
    )
    [estimate] = estimate_frequent_artists(
        spark.range(600_000, numPartitions=20).select(artist_id.alias("artist_id"))
    ).collect()
    assert estimate == ("frequent", pytest.approx(3000, abs=300), 600_000)


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    facts = spark.range(600_000, numPartitions=40).selectExpr(
        "id * 7919 % 600000 AS duration_ms", "'al' AS album_id"
    )
    albums = spark.sql("SELECT 'al' AS album_id, DATE '1999-01-01' AS release_date")
    assert duration_quantiles(facts, albums).first()[2:] == pytest.approx(
        (60_000, 300_000, 540_000, 594_000), abs=6000
    )
