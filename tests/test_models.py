"""Tests for model accuracy on held-out data, absence of data leakage, and handling of tiny and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.rows import assert_rows, read_rows, run_sql
from tracklake.models import exits, popularity, recommendations, segments
from tracklake.queries import learning
from tracklake.schema import DIM_ALBUMS, DIM_SONGS, FACT_SONGS, PLAYLIST_SNAPSHOTS
from tracklake.sources.warehouse import read_tables

SONG_CUTOFF = datetime(2023, 10, 1)
PLAYLIST_CUTOFF = datetime(2024, 4, 4)


def read_playlist_history(data_dir: str) -> dict[str, dict[datetime, set[str]]]:
    """Return the song IDs in each playlist's non-empty snapshots, ordered by fetch time."""
    history = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "playlist_snapshots"), key=lambda row: row["fetched_at"]
    ):
        if row["items"]:
            songs = {
                entry["track"]["id"]
                for entry in row["items"]
                if entry and entry["track"]
            }
            history[row["playlist_id"]][row["fetched_at"]] = songs - {None}
    return history


def check_predictions(rows: list, data_dir: str) -> None:
    held_out_facts = [
        fact
        for fact in read_rows(data_dir, "fact_songs")
        if (fact["song_added"] or datetime.min) >= SONG_CUTOFF
    ]
    assert Counter(row[:4] for row in rows) == Counter(
        tuple(fact.values())[:4] for fact in held_out_facts
    )
    assert all(0 <= row.predicted_popularity <= 100 for row in rows)


def check_exits(rows: list, data_dir: str) -> None:
    expected = [
        (playlist, song, song not in snapshots[max(snapshots)])
        for playlist, snapshots in read_playlist_history(data_dir).items()
        if len(snapshots) > 1 and min(snapshots) >= PLAYLIST_CUTOFF
        for song in snapshots[min(snapshots)]
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(0 <= row.exit_probability <= 1 for row in rows)


def read_initial_songs(data_dir: str) -> dict[str, set[str]]:
    initial_songs = {
        playlist: next(filter(None, snapshots.values()), None)
        for playlist, snapshots in read_playlist_history(data_dir).items()
    }
    return {playlist: songs for playlist, songs in initial_songs.items() if songs}


def check_recommendations(rows: list, data_dir: str) -> None:
    initial_songs = read_initial_songs(data_dir)
    catalog = set().union(*initial_songs.values())
    assert {row.playlist_id for row in rows} <= set(initial_songs)
    for playlist, songs in initial_songs.items():
        playlist_rows = sorted(row for row in rows if row.playlist_id == playlist)
        assert [row.place for row in playlist_rows] == list(
            range(1, min(10, len(catalog - songs)) + 1)
        )
        assert len({row.song_id for row in playlist_rows} & (catalog - songs)) == len(
            playlist_rows
        )
        assert [row.score for row in playlist_rows] == sorted(
            (row.score for row in playlist_rows), reverse=True
        )


def check_segments(result, data_dir: str) -> None:
    features_sql = """
        SELECT artist_id, count(*), avg(popularity), avg(year(release_date))
        FROM fact_songs JOIN dim_albums USING (album_id)
        WHERE popularity IS NOT NULL AND release_date IS NOT NULL
        GROUP BY ALL
    """
    assert_rows(
        result.filter(F.col("segment").between(0, 4)).drop("segment"),
        run_sql(features_sql, data_dir).to_pylist(),
    )


def test_popularity_predictions_beat_mean_baseline_without_leakage(spark, large_dir):
    rows = learning.predict_song_popularity(spark, large_dir).collect()
    check_predictions(rows, large_dir)

    facts, albums, songs = read_tables(
        spark, large_dir, FACT_SONGS, DIM_ALBUMS, DIM_SONGS
    )
    is_training = F.col("song_added") < SONG_CUTOFF.isoformat()
    training_mean = facts.filter(is_training).agg(F.avg("popularity")).first()[0]
    actual, predicted = np.array(
        [row[3:] for row in rows if row.actual_popularity is not None]
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - training_mean
    )

    masked_facts = facts.withColumn(
        "popularity", F.when(is_training, F.col("popularity"))
    ).repartition(3)
    masked_predictions = popularity.predicted_popularity(
        masked_facts, albums, songs, SONG_CUTOFF
    )
    assert_rows(
        masked_predictions.drop("actual_popularity"),
        [(*row[:3], row.predicted_popularity) for row in rows],
    )


def test_exit_predictions_meet_auc_threshold_without_leakage(spark, large_dir):
    rows = learning.predict_playlist_exits(spark, large_dir).collect()
    check_exits(rows, large_dir)

    exited_scores, retained_scores = (
        [row.exit_probability for row in rows if row.exited == exited]
        for exited in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(exited_scores, retained_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.65

    [snapshots] = read_tables(spark, large_dir, PLAYLIST_SNAPSHOTS)
    first_fetched_at = F.min(
        F.when(F.array_size("items") > 0, F.col("fetched_at"))
    ).over(Window.partitionBy("playlist_id"))
    is_held_out = (first_fetched_at >= PLAYLIST_CUTOFF.isoformat()) & (
        F.col("fetched_at") > first_fetched_at
    )
    masked_snapshots = snapshots.withColumn(
        "items", F.when(is_held_out, F.slice("items", 1, 1)).otherwise(F.col("items"))
    )
    masked_predictions = exits.predict_exit_probabilities(
        masked_snapshots, PLAYLIST_CUTOFF
    )
    assert_rows(
        masked_predictions.drop("exited"),
        [(*row[:2], row.exit_probability) for row in rows],
    )


def test_recommendations_beat_frequency_baseline_without_leakage(
    spark, large_dir, monkeypatch
):
    rows = learning.recommend_playlist_songs(spark, large_dir).collect()
    check_recommendations(rows, large_dir)

    initial_songs = read_initial_songs(large_dir)
    all_songs_by_playlist = {
        playlist: set().union(*history.values())
        for playlist, history in read_playlist_history(large_dir).items()
    }
    song_frequencies = Counter(
        song for songs in initial_songs.values() for song in songs
    )
    baseline_ranking = sorted(
        song_frequencies, key=lambda song: (-song_frequencies[song], song)
    )
    baseline_hits = sum(
        len(
            all_songs_by_playlist[playlist].intersection(
                [song for song in baseline_ranking if song not in songs][:10]
            )
        )
        for playlist, songs in initial_songs.items()
    )
    assert (
        sum(row.song_id in all_songs_by_playlist[row.playlist_id] for row in rows)
        >= 1.25 * baseline_hits
    )

    [snapshots] = read_tables(spark, large_dir, PLAYLIST_SNAPSHOTS)
    snapshots_with_songs = snapshots.filter(
        F.array_size(F.array_compact("items.track.id")) > 0
    )
    first_snapshot_keys = snapshots_with_songs.groupBy("playlist_id").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    monkeypatch.setattr(recommendations, "MEMBERS_PER_SHARD", 5)
    assert_rows(
        recommendations.recommend_songs(
            snapshots.join(first_snapshot_keys, first_snapshot_keys.columns)
        ),
        rows,
    )


def test_segments_are_compact_and_independent_of_input_order(spark, large_dir):
    result = learning.segment_artists(spark, large_dir)
    check_segments(result, large_dir)

    rows = result.collect()
    labels = np.array([row.segment for row in rows])
    points = np.array(
        [
            (np.log(row.facts), row.average_popularity, row.average_release_year)
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.9

    facts, albums = read_tables(spark, large_dir, FACT_SONGS, DIM_ALBUMS)
    assert_rows(segments.cluster_artists(facts.repartition(3), albums), rows)


def test_models_return_complete_results_on_edge_case_tables(spark, awkward_dir):
    check_predictions(
        learning.predict_song_popularity(spark, awkward_dir).collect(), awkward_dir
    )
    check_exits(
        learning.predict_playlist_exits(spark, awkward_dir).collect(), awkward_dir
    )
    check_recommendations(
        learning.recommend_playlist_songs(spark, awkward_dir).collect(), awkward_dir
    )
    check_segments(learning.segment_artists(spark, awkward_dir), awkward_dir)
