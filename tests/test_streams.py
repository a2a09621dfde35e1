"""Tests that streaming jobs produce the same final table regardless of micro-batch boundaries and restarts."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.support.builders import hour, staging_row
from tests.support.faults import fail_after_publish, fail_before_publish
from tests.support.rows import (
    assert_matches_sql,
    assert_rows,
    create_df,
    read_rows,
    write_tables,
)
from tracklake import Warehouse
from tracklake.plans import catalog, expiry
from tracklake.schema import (
    DIM_SONGS,
    FACT_SONGS,
    SONG,
    STAGING_ALBUMS,
    STAGING_ARTISTS,
    STAGING_SONGS,
    STAR_TABLES,
    TableSpec,
)
from tracklake.sources import table
from tracklake.streaming import activity, merges
from tracklake.streaming.runner import Pace, await_all


@dataclass(frozen=True)
class StreamingJob:
    start: Callable
    result: TableSpec
    inputs: tuple[TableSpec, ...] = (STAGING_SONGS,)
    needs_load_order: bool = False
    reader: Callable[[Warehouse], DataFrame] | None = None

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.reader(warehouse) if self.reader else warehouse.read(self.result)


# Keyed by the name of the reference SQL query that produces the job's expected output.
JOBS = {
    "merge_dim_songs": StreamingJob(
        partial(merges.start_dimension_merge, entity=SONG), DIM_SONGS
    ),
    "incremental_fact_merge": StreamingJob(
        merges.start_fact_merge,
        FACT_SONGS,
        needs_load_order=True,
        reader=lambda warehouse: warehouse.table(FACT_SONGS).read(),
    ),
    "stream_artist_report": StreamingJob(
        merges.start_artist_report,
        merges.ARTIST_REPORT,
        (STAGING_SONGS, STAGING_ARTISTS),
        needs_load_order=True,
    ),
    "stream_new_songs": StreamingJob(
        merges.start_new_songs, merges.NEW_SONGS, needs_load_order=True
    ),
    "stream_daily_artist_popularity": StreamingJob(
        activity.start_daily_artist_popularity, activity.DAILY_ARTIST_POPULARITY
    ),
    "stream_current_top_songs": StreamingJob(
        activity.start_top_songs, activity.CURRENT_TOP_SONGS
    ),
    "stream_song_sessions": StreamingJob(
        activity.start_song_sessions, activity.SONG_SESSIONS
    ),
    "stream_popularity_jumps": StreamingJob(
        activity.start_popularity_jumps, activity.POPULARITY_JUMPS
    ),
    "stream_album_arrival_check": StreamingJob(
        activity.start_album_arrivals,
        activity.ALBUM_ARRIVALS,
        (STAGING_SONGS, STAGING_ALBUMS),
        reader=activity.read_album_arrivals,
    ),
}


def append_rows(warehouse: Warehouse, spec: TableSpec, *rows: dict) -> None:
    warehouse.table(spec).append(
        create_df(warehouse.spark, spec.schema, rows).coalesce(1)
    )


def deliveries(
    job: StreamingJob, data_dir: str, num_batches: int
) -> list[list[tuple[TableSpec, list[dict]]]]:
    """Split the job's input into batches, either randomly or by load time with equal timestamps kept together."""
    tables = [(spec, read_rows(data_dir, spec.name)) for spec in job.inputs]
    load_times = sorted({row["loaded_at"] for _, rows in tables for row in rows})
    rng = Random(1)
    for _, rows in tables:
        for row in rows:
            position = (
                load_times.index(row["loaded_at"]) / len(load_times)
                if job.needs_load_order
                else rng.random()
            )
            row["delivery"] = int(position * num_batches)
    return [
        [
            (spec, [row for row in rows if row["delivery"] == batch_index])
            for spec, rows in tables
        ]
        for batch_index in range(num_batches)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_failures_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(table, "MIN_CHANGE_SETS", 2)
    job = JOBS[name]
    warehouse = Warehouse(spark, odd_dir).branch(*STAR_TABLES, location=str(tmp_path))
    fault_contexts = [
        fail_after_publish(job.result.name),
        fail_before_publish(job.result.name),
        nullcontext(),
    ]
    for batch, fault_context in zip(
        deliveries(job, odd_dir, len(fault_contexts)), fault_contexts, strict=True
    ):
        for spec, rows in batch:
            append_rows(warehouse, spec, *rows)
        with fault_context:
            await_all(job.start(warehouse))
    assert_matches_sql(job.read(warehouse), name, odd_dir)


def test_change_feed_emits_each_row_exactly_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    append_rows(
        warehouse,
        STAGING_SONGS,
        staging_row(5, song_id="s"),
        staging_row(5, song_id="s"),
    )
    await_all(merges.start_change_feed(warehouse))
    append_rows(warehouse, STAGING_SONGS, staging_row(1))
    append_rows(warehouse, STAGING_SONGS, staging_row(6, song_id="t"))
    append_rows(warehouse, STAGING_ALBUMS, staging_row(1, album_id="al"))
    for _ in range(2):
        await_all(merges.start_change_feed(warehouse, Pace(max_files=1)))
        assert_rows(
            merges.read_change_feed(warehouse).select("record_id"),
            zip(["s", "s", None, "t", "al"]),
        )


def test_late_arriving_run_merges_two_sessions(warehouse):
    def ingest_and_read_sessions(*run_hours):
        append_rows(
            warehouse,
            STAGING_SONGS,
            *(
                staging_row(run_hour, song_id="s", popularity=run_hour)
                for run_hour in run_hours
            )
        )
        await_all(activity.start_song_sessions(warehouse))
        return warehouse.read(activity.SONG_SESSIONS).drop("song_id")

    first_session = (hour(0), hour(0), 1, 0)
    assert_rows(
        ingest_and_read_sessions(0, 30, 82),
        [first_session, (hour(30), hour(30), 1, 30), (hour(82), hour(82), 1, 82)],
    )
    assert_rows(
        ingest_and_read_sessions(56, 82), [first_session, (hour(30), hour(82), 3, 82)]
    )


def test_late_observations_retract_and_add_popularity_jumps(warehouse):
    def ingest_and_read_jumps(*observations):
        append_rows(
            warehouse,
            STAGING_SONGS,
            *(
                staging_row(run_hour, song_id="s", popularity=value)
                for run_hour, value in observations
            )
        )
        await_all(activity.start_popularity_jumps(warehouse))
        return warehouse.read(activity.POPULARITY_JUMPS).select(
            "src_ts", "popularity_change"
        )

    assert_rows(ingest_and_read_jumps((0, 10), (50, 20), (100, 21)), [(hour(50), 10)])
    assert_rows(
        ingest_and_read_jumps((25, 15), (100, 30), (200, 20)),
        [(hour(100), 10), (hour(200), -10)],
    )


def test_running_report_reflects_late_arriving_artist_and_rename(warehouse):
    query = merges.start_artist_report(warehouse, Pace(every="100 milliseconds"))

    def ingest_and_read_report(spec, row):
        append_rows(warehouse, spec, row)
        query.processAllAvailable()
        return warehouse.read(merges.ARTIST_REPORT)

    try:
        assert_rows(
            ingest_and_read_report(
                STAGING_SONGS,
                staging_row(1, song_id="s", album_id="al", artist_id="a", popularity=7),
            ),
            [],
        )
        assert_rows(
            ingest_and_read_report(
                STAGING_ARTISTS, staging_row(1, artist_id="a", artist_name="Old")
            ),
            [("Old", 1, 7)],
        )
        assert_rows(
            ingest_and_read_report(
                STAGING_ARTISTS, staging_row(2, artist_id="a", artist_name="New")
            ),
            [("New", 1, 7)],
        )
    finally:
        query.stop()


def test_change_feed_resumes_after_registration_and_expiry_but_rejects_replaced_table(
    spark, tmp_path
):
    rows = [staging_row(run, artist_id="a", artist_name=str(run)) for run in range(4)]
    warehouse = Warehouse(spark, write_tables(tmp_path, staging_artists=rows[:2]))
    await_all(merges.start_change_feed(warehouse))
    catalog.register_tables(warehouse)
    append_rows(warehouse, STAGING_ARTISTS, rows[2])
    expiry.expire_staging(warehouse, hour(9))
    append_rows(warehouse, STAGING_ARTISTS, rows[3])
    await_all(merges.start_change_feed(warehouse))
    assert_rows(spark.table("staging.artists").select("artist_name"), zip("23"))
    assert_rows(merges.read_change_feed(warehouse).select("record_name"), zip("0123"))

    warehouse.table(STAGING_ARTISTS).replace(warehouse.read(STAGING_ARTISTS))
    with pytest.raises(ValueError, match="was replaced"):
        merges.start_change_feed(warehouse)


def test_top_songs_promotes_non_candidate_when_candidates_lose_popularity(
    warehouse, monkeypatch
):
    monkeypatch.setattr(activity, "CONTENDERS_PER_PLACE", 2)

    def ingest_and_read_top_song(run_hour, **popularities):
        append_rows(
            warehouse,
            STAGING_SONGS,
            *(
                staging_row(run_hour, song_id=song_id, popularity=value)
                for song_id, value in popularities.items()
            )
        )
        await_all(activity.start_top_songs(warehouse, limit=1))
        return warehouse.read(activity.CURRENT_TOP_SONGS).first().song_id

    assert [
        ingest_and_read_top_song(1, a=90, b=80, c=70),
        ingest_and_read_top_song(2, a=10),
        ingest_and_read_top_song(3, b=20),
    ] == ["a", "b", "c"]
