"""Tests for scalability: column pruning, shuffle avoidance, skew handling and data skipping."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.builders import csv_file, item, raw_file, staging_row
from tests.support.plans import (
    LARGE_DATA_CONF,
    get_final_plan,
    count_scanned_rows,
    settings,
)
from tests.support.rows import assert_rows, create_df
from tracklake import Warehouse
from tracklake.functions.clock import timestamp_literal
from tracklake.models.aliases import artist_acts
from tracklake.models.popularity import predicted_popularity
from tracklake.operators import graph
from tracklake.operators.combine import union_all
from tracklake.operators.csv_checks import bad_records, validate_files
from tracklake.operators.flatten import flatten_documents, extract_rejects
from tracklake.plans import drift, load, reports, scorecards, sketches, star
from tracklake.queries import discover_queries
from tracklake.schema import (
    ARTIST,
    CSV_FILES,
    DIM_ALBUMS,
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGS,
    FILE_SCHEMA,
    PLAYLIST_SNAPSHOTS,
    RAW_FILES,
    RELEASE_CREDITS,
    STAGING_ARTISTS,
    STAGING_SONGS,
    STAR_TABLES,
    STRING,
)
from tracklake.sources import file_store
from tracklake.sources.scratch import materialize, new_scratch_path
from tracklake.sources.table import Table
from tracklake.streaming import activity, ingest, merges
from tracklake.streaming.activity import COUNTED_RUNS
from tracklake.streaming.runner import await_all


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> Warehouse:
    """Build a star schema in which one album by one artist accounts for a third of the fact rows."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("skewed")))
    row_id = F.col("id")
    for spec in STAR_TABLES:
        join_key = (
            F.when(row_id % 3 == 0, 0).otherwise(row_id)
            if spec == FACT_SONGS
            else row_id
        )
        column_exprs = {
            **dict.fromkeys(spec.columns, F.lit(None)),
            **dict.fromkeys(["song_id", "song_name"], F.md5(row_id.cast(STRING))),
            **dict.fromkeys(["popularity", "duration_ms"], F.hash(row_id)),
            **dict.fromkeys(["album_id", "artist_id"], join_key),
        }
        warehouse.table(spec).replace(
            spark.range(30_000, numPartitions=4).withColumns(column_exprs)
        )
    return warehouse


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the final plan of each Parquet write during the test, excluding streaming micro-batches."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if writer._df.inputFiles():
            plans.append(get_final_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


@pytest.mark.parametrize(
    "report",
    [reports.popularity_beside_album, sketches.duration_quantiles, scorecards.era_cube],
)
def test_album_reports_use_skew_join(spark, skewed, report):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(report(skewed.read(FACT_SONGS), skewed.read(DIM_ALBUMS)))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_denormalize_star_uses_skew_joins_for_album_and_artist(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        assert get_final_plan(star.denormalize_star(skewed)).count("skew=true") == 2


def test_ranking_uses_skew_join_for_artists_without_popularity(spark, skewed):
    sparse_facts_df = skewed.read(FACT_SONGS).filter(F.col("artist_id").endswith("1"))
    with settings(
        spark,
        LARGE_DATA_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        scorecards_df = scorecards.build_artist_scorecards(
            skewed.read(DIM_ARTISTS), sparse_facts_df, skewed.read(DIM_SONGS)
        )
        assert "skew=true" in get_final_plan(scorecards_df)


def test_popularity_prediction_uses_skew_join(spark, skewed):
    cutoff = timestamp_literal(datetime(2024, 1, 1))
    before_cutoff = timestamp_literal(datetime(2023, 1, 1))
    facts_df = skewed.read(FACT_SONGS).withColumns(
        {
            "song_added": F.when(F.hash("song_id") > 0, cutoff).otherwise(
                before_cutoff
            ),
            "popularity": F.pmod("popularity", 100),
        }
    )
    with settings(spark, LARGE_DATA_CONF):
        predictions_df = predicted_popularity(
            facts_df,
            skewed.read(DIM_ALBUMS),
            skewed.read(DIM_SONGS),
            datetime(2024, 1, 1),
        )
        assert "skew=true" in get_final_plan(predictions_df)


def test_connected_components_uses_skew_join_for_high_degree_node(
    spark, skewed, written_plans
):
    edges_df = skewed.read(FACT_SONGS).select(
        "song_id", F.concat(F.lit("the album "), "album_id").alias("album")
    )
    with settings(spark, LARGE_DATA_CONF):
        components_df = graph.connected_components(
            materialize(graph.build_undirected_graph(edges_df))
        )
        assert "skew=true" in get_final_plan(components_df)
    assert any("skew=true" in plan and "AS source" in plan for plan in written_plans)


def test_artist_alias_resolution_uses_skew_join(spark, skewed, written_plans):
    warehouse = skewed.branch(DIM_ARTISTS)
    titles_df = skewed.read(FACT_SONGS).select(
        "artist_id", F.col("song_id").alias("song_name")
    )
    warehouse.table(RELEASE_CREDITS).append(
        union_all([warehouse.read(RELEASE_CREDITS), titles_df])
    )
    source_dfs = map(
        warehouse.read,
        [DIM_ARTISTS, STAGING_ARTISTS, PLAYLIST_SNAPSHOTS, RELEASE_CREDITS],
    )
    with settings(spark, LARGE_DATA_CONF):
        spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
        artist_acts(*source_dfs)
    assert any("skew=true" in plan and "posexplode" in plan for plan in written_plans)


def test_new_songs_stream_uses_skew_join(spark, skewed, written_plans):
    warehouse = skewed.branch(DIM_ARTISTS)
    facts_df = skewed.read(FACT_SONGS)
    warehouse.table(STAGING_SONGS).append(
        warehouse.read(STAGING_SONGS).unionByName(facts_df, allowMissingColumns=True)
    )
    with settings(spark, LARGE_DATA_CONF):
        await_all(merges.start_new_songs(warehouse))
    assert "skew=true" in written_plans[-1]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("top_songs_by_popularity", "TakeOrderedAndProject"),
        ("longest_album", "TakeOrderedAndProject"),
        ("top_songs_per_artist", "row_number(), 3, Partial"),
        ("weekly_popularity_movers", "row_number(), 10, Partial"),
        ("average_song_duration", "ReadSchema: struct<duration_ms:bigint>"),
        (
            "most_popular_artists",
            "ReadSchema: struct<artist_id:string,popularity:bigint>",
        ),
        ("playlist_changes", "items:array<struct<track:struct<id:string>>>"),
        ("playlist_stays", "items:array<struct<track:struct<id:string>>>"),
        ("extract_health", "items:array<struct<added_at:string>>"),
    ],
)
def test_queries_push_down_limits_and_prune_columns(spark, sample_dir, query, expected):
    assert expected in get_final_plan(discover_queries()[query](spark, sample_dir))


def test_backlog_query_does_not_read_file_content(spark, sample_dir):
    assert "content" not in get_final_plan(
        discover_queries()["backlog_by_stage"](spark, sample_dir)
    )


def test_files_are_parsed_in_one_plan_node_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    warehouse = Warehouse(spark, sample_dir)
    for rejects_df, parser in [
        (extract_rejects(flatten_documents(warehouse.read(RAW_FILES))), "from_json"),
        (
            bad_records(validate_files(warehouse.read(CSV_FILES))),
            "regexp_extract_all(content",
        ),
    ]:
        plan = get_final_plan(rejects_df)
        assert sum(parser in line for line in plan.splitlines()) == 1
        assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "content_reads"),
    [
        ("transform_pending_snapshots", 2),
        ("replay_raw_archive", 1),
        ("snapshots_to_star", 3),
        ("recover_rejected_songs", 1),
    ],
)
def test_content_is_scanned_only_for_parsing_or_archiving(
    spark, odd_dir, written_plans, query, content_reads
):
    discover_queries()[query](spark, odd_dir)
    assert not any("InMemoryTableScan" in plan for plan in written_plans)
    assert sum("content:string" in plan for plan in written_plans) == content_reads


def test_micro_batch_content_is_rescanned_only_for_archiving(
    spark, warehouse, written_plans
):
    raw = warehouse.raw_store()
    raw.put(
        create_df(spark, FILE_SCHEMA, [raw_file(name, [item(name)]) for name in "ab"]),
        "batch-1",
    )
    await_all(ingest.start_transform(raw, warehouse.csv_store(), warehouse))
    assert not any("InMemoryTableScan" in plan for plan in written_plans)
    assert sum("content:string" in plan for plan in written_plans) == 1
    assert_rows(
        warehouse.read(ingest.TRANSFORM_LOG).select("status", "song_rows"),
        [("transformed", 1)] * 2,
    )


def test_small_load_writes_one_file_regardless_of_shuffle_partitions(spark, warehouse):
    csv = warehouse.csv_store()
    csv.put(
        create_df(
            spark, FILE_SCHEMA, [csv_file(ARTIST, stamp, "a,A,") for stamp in range(20)]
        ),
        "batch-1",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        load.load_new_files(csv, warehouse, [ARTIST])
    assert len(warehouse.read(ARTIST.staging).inputFiles()) == 1


def test_field_inventory_uses_no_python_udfs(spark, sample_dir, written_plans):
    final_plan = get_final_plan(
        drift.build_field_inventory(Warehouse(spark, sample_dir).read(RAW_FILES))
    )
    assert written_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in [final_plan, *written_plans]
    )


@pytest.mark.parametrize("long_listing", [0, 100])
def test_current_file_content_is_not_aggregated_or_shuffled(
    spark, warehouse, monkeypatch, long_listing
):
    monkeypatch.setattr(file_store, "LONG_LISTING", long_listing)
    raw = warehouse.raw_store()
    for names, text in [("abc", "old"), ("b", "new")]:
        raw.put(
            create_df(spark, FILE_SCHEMA, [raw_file(name, text) for name in names]),
            text,
        )
    files_df = raw.files()
    assert_rows(files_df.select("content"), zip(["old", "new", "old"]))
    assert "Aggregate" not in get_final_plan(
        files_df
    ) and "hashpartitioning" not in get_final_plan(files_df)


@pytest.mark.parametrize(
    ("start", "history", "result"),
    [
        (merges.start_fact_merge, FACT_SONGS, FACT_SONGS),
        (merges.start_artist_report, FACT_SONGS, merges.ARTIST_TOTALS),
        (merges.start_new_songs, DIM_SONGS, merges.NEW_SONGS),
        (
            activity.start_top_songs,
            activity.LATEST_OBSERVATIONS,
            activity.TOP_SONG_CANDIDATES,
        ),
    ],
    ids=["facts", "artist report", "new songs", "top songs"],
)
def test_incremental_batch_does_not_scan_history(
    spark, warehouse, monkeypatch, start, history, result
):
    def run_batch(ids: range) -> None:
        rows = [
            staging_row(1, **dict.fromkeys(FACT_SONGS.key, str(i)), popularity=i)
            for i in ids
        ]
        warehouse.table(STAGING_SONGS).append(
            create_df(spark, STAGING_SONGS.schema, rows)
        )
        await_all(start(warehouse))

    def read_with_scan_guard(table: Table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        failing_df = spark.range(1).select(
            *(F.raise_error("read").cast(field.dataType) for field in df.schema)
        )
        return df.union(failing_df) if table.spec == history else df

    original_read = Table.read
    run_batch(range(20))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_with_scan_guard)
        run_batch(range(18, 22))
    assert warehouse.read(result).count() == 22


def test_read_recent_skips_change_sets_from_earlier_days(spark, warehouse):
    state_table = warehouse.table(COUNTED_RUNS)
    scanned_row_counts = []
    state_table.append(
        create_df(spark, COUNTED_RUNS.schema, [{"src_day": date(2024, 2, 1)}])
    )
    for day in range(1, 7):
        batch_df = create_df(
            spark,
            COUNTED_RUNS.schema,
            [{"src_day": date(2024, 3, day), "song_id": name} for name in "abc"],
        )
        state_table.upsert(batch_df)
        scanned_row_counts.append(
            count_scanned_rows(state_table.read_recent(batch_df, "src_day"))
        )
    assert scanned_row_counts == [6] * 6


def test_read_recent_skips_days_before_batch(spark, warehouse):
    state_table = warehouse.table(COUNTED_RUNS)
    batch_dfs = [
        create_df(spark, COUNTED_RUNS.schema, [{"src_day": date(2024, 3, day)}])
        for day in (1, 2, 3)
    ]
    for batch_df in batch_dfs:
        state_table.append(batch_df)
    assert count_scanned_rows(state_table.read_recent(batch_dfs[-1], "src_day")) == 1


def test_recent_arrivals_are_found_without_reading_earlier_writes(spark, warehouse):
    raw = warehouse.raw_store()
    for name in "abc":
        raw.put(create_df(spark, FILE_SCHEMA, [raw_file(name, [])]), name)
    assert count_scanned_rows(raw.arrivals(since=3)) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "rows")
