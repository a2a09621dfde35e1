"""End-to-end CLI tests, from playlist API responses to reports."""

from pathlib import Path

import pytest

from tests.support.builders import csv_file, item, raw_file, snapshot
from tests.support.rows import assert_rows, write_tables
from tracklake import Warehouse
from tracklake.cli import main
from tracklake.queries import discover_queries
from tracklake.schema import ARTIST, DIM_SONGS, FACT_SONGS


@pytest.fixture
def answers(tmp_path) -> str:
    snapshots = [
        snapshot("p", 0, [item("a", popularity=10), item("b", popularity=20)]),
        snapshot("p", 1, [item("a")]),
    ]
    return (
        write_tables(tmp_path / "answers", playlist_snapshots=snapshots)
        + "/playlist_snapshots.parquet"
    )


def test_batch_jobs_on_real_files(spark, tmp_path, answers):
    warehouse_dir, report_dir, rebuilt_dir = (
        str(tmp_path / name) for name in ("warehouse", "report", "rebuilt")
    )
    raw_args = ["--raw", str(tmp_path / "raw")]
    csv_args = ["--csv", str(tmp_path / "csv")]
    main(["land", warehouse_dir, *raw_args, "--snapshots", answers])
    main(["transform", warehouse_dir, *raw_args, *csv_args, "--as-one-run", "--strict"])
    main(["load", warehouse_dir, *csv_args])
    main(["refresh", warehouse_dir])
    main(["query", warehouse_dir, "top_songs_by_popularity", "--output", report_dir])
    main(["rebuild", warehouse_dir, "--as-of", "2999-01-01", "--into", rebuilt_dir])

    assert (
        tmp_path / "raw/raw_data/processed/playlist_data_2024-03-01_01-00-00_p.json"
    ).is_file()
    assert_rows(spark.read.parquet(report_dir), [("Song a", 10), ("Song b", 20)])
    assert_rows(
        Warehouse(spark, rebuilt_dir).read(FACT_SONGS),
        Warehouse(spark, warehouse_dir).read(FACT_SONGS).collect(),
    )


def test_streaming_jobs_on_packed_files(spark, tmp_path, answers, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    main(["land", warehouse_dir, "--snapshots", answers])
    for jobs in (["transform"], ["load"], ["dim_songs", "fact_songs"]):
        main(["stream", warehouse_dir, *jobs])
    main(["query", warehouse_dir, "backlog_by_stage"])

    assert_rows(
        Warehouse(spark, warehouse_dir).read(DIM_SONGS).select("song_id"),
        [("a",), ("b",)],
    )
    stages = {
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    }
    assert stages == {"stage", "merge_dim_albums", "merge_dim_artists"}


def test_maintenance_commands_on_restored_warehouse(spark, tmp_path):
    # The truncated JSON document and the CSV record with missing fields are synthetic.
    files = {
        "raw_files": [raw_file("cut", "{")],
        "csv_files": [csv_file(ARTIST, 0, "rescued,Rescued,", "short")],
    }
    warehouse_dir = write_tables(tmp_path / "warehouse", **files)
    backup_dir = write_tables(
        tmp_path / "backup", fact_songs=[("s", "al", "unknown", 1, 1, None)]
    )
    main(["setup", warehouse_dir, "--restore-from", backup_dir])
    for command in ["recover", "run", "backfill", "register", "requeue", "archive"]:
        main([command, warehouse_dir])

    assert_rows(
        spark.table("analytics.dim_artists"),
        [("rescued", "Rescued", None), ("unknown", None, None)],
    )
    stored_paths = (
        Warehouse(spark, warehouse_dir).raw_store().listing().select("file_path")
    )
    assert_rows(stored_paths, [("raw_data/processed/playlist_data_cut.json",)])


def test_replay_expire_acts_and_sql_commands(spark, tmp_path):
    files = [
        raw_file(f"2024-03-0{day}_00-00-00", [item("s", popularity=day)], at=day)
        for day in (1, 2, 3)
    ]
    live_dir = write_tables(tmp_path / "live", raw_files=files)
    rebuilt_dir = str(tmp_path / "rebuilt")
    output_dir = str(tmp_path / "answer")
    main(
        [
            "replay",
            live_dir,
            "--into",
            rebuilt_dir,
            "--prefix",
            "playlist_data",
            "--link-key",
            "web",
        ]
    )
    main(["expire", rebuilt_dir, "--before", "2025-01-01"])
    main(["acts", rebuilt_dir])
    query = "SELECT *, (SELECT count(*) FROM staging.songs) AS staged FROM reports.most_popular_artists"
    main(["sql", rebuilt_dir, query, "--output", output_dir])

    assert_rows(spark.read.parquet(output_dir), [("Artist ar", 1, 2)])
    act_report = discover_queries()["most_popular_acts"](spark, rebuilt_dir)
    assert any("artist_acts" in file for file in act_report.inputFiles())
    assert_rows(act_report, [("ar", "Artist ar", 1, 1)])


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries())
    assert "None" not in descriptions.values()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in docs] == []


def test_as_one_run_requires_csv_option(capsys):
    with pytest.raises(SystemExit):
        main(["transform", "warehouse", "--as-one-run"])
    assert "needs --csv" in capsys.readouterr().err
