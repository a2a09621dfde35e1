"""Tests for landing, transforming and archiving snapshots: reruns, failure recovery and concurrent file arrivals."""

import json

import pytest

from tests.support.builders import artist, hour, item, raw_file, snapshot
from tests.support.faults import fail_before_publish
from tests.support.rows import assert_rows, create_df, read_rows
from tracklake import FolderStore
from tracklake.functions.snapshot_json import MAX_DEPTH
from tracklake.operators.flatten import flatten_documents, extract_rejects
from tracklake.plans.drift import build_field_inventory
from tracklake.plans.flows import run_pipeline
from tracklake.plans.landing import (
    FAILED_CALLS,
    archive_pending_folder,
    land_snapshots,
    requeue_quarantined,
)
from tracklake.plans.replay import replay_archive
from tracklake.plans.transform import (
    QUARANTINE,
    RejectedInputError,
    transform_pending_per_snapshot,
    transform_pending,
)
from tracklake.schema import (
    ARTIST,
    FILE_SCHEMA,
    PLAYLIST_SNAPSHOTS,
    SONG,
    STAGING_SONGS,
    SnapshotFormat,
)
from tracklake.sources.csv_folder import read_csv
from tracklake.sources.table import new_tag
from tracklake.streaming.ingest import TRANSFORM_LOG, start_transform
from tracklake.streaming.runner import await_all

# Synthetic document that simulates an interrupted upload.
TRUNCATED_JSON = '{"items": [{"added_'


@pytest.fixture(params=["packed", "folder"])
def raw(request, spark, warehouse, tmp_path):
    return (
        warehouse.raw_store()
        if request.param == "packed"
        else FolderStore(spark, str(tmp_path / "raw files"))
    )


@pytest.fixture
def put(spark):
    return lambda store, *files: store.put(
        create_df(spark, FILE_SCHEMA, files), new_tag()
    )


def read_store_files(store) -> dict[str, str]:
    """Return a raw store's file contents, keyed by folder and short name, such as 'processed/a'."""
    return {
        file.file_path.removeprefix("raw_data/")
        .replace("playlist_data_", "")
        .removesuffix(".json"): file.content
        for file in store.files().collect()
    }


def test_landing_preserves_api_responses(spark, warehouse, raw, odd_dir):
    responses = sorted(
        read_rows(odd_dir, "playlist_snapshots"),
        key=lambda response: response["fetched_at"],
    )
    land_snapshots(
        create_df(spark, PLAYLIST_SNAPSHOTS.schema, responses), raw, warehouse
    )
    expected = {
        f"to_processed/{response.pop('fetched_at'):%F_%H-%M-%S}_{response['playlist_id']}": response
        for response in responses
        if response["items"] is not None
    }
    stored = read_store_files(raw)
    assert {name: json.loads(text) for name, text in stored.items()} == expected
    assert not any("\n" in text for text in stored.values())


def test_landing_is_idempotent_and_later_call_in_same_second_overwrites(
    spark, warehouse, raw, caplog
):
    def land_and_read_totals(*responses):
        land_snapshots(
            create_df(spark, PLAYLIST_SNAPSHOTS.schema, responses), raw, warehouse
        )
        return [json.loads(text)["total"] for text in read_store_files(raw).values()]

    snapshots = snapshot("p", 0, []), snapshot("p", 1, None)
    assert land_and_read_totals(*snapshots) == land_and_read_totals(*snapshots) == [0]
    assert land_and_read_totals(snapshot("p", 0.0001, [item("s")])) == [1]
    assert warehouse.read(FAILED_CALLS).count() == 1
    assert caplog.text.count("1 calls failed") == 1


def test_earlier_call_in_same_second_does_not_overwrite_later_call(
    spark, warehouse, raw
):
    for response in [snapshot("p", 0.0001, [item("s")]), snapshot("p", 0, [])]:
        land_snapshots(
            create_df(spark, PLAYLIST_SNAPSHOTS.schema, [response]), raw, warehouse
        )
    assert [json.loads(text)["total"] for text in read_store_files(raw).values()] == [1]


def test_interrupted_archive_resumes_without_data_loss(raw, put):
    put(raw, raw_file("a", "text"))
    with fail_before_publish("originals"):
        archive_pending_folder(raw)
    assert read_store_files(raw) == {"to_processed/a": "text", "processed/a": "text"}
    archive_pending_folder(raw)
    assert read_store_files(raw) == {"processed/a": "text"}


def test_files_that_arrive_while_archiving_stay_pending(raw, put, monkeypatch):
    original_retire = raw.retire

    def retire_after_arrivals(files, tag):
        put(raw, raw_file("a", "rewritten"), raw_file("b", "new"))
        original_retire(files, tag)

    put(raw, raw_file("a", "old"))
    monkeypatch.setattr(raw, "retire", retire_after_arrivals)
    archive_pending_folder(raw)
    assert read_store_files(raw) == {
        "processed/a": "old",
        "to_processed/a": "rewritten",
        "to_processed/b": "new",
    }


def test_transform_keeps_all_songs_and_first_record_per_artist(
    spark, warehouse, raw, put, tmp_path
):
    first, second, third = (artist("ar", name) for name in ("Z", "B", "A"))
    put(
        raw,
        raw_file("b", [item("s", artists=(third,))]),
        raw_file(
            "a",
            [None, item("s", artists=(first, second)), item("s", artists=(second,))],
            at=5,
        ),
        raw_file("c", TRUNCATED_JSON),
    )
    output_dir = str(tmp_path / "csv")
    run_stamps = transform_pending(raw, output_dir, warehouse)

    assert_rows(
        read_csv(spark, SONG, output_dir, run_stamps).select("song_id"), [("s",)] * 3
    )
    assert_rows(
        read_csv(spark, ARTIST, output_dir, run_stamps).select("artist_name"), [("Z",)]
    )
    assert_rows(
        warehouse.read(QUARANTINE).select("item_index", "reason"),
        [(0, "no_track"), (None, "unreadable")],
    )
    assert set(read_store_files(raw)) == {
        "processed/a",
        "processed/b",
        "processed/c",
        "quarantined/c",
    }
    assert transform_pending(raw, output_dir, warehouse) == []

    requeue_quarantined(raw)
    assert set(read_store_files(raw)) == {
        "processed/a",
        "processed/b",
        "processed/c",
        "to_processed/c",
    }


@pytest.mark.parametrize(
    "step", ["quarantine/", "song_transformed", "copies", "originals"]
)
def test_interrupted_transform_resumes_with_original_input_files(
    spark, warehouse, put, tmp_path, step
):
    raw = warehouse.raw_store()
    output_dir = str(tmp_path / "csv")
    put(raw, raw_file("a", [item("early"), None]))
    with fail_before_publish(step):
        transform_pending(raw, output_dir, warehouse)
    assert "to_processed/a" in read_store_files(raw)

    put(raw, raw_file("b", [item("late")]))
    resumed_stamp, new_stamp = transform_pending(raw, output_dir, warehouse)
    assert_rows(
        read_csv(spark, SONG, output_dir, [resumed_stamp]).select("song_id"),
        [("early",)],
    )
    assert_rows(
        read_csv(spark, SONG, output_dir, [new_stamp]).select("song_id"), [("late",)]
    )
    assert warehouse.read(QUARANTINE).count() == 1
    assert set(read_store_files(raw)) == {"processed/a", "processed/b"}


def test_strict_mode_rejects_batch_until_malformed_file_is_fixed(warehouse, put):
    raw = warehouse.raw_store()
    csv = warehouse.csv_store()
    put(raw, raw_file("a", [item("s")]), raw_file("b", TRUNCATED_JSON))
    with pytest.raises(RejectedInputError, match="unreadable"):
        transform_pending_per_snapshot(raw, csv, warehouse, strict=True)
    assert set(read_store_files(raw)) == {"to_processed/a", "to_processed/b"}
    assert csv.files().isEmpty()

    put(raw, raw_file("b", []))
    transform_pending_per_snapshot(raw, csv, warehouse, strict=True)
    assert set(read_store_files(raw)) == {"processed/a", "processed/b"}
    assert csv.files().count() == 6


def test_stream_transforms_files_exactly_once_across_restart(warehouse, raw, put):
    csv = warehouse.csv_store()
    put(raw, raw_file("a", [item("s"), None]))
    with fail_before_publish("copies"):
        await_all(start_transform(raw, csv, warehouse))
    assert "to_processed/a" in read_store_files(raw)

    put(raw, raw_file("b", []), raw_file("c", TRUNCATED_JSON))
    await_all(start_transform(raw, csv, warehouse))
    assert set(read_store_files(raw)) == {"processed/a", "processed/b", "quarantined/c"}
    assert csv.arrivals().count() == 6
    assert warehouse.read(QUARANTINE).count() == 2
    log_df = warehouse.read(TRANSFORM_LOG).select("status", "song_rows", "broken_items")
    assert_rows(
        log_df, [("transformed", 1, 1), ("transformed", 0, 0), ("unreadable", 0, 0)]
    )


def test_folder_store_rejects_path_traversal(spark, tmp_path, put):
    with pytest.raises(Exception, match="outside the store"):
        put(
            FolderStore(spark, str(tmp_path / "raw")),
            raw_file("/../../../../escaped", []),
        )


def test_response_is_not_landed_again_after_failure_or_archiving(spark, warehouse, raw):
    responses_df = create_df(
        spark, PLAYLIST_SNAPSHOTS.schema, [snapshot("p", 0, [item("s")])]
    )
    with fail_before_publish("landed"):
        land_snapshots(responses_df, raw, warehouse)
    archive_pending_folder(raw)
    for _ in range(2):
        land_snapshots(responses_df, raw, warehouse)
    assert set(read_store_files(raw)) == {"processed/2024-03-01_00-00-00_p"}


def test_empty_and_unusually_named_files_are_quarantined_or_archived(
    warehouse, raw, put
):
    names = ["_x", ".hidden", "_folder/deep/er/file", "12:00:00", "empty"]
    files = {name: "" if name == "empty" else name for name in names}
    put(
        raw,
        raw_file("void", ""),
        *(
            (f"raw_data/to_processed/{name}", hour(0), text)
            for name, text in files.items()
        ),
    )
    await_all(start_transform(raw, warehouse.csv_store(), warehouse))
    archive_pending_folder(raw)
    assert_rows(warehouse.read(QUARANTINE).select("reason"), [("unreadable",)])
    assert read_store_files(raw) == {
        "quarantined/void": "",
        **{f"processed/{name}": text for name, text in files.items()},
    }


def test_pipeline_and_replay_support_custom_format_and_colons_in_file_names(
    spark, warehouse, put, tmp_path
):
    raw = FolderStore(spark, str(tmp_path / "raw"))
    snapshot_format = SnapshotFormat("top.hits", "open.link")
    document = json.dumps(
        {
            "items": [
                item("s", external_urls={"open.link": "right", "web": "wrong"}),
                None,
            ]
        }
    )
    put(
        raw,
        ("raw_data/to_processed/top.hits_2024-03-01_05:00:00.json", hour(9), document),
        raw_file("other", []),
    )
    run_pipeline(raw, warehouse.csv_store(), warehouse, form=snapshot_format)
    rebuilt_warehouse = warehouse.branch()
    for _ in range(2):
        replay_archive(raw, rebuilt_warehouse, snapshot_format)
    for target_warehouse in (warehouse, rebuilt_warehouse):
        assert_rows(
            target_warehouse.read(STAGING_SONGS).select("url", "src_ts"),
            [("right", hour(5))],
        )
        assert_rows(target_warehouse.read(QUARANTINE).select("reason"), [("no_track",)])


def test_trailing_text_and_excessive_nesting_are_reported_as_rejects(spark):
    def build_nested_json(levels: int) -> str:
        return '{"items": [], "x": ' + "[" * (levels - 1) + "]" * (levels - 1) + "}"

    # Synthetic inputs: text that tries to close the parser's JSON envelope, and brackets inside a string literal.
    payloads = [
        '{"items":[]},null]} junk',
        '{"items":[]},{}]}',
        '{"items":[]}],"entries":[{},{"items":[]}',
    ]
    texts = [
        *payloads,
        '{"items": "' + "[" * 2000,
        build_nested_json(12),
        build_nested_json(MAX_DEPTH + 1),
        build_nested_json(12_000),
        build_nested_json(MAX_DEPTH),
    ]
    files = [raw_file(str(i), text) for i, text in enumerate(texts)]
    reasons_df = extract_rejects(
        flatten_documents(create_df(spark, FILE_SCHEMA, files))
    ).select("reason")
    assert_rows(reasons_df, zip(["unreadable"] * 4 + ["too_deep"] * 2))

    array_fields = [
        (path, "array", 1)
        for path in ["items", *("x" + "[]" * depth for depth in range(11))]
    ]
    inventory_df = build_field_inventory(
        create_df(spark, FILE_SCHEMA, files[:-1])
    ).select("field_path", "json_type", "documents")
    assert_rows(inventory_df, [*array_fields, ("", "too_deep", 2)])
