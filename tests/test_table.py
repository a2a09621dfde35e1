"""Tests for atomic, idempotent writes to Parquet tables."""

import pytest

from tests.support.faults import fail_before_publish
from tests.support.rows import assert_rows, create_df
from tracklake.operators.merge import diff_rows
from tracklake.schema import LONG, STRING, TableSpec, build_struct
from tracklake.sources import table as table_module

SCORES = TableSpec("scores", build_struct(name=STRING, score=LONG), key=("name",))


@pytest.fixture
def table(warehouse):
    return warehouse.table(SCORES)


@pytest.fixture
def scores(spark):
    return lambda *rows: create_df(spark, SCORES.schema, rows)


def test_unwritten_table_is_empty(table):
    assert table.read().schema == SCORES.schema
    assert_rows(table.read(), [])


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_write_with_duplicate_tag_is_skipped(table, scores, write):
    getattr(table, write)(scores(("a", 1)), "batch-1")
    getattr(table, write)(scores(("a", 2)), "batch-1")
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.written_by("batch-1"), [("a", 1)])


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_interrupted_write_leaves_table_unchanged(table, scores, write):
    table.append(scores(("a", 1)))
    with fail_before_publish(SCORES.name):
        getattr(table, write)(scores(("a", 2)), "batch-1")
    assert not table.has("batch-1")
    assert_rows(table.read(), [("a", 1)])


def test_append_rejects_missing_column(table, scores):
    with pytest.raises(ValueError, match="score"):
        table.append(scores(("a", 1)).drop("score"))


def test_self_referencing_replace_preserves_snapshot_isolation(table, scores):
    table.replace(scores(("a", 1)))
    before_df = table.read()
    table.replace(before_df.withColumn("score", before_df.score + 1))
    assert_rows(table.read(), [("a", 2)])
    assert_rows(before_df, [("a", 1)])


def test_diff_rows_returns_changes_between_versions(table, scores):
    table.replace(scores(("kept", None), ("changed", 1), ("gone", 1)))
    table.replace(scores(("kept", None), ("changed", None), ("new", None)))
    changes_df = diff_rows(table.read(version=1), table.read(), SCORES).select(
        "name", "action", "changed_columns"
    )
    assert_rows(
        changes_df,
        [
            ("changed", "UPDATE", "score"),
            ("gone", "DELETE", None),
            ("new", "INSERT", None),
        ],
    )


def test_upserts_and_deletes_apply_in_order_before_and_after_compaction(
    table, scores, monkeypatch
):
    monkeypatch.setattr(table_module, "MIN_CHANGE_SETS", 3)
    expected = {"a": 1, "b": 1, None: 1}
    table.append(scores(*expected.items()))
    for upserts, deleted_keys in [
        ({"a": None, "c": 2}, ["a", "b"]),
        ({None: 3}, ["c"]),
        ({"b": 4, "a": 4}, ["a"]),
        ({"d": 5}, [None]),
    ]:
        table.upsert(
            scores(*upserts.items()),
            withdrawn=scores(*((name, 0) for name in deleted_keys)),
        )
        expected = {
            name: score for name, score in expected.items() if name not in deleted_keys
        } | upserts
        assert_rows(table.read(), expected.items())
    assert table.version() == 1


def test_large_table_defers_compaction_for_small_changes(table, scores, monkeypatch):
    monkeypatch.setattr(table_module, "MIN_CHANGE_SETS", 1)
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 2)
    table.append(scores(*((str(i), i) for i in range(20_000))))
    for expected_version in (0, 0, 1):
        table.upsert(scores(("0", 1)))
        assert table.version() == expected_version


def test_branch_inherits_parent_rows_and_isolates_writes(warehouse, table, scores):
    table.append(scores(("a", 1)))
    branch = warehouse.branch(SCORES)
    branch.table(SCORES).append(scores(("b", 2)))
    assert_rows(branch.read(SCORES), [("a", 1), ("b", 2)])
    assert_rows(table.read(), [("a", 1)])


def test_as_sql_selects_current_rows_without_rewriting_table(
    spark, warehouse, table, scores
):
    assert spark.sql(table.as_sql()).dtypes == table.read().dtypes
    table.append(scores(("a", 1), ("b", 1), (None, 1)))
    branch = warehouse.branch(SCORES).table(SCORES)
    branch.upsert(scores(("a", 2), (None, 2)))
    branch.upsert(scores(("a", 3)), withdrawn=scores(("a", 0), ("b", 0)))
    assert_rows(spark.sql(branch.as_sql()), [("a", 3), (None, 2)])
    assert branch.plain_location() is None and branch.version() == 0


def test_run_log_returns_unfinished_runs_before_new_run_with_later_timestamp(warehouse):
    run_log = warehouse.run_log("job")
    [interrupted_run] = run_log.due()
    resumed_run, second_run = run_log.due()
    run_log.finish(resumed_run)
    run_log.finish(second_run)
    [third_run] = run_log.due()
    assert resumed_run == interrupted_run
    assert interrupted_run.stamp < second_run.stamp < third_run.stamp
