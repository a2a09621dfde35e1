"""Tests for executor loss, which drops cached partitions and triggers task retries. Neither may affect results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.builders import raw_file
from tests.support.rows import assert_rows, create_df
from tracklake import FolderStore
from tracklake.schema import FILE_SCHEMA
from tracklake.sources.scratch import materialize_with_metrics


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_duplicate_files(spark, warehouse, tmp_path):
    files = [raw_file(name, name) for name in "abc"]
    for store in (warehouse.raw_store(), FolderStore(spark, str(tmp_path / "raw"))):
        store.put(
            fail_first_task_attempt(create_df(spark, FILE_SCHEMA, files)), "batch-1"
        )
        assert_rows(store.arrivals().select("content"), zip("abc"))


def test_task_retries_do_not_double_count_metrics(spark):
    materialized_df, metrics = materialize_with_metrics(
        fail_first_task_attempt(spark.range(100)), rows=F.count("*")
    )
    assert materialized_df.count() == metrics["rows"] == 100
