"""Tests for deriving run timestamps from file names without moving the whole batch to a single partition."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.plans import LARGE_DATA_CONF, settings
from tracklake.functions.paths import PENDING_FOLDER
from tracklake.plans.transform import _assign_run_times
from tracklake.schema import STANDARD_FORMAT

NOON = datetime(2024, 3, 25, 12)
ARRIVAL = datetime(2024, 4, 1)
TICK = timedelta(microseconds=1)


def compute_run_times(spark, suffixes):
    rows = [
        (f"{PENDING_FOLDER}playlist_data{suffix}.json", ARRIVAL)
        for suffix in reversed(suffixes)
    ]
    return _assign_run_times(
        spark.createDataFrame(rows, "file_path string, arrived_at timestamp_ntz"),
        STANDARD_FORMAT,
    )


def collect_run_times(df) -> list[datetime]:
    return [run_at for _, run_at in sorted(df.collect())]


@pytest.mark.parametrize(
    "step", [TICK, timedelta(seconds=1)], ids=["one second", "many seconds"]
)
def test_run_time_windows_are_partitioned_by_block(spark, capsys, step):
    timestamps = [NOON + i * step for i in range(3000)]
    # AQE would coalesce partitions this small, hiding the row distribution.
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        result_df = compute_run_times(
            spark, [f"_{ts:%Y-%m-%d_%H-%M-%S_%f}" for ts in timestamps]
        )
        result_df.explain()
        partition_keys = re.findall(
            r"windowspecdefinition\((\w+)", capsys.readouterr().out
        )
        assert collect_run_times(result_df) == timestamps
        partition_counts = (
            result_df.groupBy(F.spark_partition_id()).agg(F.count("run_at")).collect()
        )
    assert max(count for _, count in partition_counts) < len(timestamps) / 2
    assert set(partition_keys) == {"block"}


def test_names_without_timestamp_fall_back_to_adjacent_file_or_arrival_time(spark):
    suffixes = ["-a", "-b", "_2024-03-25_12-00-00_a", "_2024-03-25_12-00-00_b", "_z"]
    assert collect_run_times(compute_run_times(spark, suffixes)) == [
        NOON + i * TICK for i in range(-2, 3)
    ]
    assert collect_run_times(compute_run_times(spark, ["-a", "_z"])) == [
        ARRIVAL,
        ARRIVAL + TICK,
    ]
