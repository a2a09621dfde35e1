"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tracklake.session import temporary_defaults
from tracklake.sources.folder import Folder

# Without this, a small cached batch keeps all shuffle partitions, and each output writes a tiny file per partition.
_CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Without this, the shuffle files of a completed write stay on executor disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A row can hold an entire file, so keep row groups small: readers decode thousands of rows at once,
# but never more than one row group.
_WIDE_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 4 << 20}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the scratch directory and read them back, using `session` if given or else their own.

    This truncates the lineage, frees its shuffle files, and gives Spark an accurate size for planning broadcasts.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    with temporary_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics over all of them during the same write."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, observation.get


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Spool wide rows, such as parsed files, to the scratch directory for reuse by several outputs.

    A cached partition is many times larger than its compressed source text, and every output fetches all of it.
    With Parquet, each output reads only the columns it needs, in splits of bounded size. The data is deleted on exit.
    """
    spark = rows.sparkSession
    with Folder(spark, _get_scratch_root(spark)).temporary() as path:
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.mode("append").options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for reuse by several outputs. Lost partitions are recomputed."""
    with temporary_defaults(rows.sparkSession, _CACHE_COALESCING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
