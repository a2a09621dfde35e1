"""Helpers for running streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracklake.schema import TableSpec
from tracklake.session import temporary_defaults
from tracklake.sources.folder import Folder
from tracklake.sources.table import Table
from tracklake.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]

# No job drops late rows, so state never expires. Use RocksDB to keep it on disk instead of the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit.

    Without `every` (such as '1 hour'), a query processes the available data and stops. `max_files` limits batch
    size, except in jobs that keep the first staged row per key: they read all new files to avoid splitting a load.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def get_checkpoint_folder(warehouse: Warehouse, job_name: str) -> Folder:
    return Folder(warehouse.spark, warehouse.folder.path(f"_checkpoints/{job_name}"))


def read_table_stream(
    warehouse: Warehouse, spec: TableSpec, job_name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a streaming source for `job_name`, storing the starting version with the job's checkpoint."""
    table = warehouse.table(spec)
    checkpoint = get_checkpoint_folder(warehouse, job_name)
    [starting_version] = checkpoint.names(f"began_at/{spec.name}/*") or [
        table.version()
    ]
    checkpoint.create(f"began_at/{spec.name}/{starting_version}")
    return table.stream(max_files, int(starting_version))


def build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, job_name: str, trigger: Pace
) -> DataStreamWriter:
    """Build a writer that checkpoints offsets and state in the warehouse under `job_name`, so it resumes on restart."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_folder(warehouse, job_name).location
    )
    return (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    trigger: Pace,
    handler: BatchHandler,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and a batch tag that is stable across replays."""
    spark_context = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    with temporary_defaults(warehouse.spark, _STATE_STORE_DEFAULTS):
        return (
            build_stream_writer(stream_df, warehouse, job_name, trigger)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def make_idempotent_handler(table: Table, handler: BatchHandler) -> BatchHandler:
    """Wrap a stateful query's `handler` to skip batches already committed to `table`.

    Skipped batches are written to the noop sink, because updating the query's state requires full evaluation.
    """

    def idempotent_handler(batch_df: DataFrame, batch_tag: str) -> None:
        if table.has(batch_tag):
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch_tag)

    return idempotent_handler


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
