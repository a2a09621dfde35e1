"""Run small Python functions over Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since each step holds several copies of a batch."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def slice_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into consecutive slices that each fit in `_SLICE_BYTES` or contain a single row."""
    if len(batch) <= 1 or batch.nbytes <= _SLICE_BYTES:
        yield batch
    else:
        midpoint = len(batch) // 2
        yield from slice_batch(batch.slice(0, midpoint))
        yield from slice_batch(batch.slice(midpoint))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and flatten the resulting rows. Array values may be NumPy arrays."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                input_rows = zip(*(column.to_pylist() for column in chunk.columns))
                if output_rows := [
                    result for row in input_rows for result in func(*row)
                ]:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*output_rows), arrow_schema.types)),
                        schema=arrow_schema,
                    )

    return df.mapInArrow(process_batches, schema)
