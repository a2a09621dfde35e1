"""Read and write large datasets as CSV part files, in parallel, under the loader's input paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.csv_text import READ_OPTIONS, WRITE_OPTIONS
from tracklake.functions.paths import run_csv_path
from tracklake.schema import Entity
from tracklake.sources.folder import Folder

# Quoted line breaks make a CSV file unsplittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 100_000


def write_csv(
    records: DataFrame, entity: Entity, location: str, run_stamp: str
) -> None:
    """Write one run's records to the folder `<prefix><run_stamp>.csv` as part files, each with a header.

    The folder is published once all parts are complete. Repeated calls with the same `run_stamp` are no-ops.
    """
    folder = Folder(records.sparkSession, location)
    run_path = run_csv_path(entity, run_stamp)
    if not folder.exists(run_path):
        writer = records.select(entity.fields.names).write
        folder.publish(
            run_path,
            writer.options(
                header=True, maxRecordsPerFile=RECORDS_PER_FILE, **WRITE_OPTIONS
            ).csv,
        )


def read_csv(
    spark: SparkSession, entity: Entity, location: str, run_stamps: Sequence[str]
) -> DataFrame:
    """Read the records written by `write_csv` for the given runs, using the entity's schema."""
    run_paths = [
        Folder(spark, location).pattern(run_csv_path(entity, run_stamp))
        for run_stamp in run_stamps
    ]
    return (
        spark.read.schema(entity.fields)
        .options(header=True, **READ_OPTIONS)
        .csv(run_paths)
    )
