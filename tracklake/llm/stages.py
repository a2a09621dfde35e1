"""Run corpus pipeline stages with checkpoints so that an interrupted job can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm.tables import read_table
from tracklake.sources.folder import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order on the `documents` table and return the results keyed by checkpoint directory name.

    Each result is written atomically as Parquet to `<output_dir>/<index>_<name>`. Stages with existing output are
    skipped, so use a new `output_dir` when the input or stage logic changes. Nothing is overwritten.
    """
    folder, results = Folder(spark, output_dir), {}
    docs = read_table(spark, data_dir, "documents")
    for index, (name, stage) in enumerate(stages, 1):
        checkpoint_name = f"{index}_{name}"
        if not folder.exists(checkpoint_name):
            folder.publish(checkpoint_name, stage(spark, docs, data_dir).write.parquet)
        docs = results[checkpoint_name] = spark.read.parquet(
            folder.pattern(checkpoint_name)
        )
    return results
