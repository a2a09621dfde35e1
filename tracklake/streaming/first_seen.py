"""Detect new keys in a stream without scanning the target table.

Seen keys are tracked in the state store. Keys already in the table when the job first starts are copied to its
checkpoint directory, and seed the state in the first batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.combine import union_all
from tracklake.sources.folder import Folder


def with_key_markers(
    stream_df: DataFrame, known_keys_df: DataFrame, checkpoint: Folder
) -> DataFrame:
    """Add marker rows to the stream for `get_rows_with_new_keys`: one per known key and one per first-seen key."""
    if not checkpoint.exists("known_keys"):
        checkpoint.publish("known_keys", known_keys_df.write.parquet)
    seed_df = stream_df.sparkSession.readStream.schema(known_keys_df.schema).parquet(
        checkpoint.pattern("known_keys")
    )
    first_seen_df = stream_df.select(seed_df.columns).union(seed_df).dropDuplicates()
    return union_all(
        [
            stream_df,
            seed_df.withColumn("is_new", F.lit(False)),
            first_seen_df.withColumn("is_new", F.lit(True)),
        ]
    )


def get_rows_with_new_keys(
    batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in neither an earlier batch nor the initial known keys.

    Materialize the batch first, since it is read twice, and read it back in the job's own session: in a stateful
    stream's session, Spark disables adaptive query execution (AQE), which is needed to split skewed keys.
    """
    is_marker = F.isnotnull("is_new")
    new_keys_df = (
        batch_df.filter(is_marker)
        .groupBy(*key_columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
    return (
        batch_df.filter(~is_marker)
        .drop("is_new")
        .join(new_keys_df, list(key_columns), "left_semi")
    )
