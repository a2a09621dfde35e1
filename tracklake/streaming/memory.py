"""Table-backed storage for streaming state that grows over time and must never expire.

A state table's key starts with `src_day`, so a batch reads only the rows dated on or after its earliest
day. The cost depends on how late the batch's data is, not on how long the stream has been running.
"""

from pyspark.sql import DataFrame

from tracklake.operators.merge import anti_join, semi_join
from tracklake.sources.table import Table


def read_matching_rows(table: Table, batch_df: DataFrame) -> DataFrame:
    """Read the stored rows whose key appears in the batch."""
    return semi_join(table.read_recent(batch_df, "src_day"), batch_df, table.spec.key)


def append_new_rows(table: Table, batch_df: DataFrame, tag: str) -> DataFrame:
    """Append and return the batch's distinct rows whose key is not in the table. A replay returns the same rows."""
    distinct_df = batch_df.select(table.spec.columns).distinct()
    table.append(
        anti_join(distinct_df, table.read_recent(batch_df, "src_day"), table.spec.key),
        tag,
    )
    return table.written_by(tag)
