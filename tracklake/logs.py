"""Logging helpers for job summaries."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("tracklake")


def log_counts(label: str, df: DataFrame, column: str) -> None:
    """Log the row count for each value of a low-cardinality `column`. Runs only if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %s", label, dict(df.groupBy(column).count().collect()) or "none"
        )
