"""Synthetic documents and assertion helpers, including comparison of a query with its reference SQL."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tests.support.rows import assert_rows, create_df
from tracklake.llm.queries import read_sql_statement

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "hash",
    "word",
    "bits",
    "version",
    "score",
    "key",
    "topic",
    "kept",
    "n_tokens",
    "leads",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    """Return the text with random single-word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(1000)}"
        ] * rng.randrange(2)
    return " ".join(words)


# Nulls, empty and very long texts, ties, duplicate rows, one ID with two texts, and boundary IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Straße İ É 𝒳 😀 \x00 no\u00a0break\u2028\x1c\x85end"),
    (5, "STRAßE İ É 𝒳 😀 \x00 NO\u00a0BREAK\u2028\x1c\x85END"),
    (6, "straße İ é 𝒳 😀 \x00 no\u00a0break\u2028\x1c\x85end"),
    (7, generate_text(1, 40)),
    (7, generate_text(1, 40)),
    (8, generate_text(1, 40)),
    (8, generate_text(2, 40)),
    (9, generate_text(2, 40) + " more"),
    (None, generate_text(1, 40)),
    (None, generate_text(3, 40)),
    (None, None),
    (10, generate_text(4, 30_000)),
    (11, generate_text(4, 29_000) + " " + "x" * 50_000),
    (-(2**63), generate_text(5, 20)),
    (2**63 - 1, generate_text(5, 20)),
]


def create_df_from_ddl(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return create_df(spark, StructType.fromDDL(schema), rows)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra leading and trailing columns that have conflicting names."""
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_df_from_ddl(spark, "doc_id bigint, text string", rows).select(
        *extra_cols[:2], "*", *extra_cols[2:]
    )


def assert_filtered_rows(
    actual_df: DataFrame, input_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter returns the expected (`doc_id`, `text`) rows, preserving extra columns and column order."""
    assert actual_df.dtypes == input_df.dtypes
    assert_rows(
        actual_df,
        [
            (*CONFLICTING_COLUMNS[:2], *row, *CONFLICTING_COLUMNS[2:])
            for row in expected
        ],
    )


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(read_sql_statement(query_name)).to_arrow_table()
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual_df, expected.to_pylist())


def assert_no_python_udfs(plan: str) -> None:
    assert not any(node in plan for node in ("Python", "InArrow", "InPandas"))
