"""Turn documents into training tokens: filter toxic text, remove exact and near duplicates, mix, and tokenize.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and returns a DataFrame.
All but the last return a subset of `docs` with every column unchanged. Empty input produces empty output, and
null text is treated as empty. `sf_dir` is the data directory, whose labels train the toxicity classifier.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.exact_dedup import drop_exact_duplicates
from tracklake.llm.jaccard_join import drop_near_duplicates
from tracklake.llm.mixing import mix
from tracklake.llm.stages import run_stages
from tracklake.llm.tables import (
    read_table,
    load_standard_tokenizer,
    train_toxicity_model,
)
from tracklake.llm.toxicity import drop_toxic
from tracklake.session import build_session
from tracklake.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text is classified as toxic. Empty texts and duplicates of clean rows are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including empty text, keeping the row with the highest ID. Null IDs rank lowest."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each connected component of near duplicates.

    Documents match at 80% Jaccard similarity or more on five-word shingles. Rows with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing by source, language and topic. Null is its own category."""
    return mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each row. Empty text produces no tokens."""
    return (
        load_standard_tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed),
    ("byte_bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn documents into training tokens, saving each stage's output and printing its row count."""
    parser = ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder, or that of a stopped run on the same data, to go on with it",
    )
    parser.add_argument("--master", help="by default the one given to spark-submit")
    args = parser.parse_args(argv)
    for name, stage_df in run_stages(
        build_session(args.master), STAGES, args.data_dir, args.output
    ).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
