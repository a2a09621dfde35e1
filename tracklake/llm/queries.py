"""Queries that apply each corpus operator to a full table in a data directory. Long outputs are reduced to digests.

Where a result or its deterministic part can be expressed in SQL, `sql/<name>.sql` provides a DuckDB reference query
that is independent of the Spark code.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.exact_dedup import find_exact_duplicates
from tracklake.llm.fingerprints import fingerprint_documents, to_hex
from tracklake.llm.jaccard_join import find_near_duplicates
from tracklake.llm.language_id import LanguageModel, identify_languages
from tracklake.llm.mixing import plan_mix
from tracklake.llm.substring_dedup import remove_repeated_spans
from tracklake.llm.tables import (
    held_out,
    read_table,
    load_standard_tokenizer,
    train_toxicity_model,
)
from tracklake.llm.toxicity import score_toxicity
from tracklake.llm.url_filter import ALLOW, BLOCK, apply_url_rules, extract_page_links

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a 50% token sample rebalanced by source, language and topic."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in earlier documents. Return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on `URL_RULES` and the aliases the pages declare."""
    pages = read_table(spark, data_dir, "pages")
    return apply_url_rules(pages, create_url_rules_df(spark), extract_page_links(pages))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = load_standard_tokenizer(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates as connected components at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, which is independent of paragraph order."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    rules = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rules)))
        .toDF("host", "path", "verdict")
    )


def read_sql_statement(name: str) -> str:
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
