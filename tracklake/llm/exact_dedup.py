"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass builds a filter of potentially duplicated hashes. In the second, only rows that match the
filter are shuffled and compared by SHA-256; all others are known to be unique and skip the shuffle.
Texts are compared after ASCII lower-casing. Null is treated as empty text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.bloom import MAX_WORDS, BloomFilter, split_by_id
from tracklake.llm.text import lower_ascii, null_to_empty
from tracklake.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the highest id with the same text), `group_size`, `kept` and `text_sha256` per row.

    Identical rows are counted separately and get the same result. A null id sorts lowest in its group.
    """
    candidates, unique_docs = _split_duplicate_candidates(docs, max_filter_words)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    return (
        candidates.join(materialize(groups), "text_sha256")
        .unionByName(singletons)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.equal_null("doc_id", "keep_id").alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the highest id. Ties are broken by a hash of the row."""
    candidates, unique_docs = split_by_id(
        docs,
        materialize(
            _split_duplicate_candidates(docs, max_filter_words)[0].select("doc_id")
        ),
    )
    sort_key = F.struct("row.doc_id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        candidates.select(F.struct("*").alias("row"), _text_digest())
        .groupBy("text_sha256")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _split_duplicate_candidates(
    docs: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ids and digests into duplicate candidates and unique texts. Each text is hashed once for both passes."""
    digests = materialize(docs.select("doc_id", _text_digest()))
    return BloomFilter.of_repeats(digests, "text_sha256", max_filter_words).split(
        digests, "text_sha256"
    )


def _text_digest() -> Column:
    return F.sha2(lower_ascii(null_to_empty("text")), 256).alias("text_sha256")
