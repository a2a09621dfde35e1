"""Homomorphic document fingerprints, using only column expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the element-wise sum of these vectors modulo
2^32 (Bellare and Micciancio, 1997). It depends on which paragraphs occur and how often, not on their order, and can
be updated incrementally without the rest of the text. A paragraph is a non-empty run of characters between line breaks.

The vectors hold small values centred on zero, so those of different paragraphs are nearly orthogonal and two
fingerprints can be used to estimate paragraph overlap. They are not secure against deliberate forgery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import bind
from tracklake.llm.text import null_to_empty

LANES = 128


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, including duplicate rows and null ids."""
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Hash a text of any length to an array of `LANES` integers, all zero if the text is null or has no paragraphs."""
    paragraphs = F.array_remove(
        F.split(F.replace(null_to_empty(text), F.lit("\r"), F.lit("\n")), "\n"), ""
    )

    def sum_lane(digests: Column, lane: Column) -> Column:
        # Odd terms are invertible modulo 2^32, so a repeated paragraph cancels out only after 2^32 occurrences.
        return F.aggregate(
            digests,
            F.lit(0).cast("bigint"),
            lambda total, digest: total
            + F.shiftright(F.xxhash64(lane, digest), 48).bitwiseOR(1),
            _wrap_to_int32,
        )

    return bind(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        lambda digests: F.transform(
            F.sequence(F.lit(1), F.lit(LANES)), lambda lane: sum_lane(digests, lane)
        ),
    )


def add_paragraphs(current: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text `paragraphs` anywhere in the document."""
    return F.zip_with(
        current,
        fingerprint(paragraphs),
        lambda lane, delta: _wrap_to_int32(lane.cast("bigint") + delta),
    )


def remove_paragraphs(current: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing the text `paragraphs` from the document."""
    return F.zip_with(
        current,
        fingerprint(paragraphs),
        lambda lane, delta: _wrap_to_int32(lane.cast("bigint") - delta),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share, to within about 0.1. Return 1 only if all are shared."""

    def sum_array(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def compute_ratio(sums: Column) -> Column:
        return F.when(sums["apart"] == 0, 1.0).otherwise(
            sums["shared"] / (sums["shared"] + sums["apart"])
        )

    dot_product = F.greatest(
        sum_array(F.zip_with(left, right, lambda x, y: x.cast("double") * y)),
        F.lit(0.0),
    )
    squared_distance = sum_array(
        F.zip_with(left, right, lambda x, y: (x.cast("double") - y) ** 2)
    )
    return bind(
        F.struct(dot_product.alias("shared"), squared_distance.alias("apart")),
        compute_ratio,
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a string with eight lower-case hex digits per lane."""
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(lane.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a 64-bit integer modulo 2^32 to a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(total, 32), 32).cast("int")
