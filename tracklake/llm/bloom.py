"""DataFrame-based Bloom filters for pre-filtering rows so that only possible matches are shuffled.

Each key sets four bits of one 64-bit word, one per 16-bit lane. The filter is stored as a table of non-zero words.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count of a broadcast filter. Additional keys share these words, which only raises the false positive rate.
MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_words: int = MAX_WORDS) -> "BloomFilter":
        """Build a filter containing every value of the column `key`, including null."""
        size = min(_filter_size_in_words(df.count()), max_words)
        key_hash = F.xxhash64(key)
        return cls._merged(
            df.select(
                _word_index(key_hash, size).alias("word"),
                _combined_mask(key_hash).alias("bits"),
            ),
            size,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every duplicate key by keeping the bits set by two or more rows.

        Bits are counted in a distributed filter sized to the row count. Only words with enough bits set to
        match a key are merged into the result.
        """
        counting_size = _filter_size_in_words(df.count())
        key_hash = F.xxhash64(key)
        duplicate_bits_df = (
            df.select(
                _word_index(key_hash, counting_size).alias("word"),
                F.explode(F.array(*_single_bit_masks(key_hash))).alias("bit"),
            )
            .groupBy("word", "bit")
            .count()
            .filter(F.col("count") > 1)
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
            .filter(F.bit_count("bits") >= _BITS_PER_KEY)
        )
        if counting_size <= max_words:
            return cls(duplicate_bits_df, counting_size)
        size = 1 << (max_words.bit_length() - 1)
        return cls._merged(
            duplicate_bits_df.withColumn("word", F.col("word") % size), size
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. `key` must have the type the filter was built with."""
        key_hash = F.col("hash")
        probed_df = df.select(
            F.struct("*").alias("row"), F.xxhash64(key).alias("hash")
        ).join(
            F.broadcast(self.words),
            F.col("word") == _word_index(key_hash, self.size),
            "left",
        )
        might_contain = (
            F.bit_count(
                F.coalesce("bits", F.lit(0)).bitwiseAND(_combined_mask(key_hash))
            )
            == _BITS_PER_KEY
        )
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")

    @classmethod
    def _merged(cls, words_df: DataFrame, size: int) -> "BloomFilter":
        return cls(words_df.groupBy("word").agg(F.bit_or("bits").alias("bits")), size)


def split_by_id(
    docs_df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose `doc_id` may be in `lookup_df` and the rest. Only the former need to be joined."""
    ids_df = lookup_df.select(F.col("doc_id").cast(docs_df.schema["doc_id"].dataType))
    return BloomFilter.of(ids_df, "doc_id").split(docs_df, "doc_id")


def _filter_size_in_words(num_keys: int) -> int:
    """Return a power-of-two word count, so the filter can be folded down to any smaller power of two."""
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


def _word_index(key_hash: Column, size: int) -> Column:
    return F.shiftrightunsigned(key_hash, 4 * _BITS_PER_KEY) % size


def _single_bit_masks(key_hash: Column) -> list[Column]:
    bit_positions = (
        F.shiftright(key_hash, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(_BITS_PER_KEY)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in bit_positions
    ]


def _combined_mask(key_hash: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _single_bit_masks(key_hash))
