"""Byte-level BPE with a given vocabulary, using overlapping chunks to distribute long texts across tasks.

The chunks of a text are pre-tokenised independently and in parallel. Once two adjacent chunks share a pre-token
boundary in their overlap, their later boundaries also match, so the text can safely be split there. The resulting
segments are then encoded, again in parallel. A text that fits in one chunk is never split or shuffled.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.tasks import flat_map
from tracklake.llm.text import null_to_empty, version

# Pre-tokeniser regex for the 50k byte-level vocabularies. Custom patterns must also match all text without lookbehind.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_PIECE_CACHE_SIZE = 1 << 17
_TEXT_KEY_SCHEMA = "key struct<doc_id:bigint, version:bigint, copies:int>"


class BytePairTokenizer:
    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        """Load the vocabulary from `ranks_file`, where each line has a base64-encoded token and its rank (token id)."""
        lines = Path(ranks_file).read_bytes().splitlines()
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Return `doc_id` and `token_ids` for each row, including duplicate rows and null ids.

        Null and empty texts produce no tokens, and special tokens are treated as ordinary text. Chunking does not
        affect the result: if two adjacent chunks share no boundary, the remaining text is encoded as one segment.
        """
        return self._encoded(
            docs, chunk_chars, overlap_chars, lambda ids: [ids], "token_ids array<int>"
        )

    def round_trip(
        self,
        docs: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Encode to the training shard format and decode again in the same tasks, so the result can be verified.

        `packed_ids` holds the ids as little-endian unsigned 32-bit integers, and `decoded` holds the decoded bytes.
        """
        codec = _Codec(self._ranks, self._pattern)

        def pack_and_decode(ids: np.ndarray) -> list[bytes]:
            return [ids.astype("<u4").tobytes(), codec.decode(pa.array(ids))]

        return self._encoded(
            docs,
            chunk_chars,
            overlap_chars,
            pack_and_decode,
            "packed_ids binary, decoded binary",
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, preserving nulls. A partial token sequence may not decode to valid UTF-8."""
        codec = _Codec(self._ranks, self._pattern)

        @F.arrow_udf("binary")
        def concatenate(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [
                    codec.decode(ids.values) if ids.is_valid else None
                    for ids in id_lists
                ],
                pa.binary(),
            )

        return concatenate(token_ids)

    def _encoded(
        self,
        docs: DataFrame,
        chunk_chars: int,
        overlap_chars: int,
        format_ids: Callable[[np.ndarray], list],
        schema: str,
    ) -> DataFrame:
        """Encode each text and return `doc_id` plus the `schema` columns that `format_ids` builds from its ids."""
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        codec = _Codec(self._ranks, self._pattern)
        schema = f"doc_id bigint, {schema}"
        texts = docs.select(
            F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        is_long = F.octet_length("text") > chunk_chars
        valid_text = F.make_valid_utf8("text").alias("text")

        short_texts = texts.filter(~is_long).select("doc_id", valid_text)
        long_texts = (
            texts.filter(is_long)
            .groupBy("doc_id", version())
            .agg(
                F.count("*").cast("int").alias("copies"), F.first("text").alias("text")
            )
            .select(F.struct("doc_id", "version", "copies").alias("key"), valid_text)
        )
        encoded_segments = flat_map(
            self._segments(long_texts, chunk_chars, overlap_chars).repartition(
                "key", "start"
            ),
            lambda key, start, text, lookahead: [
                (key, start, codec.encode(text, lookahead))
            ],
            f"{_TEXT_KEY_SCHEMA}, start int, ids binary",
        )
        reassembled = (
            encoded_segments.groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"].alias(
                    "segments"
                )
            )
            .select(
                F.explode(F.array_repeat("key.doc_id", F.col("key.copies"))), "segments"
            )
        )

        def to_rows(doc_id: int | None, packed_ids: bytes) -> list[tuple]:
            return [(doc_id, *format_ids(np.frombuffer(packed_ids, "<i4")))]

        short_rows = flat_map(
            short_texts,
            lambda doc_id, text: to_rows(doc_id, codec.encode(text)),
            schema,
        )
        return short_rows.union(
            flat_map(
                reassembled,
                lambda doc_id, parts: to_rows(doc_id, b"".join(parts)),
                schema,
            )
        )

    def _segments(
        self, texts: DataFrame, chunk_chars: int, overlap_chars: int
    ) -> DataFrame:
        """Split texts at shared boundaries into rows of `key`, `start`, `text` and `lookahead` (the following text)."""
        chunks = flat_map(
            texts,
            partial(_split_into_chunks, chunk_chars, overlap_chars),
            f"{_TEXT_KEY_SCHEMA}, start int, text string",
        )
        boundaries = flat_map(
            chunks.repartition("key", "start"),
            partial(
                _find_overlap_boundaries, self._pattern, chunk_chars, overlap_chars
            ),
            f"{_TEXT_KEY_SCHEMA}, chunk struct<start:int, head:array<int>, tail:array<int>>",
        )
        boundaries_by_text = boundaries.groupBy("key").agg(
            F.sort_array(F.collect_list("chunk")).alias("chunks")
        )
        return flat_map(
            texts.join(boundaries_by_text, "key"),
            partial(_split_at_boundaries, overlap_chars),
            f"{_TEXT_KEY_SCHEMA}, start int, text string, lookahead string",
        )


class _Codec:
    """Encodes segments and decodes token ids. Lookup tables are built lazily within each task."""

    def __init__(self, ranks: Broadcast, pattern: str):
        self._ranks, self._pattern = ranks, pattern

    def encode(self, text: str, lookahead: str = "") -> bytes:
        """Encode `text` as packed token ids. `lookahead` is needed because it can affect where the last piece ends."""
        pieces = regex.findall(self._pattern, text + lookahead)
        excess_chars = len(lookahead)
        while excess_chars > 0:
            excess_chars -= len(pieces.pop())
        return b"".join(map(self._encode_piece, pieces))

    def decode(self, ids: pa.Array) -> bytes:
        return pc.binary_join(
            pa.ListArray.from_arrays([0, len(ids)], self._tokens.take(ids)), b""
        )[0].as_py()

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _encode_piece(self) -> Callable[[str], bytes]:
        encoding = tiktoken.Encoding(
            "piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: str) -> bytes:
            ids = encoding.encode_ordinary(piece)
            return pack(f"<{len(ids)}i", *ids)

        return encode_piece


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, key: dict, text: str
) -> Iterator[tuple]:
    for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars):
        yield key, start, text[start : start + chunk_chars + overlap_chars]


def _find_overlap_boundaries(
    pattern: str, chunk_chars: int, overlap_chars: int, key: dict, start: int, text: str
) -> Iterator[tuple]:
    """Yield piece offsets in the chunk's two overlaps, skipping the last piece, which may be a truncation artefact."""
    offsets = [match.start() for match in regex.finditer(pattern, text)][:-1]
    head = [start + offset for offset in offsets if offset < overlap_chars]
    yield key, (
        start,
        head,
        [start + offset for offset in offsets if offset >= chunk_chars],
    )


def _split_at_boundaries(
    overlap_chars: int, key: dict, text: str, chunks: list[dict]
) -> Iterator[tuple]:
    split_points = [0]
    for prev_chunk, next_chunk in pairwise(chunks):
        shared_boundaries = set(prev_chunk["tail"]).intersection(next_chunk["head"])
        if not shared_boundaries:
            break
        split_points.append(min(shared_boundaries))
    for start, end in pairwise([*split_points, len(text)]):
        yield key, start, text[start:end], text[end : end + overlap_chars]
