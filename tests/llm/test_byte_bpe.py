"""Test chunked BPE encoding against whole-text encoding from two libraries, and test round-trip decoding."""

import os
import struct
from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df_from_ddl
from tests.support.rows import assert_rows, read_rows
from tracklake.llm import queries
from tracklake.llm.byte_bpe import SPLIT_PATTERN
from tracklake.llm.tables import VOCABULARY, load_standard_tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_standard_tokenizer(spark)


@pytest.fixture(scope="module")
def whole_text_encoding() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def edge_case_texts() -> list[tuple]:
    """Generate contractions, whitespace runs and long pre-tokens so every pre-token type crosses a chunk boundary."""
    parts = [
        "'",
        "'s",
        "'re",
        "'l",
        "l",
        "word",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "12",
        "!?",
        "é",
        "日本",
        "😀",
        "\u00a0",
    ]
    parts += ["<|endoftext|>", "a" * 30, " " * 30]
    rng = Random(1)
    return [
        (doc_id, "".join(rng.choices(parts, [9] * 18 + [1, 1], k=200)))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (EDGE_CASE_ROWS, ()),
        (EDGE_CASE_ROWS, (150, 20)),
        (edge_case_texts(), (40, 32)),
        (edge_case_texts(), (13, 9)),
        ([], ()),
    ],
    ids=["odd", "odd in chunks", "wide overlap", "narrow overlap", "empty"],
)
def test_chunked_encoding_matches_whole_text_encoding_and_round_trips(
    spark, tokenizer, whole_text_encoding, rows, sizes
):
    result_df = tokenizer.round_trip(documents(spark, rows), *sizes)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        result_df,
        [
            (doc_id, packed(whole_text_encoding.encode_ordinary(text)), text.encode())
            for doc_id, text in texts
        ],
    )


def test_decode_returns_raw_bytes_for_partial_characters_and_preserves_nulls(
    spark, tokenizer, whole_text_encoding
):
    partial_ids = whole_text_encoding.encode_ordinary("😀")[:1]
    ids_df = create_df_from_ddl(
        spark, "ids array<int>", [(partial_ids,), (None,), ([],)]
    )
    assert_rows(
        ids_df.select(tokenizer.decode(F.col("ids"))),
        zip([whole_text_encoding.decode_bytes(partial_ids), None, b""]),
    )


def test_token_ids_decode_to_original_text(spark, tokenizer, whole_text_encoding):
    encoded_df = tokenizer.encode(documents(spark, EDGE_CASE_ROWS))
    actual = encoded_df.select(
        "doc_id", "token_ids", tokenizer.decode(F.col("token_ids")).cast("string")
    ).collect()
    assert Counter((doc_id, text) for doc_id, _, text in actual) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        token_ids == whole_text_encoding.encode_ordinary(text)
        for _, token_ids, text in actual
    )


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for row in read_rows(sample_dir, "documents"):
        token_ids = reference_tokenizer.encode(
            row["text"], add_special_tokens=False
        ).ids
        digests = (
            sha256(data).hexdigest()
            for data in (packed(token_ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)
