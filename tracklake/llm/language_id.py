"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton is built from each language's labelled text. A document is greedily parsed into the longest
phrases the automaton accepts. Each phrase costs the bits needed for an offset into the labelled text, which
normalises for sample size. The language with the lowest total cost is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.suffix_automaton import SEPARATOR, SuffixAutomaton
from tracklake.llm.tasks import flat_map, slice_batch
from tracklake.llm.text import draw, encode_utf8

UNDETERMINED = "und"

# With these defaults, the model uses about 12 MB per language.
MAX_PASSAGES_PER_LANGUAGE = 256
PASSAGE_CHARS = 400
MAX_LANGUAGES = 200

# Texts are parsed in chunks of this many bytes, vectorised over thousands of chunks. Each chunk starts a new phrase.
_PIECE_BYTES = 256
# Translation table that maps every ASCII character except lower-case letters to a space.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    bits_per_phrase: np.ndarray
    automata: Broadcast

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        passages: int = MAX_PASSAGES_PER_LANGUAGE,
        passage_chars: int = PASSAGE_CHARS,
    ) -> "LanguageModel":
        """Train on the `text` and `lang` columns, using one passage from each of up to `passages` texts per language.

        Texts are sampled by hash, so duplicates count once. Rows with no label or no letters are skipped.
        """
        sample = _sample_passages(labelled_docs, passages, passage_chars)
        rows = flat_map(
            sample,
            _build_automaton,
            "lang string, size int, states int, edges binary, targets binary",
        )
        automata = sorted(rows.collect())
        return cls(
            tuple(automaton.lang for automaton in automata),
            np.log2([automaton.size for automaton in automata]),
            labelled_docs.sparkSession.sparkContext.broadcast(
                _merge_automata(automata)
            ),
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted `lang` and its `score` (normalised likelihood), based on the full text.

        Ties go to the first language by name. The result is `UNDETERMINED` with score 0 if the text is null or
        has no letters, or if the model had no training examples.
        """

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            predictions = [
                pred
                for batch in slice_batch(texts)
                for pred in self._verdicts(batch.to_pylist())
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return identify(encode_utf8(text))

    def _verdicts(self, texts: list[bytes]) -> list[tuple[str, float]]:
        normalised_texts = [_normalise_text(text) for text in texts]
        if not self.languages or not any(normalised_texts):
            return [(UNDETERMINED, 0.0)] * len(texts)
        bit_costs = (
            _count_phrases(normalised_texts, *self.automata.value)
            * self.bits_per_phrase[:, None]
        )
        scores = 1 / np.exp2(bit_costs.min(axis=0) - bit_costs).sum(axis=0)
        return [
            (self.languages[lang_idx], score) if text else (UNDETERMINED, 0.0)
            for text, lang_idx, score in zip(
                normalised_texts, bit_costs.argmin(axis=0), scores
            )
        ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, including duplicate rows and null ids."""
    return docs.select("doc_id", model.predict(F.col("text")).alias("verdict")).select(
        "doc_id", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def _sample_passages(
    labelled_docs: DataFrame, passages: int, passage_chars: int
) -> DataFrame:
    """Sample `passages` per `lang`. Each language is downsampled to a few times that number before sorting."""
    text = F.col("text")
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select("lang", text, draw("language sample", text).alias("draw"))
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts
            for item in (lang, 4 * passages / count)
        )
    )
    start = (
        draw("passage", text) * F.greatest(F.length(text) - passage_chars, F.lit(0)) + 1
    )
    return (
        valid_docs.filter(
            F.col("draw") < fractions.cast("map<string, double>")[F.col("lang")]
        )
        .select(
            "lang",
            "draw",
            F.substring(text, start.cast("int"), passage_chars)
            .cast("binary")
            .alias("passage"),
        )
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
        )
        .filter(F.col("place") <= passages)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    )


def _normalise_text(text: bytes) -> bytes:
    """Lower-case, collapse ASCII non-letters to single spaces and pad both ends. Text without letters becomes empty."""
    lowered = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowered)):
        return b""
    return b" %s " % b" ".join(lowered.encode().translate(_LETTERS_ONLY).split())


def _build_automaton(lang: str, passages: list[bytes]) -> Iterator[tuple]:
    """Build a language's suffix automaton, serialised as sorted edge keys (`256 * state + byte`) and target states."""
    texts = [_normalise_text(passage) for passage in passages]
    automaton = SuffixAutomaton.of(enumerate(texts))
    transitions = [
        (256 * state + byte, target)
        for state, edges in enumerate(automaton.edges)
        for byte, target in sorted(edges.items())
        if byte != SEPARATOR
    ]
    if transitions:
        edges, targets = np.array(transitions, np.int64).T
        yield lang, sum(map(len, texts)), len(
            automaton.edges
        ), edges.tobytes(), targets.tobytes()


def _merge_automata(automata: Sequence) -> tuple[np.ndarray, ...]:
    """Merge the automata into arrays for vectorised traversal. State 0 has no edges, and state ids are multiplied by 4.

    `bitmap` has one bit per state and byte, in four words per state. An edge's target is found by counting the set
    bits up to its own, using the prefix sum of bit counts over earlier words. `start_states` holds, for each
    language and byte, the state reached when a phrase begins with that byte.
    """
    bitmap = np.zeros(
        4 * (1 + sum(automaton.states for automaton in automata)), np.uint64
    )
    start_states = np.zeros((len(automata), 256), np.int32)
    all_targets, root = [np.zeros(1, np.int32)], 1
    for lang_idx, automaton in enumerate(automata):
        edges = np.frombuffer(automaton.edges, np.int64)
        targets = (4 * (np.frombuffer(automaton.targets, np.int64) + root)).astype(
            np.int32
        )
        np.bitwise_or.at(
            bitmap,
            edges // 64 + 4 * root,
            np.uint64(1) << (edges % 64).astype(np.uint64),
        )
        start_states[lang_idx, edges[edges < 256]] = targets[edges < 256]
        all_targets.append(targets)
        root += automaton.states
    bit_counts = np.bitwise_count(bitmap)
    return (
        bitmap,
        np.cumsum(bit_counts, dtype=np.int32) - bit_counts,
        np.concatenate(all_targets),
        start_states,
    )


def _count_phrases(
    texts: list[bytes],
    bitmap: np.ndarray,
    prefix_counts: np.ndarray,
    targets: np.ndarray,
    start_states: np.ndarray,
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per language and one column per text."""
    chunk_starts = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), _PIECE_BYTES)
    ]
    padded = b"".join(
        texts[i][offset : offset + _PIECE_BYTES].ljust(_PIECE_BYTES, b"\0")
        for i, offset in chunk_starts
    )
    bytes_by_position = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _PIECE_BYTES).T
    )
    text_indices = np.array([i for i, _ in chunk_starts])

    def count_for_language(lang_start_states: np.ndarray) -> np.ndarray:
        state, phrase_counts = np.zeros((2, len(chunk_starts)), np.int32)
        for byte in bytes_by_position:
            word_idx = (state + (byte >> 6)).astype(np.intp)
            prefix_bits = bitmap.take(word_idx) << (63 - (byte & 63))
            has_edge = prefix_bits.view(np.int64) < 0
            target = targets.take(
                prefix_counts.take(word_idx) + np.bitwise_count(prefix_bits)
            )
            state = np.where(has_edge, target, lang_start_states.take(byte))
            phrase_counts += ~has_edge & (byte != 0)
        return np.bincount(text_indices, phrase_counts, len(texts))

    return np.array(
        [count_for_language(lang_start_states) for lang_start_states in start_states]
    )
