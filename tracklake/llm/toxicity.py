"""Toxicity classifier using logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Implements the model of Wang and Manning (2012). Each feature is a binary indicator for a hashed n-gram, multiplied
by its toxic-to-clean log-count ratio. With this scaling, regularization penalizes discriminative n-grams less than
uninformative ones. Features are not length-normalized, so an insult contributes equally in long and short texts.

Features include character 4-grams and 5-grams, plus word prefixes of any length. Prefixes distinguish an insult
and its inflections from harmless words that contain the same syllables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text import draw, encode_utf8
from tracklake.sources.scratch import cached, materialize, materialize_with_metrics

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 200_000
MAX_FEATURES = 1 << 15

_SHORTEST, _LONGEST = 4, 5
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_BUCKET_BITS = 22
_HASH_FACTOR = 0x9E3779B1
# Smoothing pseudo-count per n-gram, split between the classes so that the prior log ratio is zero.
_PRIOR_TEXTS = 10
# Feature selection thresholds: absolute z-score against the overall class proportion, and absolute log ratio.
_MIN_EVIDENCE, _MIN_RATIO = 4.0, 1.0
# L2 regularization strength, relative to the loss summed over all examples.
_PENALTY = 1.0
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on up to `max_rows` full texts, sampled by id hash from `labels` (`doc_id`, `toxic`).

        Null labels and ids are dropped, and ids with conflicting labels are treated as toxic. Documents are
        deduplicated by id, keeping the maximum text. If no n-gram is discriminative (for example, when a class is
        missing), the model predicts the smoothed fraction of toxic examples for every text.
        """
        examples = _build_training_examples(docs, _sample_labels(labels, max_rows))
        slots, ratios = _log_count_ratios(examples, max_features)
        if not len(slots):
            toxic_count, clean_count = examples.agg(
                F.count_if("toxic"), F.count_if(~F.col("toxic"))
            ).first()
            return cls(slots, ratios, log((toxic_count + 0.1) / (clean_count + 0.9)))
        coefficients, intercept = _fit_logistic_regression(examples, slots, ratios)
        is_nonzero = coefficients != 0
        return cls(slots[is_nonzero], (coefficients * ratios)[is_nonzero], intercept)

    def score(self, text: Column) -> Column:
        """Return the toxicity probability for text of any length. Null and empty text use only the intercept."""
        extractor = _FeatureExtractor(self.slots)
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            margins = (
                np.array([weights[extractor(text.as_py())].sum() for text in texts])
                + intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return predict_probabilities(encode_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= `threshold`) per row, keeping duplicate and null ids."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`. Each row is scored independently."""
    return docs.filter(model.score(F.col("text")) < threshold)


class _FeatureExtractor:
    """Maps a text's n-grams to sorted indices into the selected hash slots."""

    def __init__(self, slots: np.ndarray):
        self._slots, self._is_chosen = slots, None

    def __call__(self, text: bytes) -> np.ndarray:
        if self._is_chosen is None:
            self._is_chosen = np.zeros(1 << _BUCKET_BITS, bool)
            self._is_chosen[self._slots] = True
        buckets = _ngram_buckets(text)
        return np.searchsorted(
            self._slots, np.unique(buckets[self._is_chosen[buckets]])
        )


def _ngram_buckets(text: bytes) -> np.ndarray:
    """Hash n-grams into buckets after lowercasing and collapsing non-alphanumeric ASCII runs to single spaces."""
    normalized = (
        (b" %s " % b" ".join(text.translate(_PUNCTUATION_TO_SPACES).split()))
        .decode(errors="replace")
        .lower()
    )
    hashes = code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    hash_arrays = [_word_start_hashes(code_points)]
    for size in range(2, _LONGEST + 1):
        hashes = hashes[:-1] * _HASH_FACTOR + code_points[size - 1 :]
        if size >= _SHORTEST:
            hash_arrays.append(hashes)
    return (np.concatenate(hash_arrays) * _HASH_FACTOR >> (32 - _BUCKET_BITS)).astype(
        np.intp
    )


def _word_start_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash the word prefix ending at each character by summing the hashes of its (character, offset) pairs."""
    positions = np.arange(len(code_points), dtype=np.uint32)
    previous_space = np.maximum.accumulate(positions * (code_points == ord(" ")))[:-1]
    terms = (code_points[1:] + (positions[1:] - previous_space << 21)) * _HASH_FACTOR
    terms = (terms ^ terms >> 15) * _HASH_FACTOR
    prefix_sums = np.zeros_like(positions)
    np.cumsum(terms ^ terms >> 13, dtype=np.uint32, out=prefix_sums[1:])
    return prefix_sums[1:] - prefix_sums.take(previous_space)


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample_key = draw("toxicity sample", "doc_id")
    sampled = valid_labels.filter(
        sample_key < 1.1 * max_rows / max(valid_labels.count(), 1)
    )
    return (
        sampled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`, `toxic`) row per sampled id. Only texts with duplicate ids are shuffled."""
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    id_counts = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .count()
    )

    def join_texts(ids: DataFrame) -> DataFrame:
        return texts.join(F.broadcast(ids.drop("count")), "doc_id")

    deduplicated = (
        join_texts(id_counts.filter("count > 1"))
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return join_texts(id_counts.filter("count = 1")).unionByName(deduplicated)


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by absolute z-score and return their sorted hash slots and log-count ratios."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts, totals = materialize_with_metrics(
        examples.mapInArrow(_count_ngrams, "slot bigint, clean int, toxic int")
        .groupBy("slot")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
    )
    if not (totals["toxic"] and totals["clean"]):
        return np.empty(0, np.int64), np.empty(0)
    toxic_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    z_score = F.abs(toxic - (toxic + clean) * toxic_rate) / F.sqrt(
        (toxic + clean) * toxic_rate * (1 - toxic_rate)
    )
    ratio = F.log(
        (toxic / toxic_rate + _PRIOR_TEXTS) / (clean / (1 - toxic_rate) + _PRIOR_TEXTS)
    )
    discriminative = counts.filter(
        (z_score >= _MIN_EVIDENCE) & (F.abs(ratio) >= _MIN_RATIO)
    )
    top_ngrams = discriminative.orderBy(z_score.desc(), "slot").limit(max_features)
    features = top_ngrams.select("slot", ratio.alias("ratio")).toArrow().sort_by("slot")
    return features["slot"].to_numpy(), features["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in the clean and toxic texts of a partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            # NumPy advanced indexing increments a duplicate slot only once.
            counts[int(is_toxic)][_ngram_buckets(text.as_py())] += 1
    slots = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"slot": slots, "clean": counts[0][slots], "toxic": counts[1][slots]}
    )


def _fit_logistic_regression(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    extractor = _FeatureExtractor(slots)

    @F.udf(VectorUDT(), useArrow=False)
    def vectorize_text(text: bytes) -> SparseVector:
        indices = extractor(text)
        return SparseVector(len(slots), indices, ratios[indices])

    label = F.col("toxic").cast("double").alias("label")
    vectors = examples.select("doc_id", vectorize_text("text").alias("features"), label)
    # The sample is small, so use one sorted partition. A fixed summation order gives the same weights on any cluster.
    with cached(vectors.repartition(1).sortWithinPartitions("doc_id")) as training_data:
        reg_param = _PENALTY / training_data.count()
        model = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
        ).fit(training_data)
    return model.coefficients.toArray(), model.intercept
