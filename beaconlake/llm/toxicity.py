"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators label toxic documents but rarely non-toxic ones. The model is therefore fitted with the
non-negative positive-unlabelled (PU) risk of Kiryo et al. (2017), which never treats a document as
a known negative. It is linear in the length-normalized frequencies of words and word stems. Spark
draws a bounded sample, selects the features that are overrepresented in the positives, and scores
the corpus; NumPy fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    first,
    greatest,
    lit,
    log,
    try_divide,
    xxhash64,
)

from beaconlake.functions.expressions import total
from beaconlake.llm.frames import (
    fingerprint,
    skew_safe_left_join,
    materialize_with_cleanup,
    text_or_empty,
    uniform_hash,
)
from beaconlake.llm.tasks import (
    flatten_list_array,
    mix64,
    sizes_to_parent_indices,
    ship_library,
    to_list_array,
)
from beaconlake.llm.words import WordBatch

_STEM_BYTES = (5, 7)
# Feature values are counts per this many words; shorter texts are treated as having this length.
_DENSITY_WORDS = 200
# Bits reserved for the text index when it is packed with a feature hash into 64 bits.
_TEXT_BITS = 20
_PREFILTER_SIZE = 1 << 20
_START_BIAS = -4.0
_START_WEIGHT = 3.0
_CONVINCING_EVIDENCE = 30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, feature selection thresholds and optimizer settings.

    At most ``max_labelled`` labels and about ``max_unlabelled`` documents are sampled by hash. A
    feature needs at least ``min_positives`` positive texts, a G statistic of ``min_evidence``, and
    an estimated precision of ``min_precision``; the top ``max_features`` by G statistic are used.
    ``penalty`` is the strength of L2 regularization towards the initial weights.
    """

    max_labelled: int = 100_000
    max_unlabelled: int = 40_000
    max_features: int = 10_000
    min_positives: int = 2
    min_evidence: float = 10.0
    min_precision: float = 0.25
    steps: int = 500
    learning_rate: float = 0.1
    penalty: float = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        logits = (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + bias
        )
        return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Vocabulary:
    """The model's feature hashes, in ascending order."""

    features: np.ndarray

    def densities(self, words: WordBatch) -> SparseRows:
        """Return length-normalized counts, with one row per text and one column per feature."""
        features, text_indices = _extract_features(words)
        is_candidate = self._sieve[features % _PREFILTER_SIZE]
        features, text_indices, counts = _count_term_frequencies(
            features[is_candidate], text_indices[is_candidate]
        )
        in_vocab = np.isin(features, self.features)
        rows = text_indices[in_vocab]
        columns = np.searchsorted(self.features, features[in_vocab])
        length_norms = np.maximum(words.counts[rows] / _DENSITY_WORDS, 1)
        return SparseRows(
            len(words.counts), rows, columns, counts[in_vocab] / length_norms
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self.features % _PREFILTER_SIZE] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add ``output_col``, a toxicity score from 0 to 1 based only on the row's full ``text``.

        Null or empty text scores the same as text with no vocabulary features. All rows are kept,
        and an existing ``output_col`` is overwritten.
        """
        ship_library(docs.sparkSession)

        @arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            matrices = map(self.vocabulary.densities, WordBatch.in_portions(texts))
            scores = [matrix.scores(self.weights, self.bias) for matrix in matrices]
            return pa.array(np.concatenate([[], *scores]))

        return docs.withColumn(output_col, score_toxicity("text"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to ``docs(doc_id, text)``, with positives marked 1 in ``labels(doc_id, toxic)``.

    The unlabelled sample is drawn from all ``docs``, labelled or not. ``prior`` is the fraction of
    their distinct texts that are toxic. It defaults to the positive rate among all labelled texts,
    sampled or not, which is the only use of 0 labels. If there are no negative texts, it defaults
    to the positive rate among all texts.

    Duplicate texts count once and are positive if any of their labels is 1. Null labels and ids are
    ignored. Without positives, the model gives every text the same low score.
    """
    ship_library(docs.sparkSession)
    sample_df = materialize_with_cleanup(_draw_sample(docs, labels, config))
    counts = sample_df.agg(
        count_if("positive").alias("positives"), count_if("drawn").alias("drawn")
    ).first()
    if not (counts.positives and counts.drawn):
        return ToxicityModel(
            Vocabulary(np.zeros(0, np.int64)), np.zeros(0), _START_BIAS
        )
    if prior is None:
        prior = _estimate_class_prior(docs, labels)

    selected_features = _select_features(
        sample_df, prior * counts.drawn / counts.positives, config
    )
    vocabulary = Vocabulary(selected_features["feature"].to_numpy())
    confidence = (
        np.minimum(selected_features["evidence"].to_numpy() / _CONVINCING_EVIDENCE, 1)
        ** 2
    )
    initial_weights = (
        _START_WEIGHT
        * np.minimum(selected_features["precision"].to_numpy(), 1)
        * confidence
    )
    matrix, is_positive, is_unlabelled = _build_design_matrix(sample_df, vocabulary)
    fitted_params = minimise_pu_risk(
        matrix,
        is_positive,
        is_unlabelled,
        prior,
        np.append(initial_weights, _START_BIAS),
        config,
    )
    return ToxicityModel(vocabulary, fitted_params[:-1], float(fitted_params[-1]))


def minimise_pu_risk(
    matrix: SparseRows,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    initial_params: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the non-negative weights, then the bias, that minimise this risk under sigmoid loss::

        prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

    The second term estimates the loss on negatives. An estimate below 0 means the model is
    overfitting the positives, so that step does gradient ascent on it. Uses the Adam optimizer.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    theta = initial_params.copy()
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(1, config.steps + 1):
        scores = matrix.scores(theta[:-1], theta[-1])
        row_grads = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        row_grads = row_grads * scores * (1 - scores)
        entry_grads = matrix.values * row_grads[matrix.rows]
        gradient = np.append(
            np.bincount(matrix.columns, entry_grads, len(initial_params) - 1),
            row_grads.sum(),
        )
        gradient += config.penalty / is_unlabelled.sum() * (theta - initial_params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        theta -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, toxic)``, where ``toxic`` is true if any of the document's labels is 1."""
    valid_df = labels.dropna(subset=["doc_id", "toxic"])
    return valid_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("toxic")
    )


def _estimate_class_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the positive rate of distinct labelled texts, or of all texts if none is negative."""
    keys_df = docs.select("doc_id", fingerprint(text_or_empty()).alias("key"))
    num_positives, num_negatives = (
        skew_safe_left_join(
            keys_df, materialize_with_cleanup(_aggregate_labels(labels)), ["doc_id"]
        )
        .filter(col("toxic").isNotNull())
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .first()
    )
    return num_positives / (
        num_positives + num_negatives
        if num_negatives
        else keys_df.select("key").distinct().count()
    )


def _draw_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts, flagged as ``positive``, ``drawn`` (the unlabelled set) or both."""
    sampled_labels_df = (
        _aggregate_labels(labels).orderBy(xxhash64("doc_id")).limit(config.max_labelled)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    sample_fraction = config.max_unlabelled / max(texts_df.count(), 1)
    return (
        texts_df.join(broadcast(sampled_labels_df), "doc_id", "left")
        .withColumn("drawn", uniform_hash("text") < sample_fraction)
        .filter(col("drawn") | col("toxic"))
        .groupBy(fingerprint(col("text")).alias("key"))
        .agg(
            first("text").alias("text"),
            F.max("drawn").alias("drawn"),
            (count_if("toxic") > 0).alias("positive"),
        )
    )


def _select_features(
    sample_df: DataFrame, toxic_per_positive: float, config: TrainingConfig
) -> pa.Table:
    """Return ``(feature, evidence, precision)`` for features overrepresented in the positives.

    ``toxic_per_positive`` is the expected number of toxic texts in the unlabelled set per positive.
    """
    partial_counts_df = sample_df.mapInArrow(
        _count_document_frequencies,
        "feature bigint, positive int, drawn int, texts int",
    )
    sums = (F.sum(name).alias(name) for name in ("positive", "drawn", "texts"))
    counts_df = materialize_with_cleanup(
        partial_counts_df.groupBy("feature").agg(*sums)
    )
    positive_total, overall_total = counts_df.agg(
        total("positive"), total("texts")
    ).first()
    base_rate = positive_total / max(overall_total, 1)

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return coalesce(2 * observed * log(try_divide(observed, expected)), lit(0.0))

    pos_freq = col("positive")
    doc_freq = col("texts")
    g_statistic = compute_g_term(pos_freq, doc_freq * base_rate) + compute_g_term(
        doc_freq - pos_freq, doc_freq * (1 - base_rate)
    )
    precision = toxic_per_positive * pos_freq / greatest("drawn", lit(1))
    return (
        counts_df.filter(
            (pos_freq >= config.min_positives) & (pos_freq > doc_freq * base_rate)
        )
        .select("feature", g_statistic.alias("evidence"), precision.alias("precision"))
        .filter(col("evidence") >= config.min_evidence)
        .filter(col("precision") >= config.min_precision)
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
        .sort_by("feature")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per feature over positive, unlabelled and all texts."""
    for batch in batches:
        row_offset = 0
        for words in WordBatch.in_portions(batch["text"]):
            features, text_indices, _ = _count_term_frequencies(
                *_extract_features(words)
            )
            unique_features, feature_indices = np.unique(features, return_inverse=True)
            columns = {"feature": unique_features}
            for name in ("positive", "drawn"):
                flags = batch[name].to_numpy(zero_copy_only=False)[
                    row_offset + text_indices
                ]
                columns[name] = np.bincount(feature_indices, flags).astype(np.int32)
            yield pa.record_batch(
                {**columns, "texts": np.bincount(feature_indices).astype(np.int32)}
            )
            row_offset += len(words.counts)


def _build_design_matrix(
    sample_df: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the sample's feature matrix and the masks of its positive and unlabelled rows."""

    @arrow_udf("struct<columns: array<int>, values: array<float>>")
    def vectorize_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        for matrix in map(vocabulary.densities, WordBatch.in_portions(texts)):
            sizes = np.bincount(matrix.rows, minlength=matrix.count)
            columns = to_list_array(matrix.columns.astype(np.int32), sizes)
            values = to_list_array(matrix.values.astype(np.float32), sizes)
            chunks.append(
                pa.StructArray.from_arrays([columns, values], ["columns", "values"])
            )
        return pa.concat_arrays(chunks)

    vectorized_df = sample_df.withColumn("row", vectorize_texts("text"))
    table = (
        vectorized_df.select("key", "positive", "drawn", "row.*")
        .toArrow()
        .sort_by("key")
    )
    (columns, sizes), (values, _) = flatten_list_array(
        table["columns"]
    ), flatten_list_array(table["values"])
    matrix = SparseRows(len(table), sizes_to_parent_indices(sizes), columns, values)
    return matrix, table["positive"].to_numpy(), table["drawn"].to_numpy()


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and the text index of each hash."""
    hashes = [words.hashes()]
    text_indices = [words.owners]
    for stem_size in _STEM_BYTES:
        has_stem = words.sizes >= stem_size
        hashes.append(mix64(words.heads(stem_size)[has_stem] | 1 << 56))
        text_indices.append(words.owners[has_stem])
    return (np.concatenate(hashes) >> _TEXT_BITS + 1).astype(np.int64), np.concatenate(
        text_indices
    )


def _count_term_frequencies(
    features: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (feature, text index) pairs and their counts, ordered by text."""
    shift = 63 - _TEXT_BITS
    pairs, counts = np.unique(text_indices << shift | features, return_counts=True)
    return pairs & (1 << shift) - 1, pairs >> shift, counts
