"""Document quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams. Each indicator is scaled by the n-gram's log-count
ratio between the classes (Wang and Manning, "Baselines and bigrams", 2012), and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dustline.llm import text
from dustline.llm.text import Words
from dustline.llm.training import Sigmoid, join_labels, log_odds
from dustline.session import scratch_tables

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

_PRIOR_COUNTS = 4.0
# Maps margins of +1 and -1 to scores of about 0.95 and 0.05.
_MARGIN_TO_SCORE = Sigmoid(3.0, 0.0)
_CONVERGENCE_TOLERANCE = 1e-4
_UPPERCASE = text.byte_lookup_table(string.ascii_uppercase)
_DIGITS = text.byte_lookup_table(string.digits)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and weight for each hashed feature. Takes 8 MB regardless of training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.LargeStringArray) -> np.ndarray:
        features, offsets = ngram_indicators(texts)
        values = _l2_normalize(self.ratios[features], offsets)
        return _MARGIN_TO_SCORE(
            text.segment_sums(values * self.weights[features], offsets) + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    max_examples: int = 10_000,
    max_example_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), where 1 marks a high-quality document.

    Log-count ratios are computed over all labelled documents. The weights are fitted on the driver, using
    a hash-based sample of at most ``max_examples`` untruncated texts and ``max_example_bytes`` in total.
    ``cost`` is the SVM C parameter, which trades off hinge loss against L2 regularization. With no labels,
    all texts score 0.5.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        ranked_df = join_labels(docs, labels).selectExpr(
            "label",
            "text",
            "xxhash64(doc_id, text) AS rank",
            "coalesce(octet_length(text), 0) AS bytes",
        )
        examples = materialize(ranked_df)
        neg_counts, pos_counts = _class_counts(examples)
        indicators = text.map_text_batches(_indicator_lists, "array<int>").alias(
            "features"
        )
        sample = (
            _sample_examples(examples, max_examples, max_example_bytes)
            .select("rank", "label", indicators)
            .toArrow()
        )

    def compute_ratios(pos_held_out: int, neg_held_out: int) -> np.ndarray:
        pos_fraction = (pos_counts.sum() + 1) / (
            pos_counts.sum() + neg_counts.sum() + 2
        )
        counts = np.maximum(pos_counts - pos_held_out, 0), np.maximum(
            neg_counts - neg_held_out, 0
        )
        return log_odds(*counts, pos_fraction, _PRIOR_COUNTS).astype(np.float32)

    # Scale each example with leave-one-out ratios so that its rare n-grams don't leak its label.
    ratios_by_label = (compute_ratios(0, 1), compute_ratios(1, 0))
    rows = []
    order = np.argsort(sample["rank"].to_numpy())
    sample_labels = sample["label"].to_numpy()[order]
    for i, label in zip(order, sample_labels):
        features = sample["features"][i].values.to_numpy()
        rows.append(
            (
                features,
                _l2_normalize(
                    ratios_by_label[label][features], np.array([0, len(features)])
                ).astype(np.float32),
            )
        )
    weights, bias = dual_coordinate_descent(
        rows, 2.0 * sample_labels - 1, FEATURES, cost
    )
    return QualityModel(compute_ratios(0, 0), weights.astype(np.float32), bias)


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Score the ``text`` column from 0 to 1. The score of an empty text depends only on the bias."""
    bc_params = spark.sparkContext.broadcast((model.ratios, model.weights, model.bias))
    return text.map_text_batches(
        lambda texts: pa.array(QualityModel(*bc_params.value).scores(texts)), "double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score at least ``threshold``. Requires no shuffle."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def ngram_indicators(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, and the offsets of the text boundaries.

    Tokens are runs of letters or of symbols. The features are token 1- and 2-grams, plus 2- to
    4-grams of token shapes, which generalize to unseen words.
    """
    tokens = Words.split(texts, text.LETTER_AND_SYMBOL_RUNS)
    hashes, text_idx = tokens.hashes(), tokens.owners
    keys = []
    for sequence, ngram_sizes in (
        (hashes, (1, 2)),
        (_token_shapes(tokens, hashes, text_idx), (2, 3, 4)),
    ):
        for n in ngram_sizes:
            ngrams, starts = text.hash_ngrams(sequence, text_idx, n)
            keys.append(
                text_idx[starts] << FEATURE_BITS
                | (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (FEATURES - 1)).astype(np.int32), offsets


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each row is a sparse vector of distinct feature indices and their values; ``labels`` are -1 or +1.
    Rows that are not support vectors are dropped from the active set (shrinking). Training stops only
    when a full pass over all rows yields a negligible relative gain in the dual objective.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active_set = all_indices = range(len(rows))
    objective = 0.0
    while True:
        gain, support_indices = 0.0, []
        for i in rng.permutation(active_set).tolist():
            features, values = rows[i]
            gradient = labels[i] * (weights.take(features) @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[features] += delta * labels[i] * values
                bias += delta * labels[i]
                gain -= delta * (gradient + delta * hessian_diag[i] / 2)
            if duals[i] > 0:
                support_indices.append(i)
        objective += gain
        has_converged = gain <= _CONVERGENCE_TOLERANCE * objective
        if has_converged and active_set is all_indices:
            return weights, float(bias)
        active_set = all_indices if has_converged else support_indices


def _token_shapes(
    tokens: Words, hashes: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Compute token shapes: case, leading-digit and repetition flags for words, and the token hash for symbols."""
    first_byte = tokens.data[tokens.starts]
    last_byte = tokens.data[tokens.ends - 1]
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    word_shapes = (
        _UPPERCASE[first_byte]
        + 2 * _UPPERCASE[last_byte]
        + 4 * _DIGITS[first_byte]
        + 8 * is_repeat
    )
    return np.where(text.LETTER_RUNS[first_byte], word_shapes.astype(np.uint64), hashes)


def _l2_normalize(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    norms = np.sqrt(text.segment_sums(np.square(values, dtype=np.float64), offsets))
    return values / np.repeat(np.maximum(norms, 1.0), np.diff(offsets))


def _indicator_lists(texts: pa.LargeStringArray) -> pa.ListArray:
    features, offsets = ngram_indicators(texts)
    return pa.ListArray.from_arrays(offsets, features)


def _class_counts(examples: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency for label 0 and label 1."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * FEATURES, np.int64)
        for batch in batches:
            for label in (0, 1):
                for texts in text.iter_chunks(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    np.add.at(
                        doc_freqs, label * FEATURES + ngram_indicators(texts)[0], 1
                    )
        nonzero_idx = np.flatnonzero(doc_freqs).astype(np.int32)
        yield pa.record_batch({"cell": nonzero_idx, "seen": doc_freqs[nonzero_idx]})

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "cell int, seen bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(2 * FEATURES)
    counts[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    return counts.reshape(2, FEATURES)


def _sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Select distinct examples in ascending rank order, up to ``max_rows`` rows and ``max_bytes`` in total."""
    eligible_df = examples.filter(col("bytes") <= max_bytes)
    candidates = (
        eligible_df.select("rank", "bytes")
        .distinct()
        .orderBy("rank")
        .limit(max_rows)
        .toArrow()
    )
    ranks = candidates["rank"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    return eligible_df.filter(
        col("rank") <= int(ranks[-1]) if len(ranks) else lit(False)
    ).dropDuplicates(["rank"])
