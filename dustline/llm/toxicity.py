"""Toxic passage detection using maximal-scoring segments of token log-odds.

Training needs only document-level labels. Tokens that are much more frequent in toxic documents add
their log-odds to a segment's score, and every word incurs a small penalty, so a short insult stands out
in a long text. Segment scores from clean documents form the null distribution used to compute
length-adjusted p-values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    log,
    log1p,
    when,
    zeroifnull,
)

from dustline.functions.sql import exprs
from dustline.llm import text
from dustline.llm.segments import ExtremeValues, find_maximal_segments
from dustline.llm.text import Words
from dustline.llm.training import Sigmoid, join_labels, log_odds
from dustline.operators.joins import materialize_lookup, prepare_lookup
from dustline.session import scratch_tables

# Prefix lengths for stemming. A word's tokens are the word itself and each shorter prefix, so inflections match.
STEM_BYTES = (4, 5, 6, 7)
REPORT_TYPE = (
    "struct<score: double, evidence: double, "
    "passages: array<struct<first_word: bigint, end_word: bigint, log_odds: double, p_value: double, words: string>>>"
)

_PASSAGE_TYPE = pa.struct(
    {
        "first_word": "int64",
        "end_word": "int64",
        "log_odds": "double",
        "p_value": "double",
        "words": "string",
    }.items()
)
_SCAN_TYPE = pa.struct({"words": pa.int64(), "scores": pa.list_(pa.float64())})
_CALIBRATION_FOLDS = 4
_NUM_MINHASHES = 5
_FILTER_BITS = 20
_COUNTING_CHUNK_BYTES = 4 << 20
# Fallback when either class is missing: a text is toxic if its p-value is below 0.001.
_DEFAULT_CALIBRATION = Sigmoid(4.0, -4.0 * float(np.log1p(np.log(1000))))


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of toxic tokens, their log-odds, and the per-word penalty (``toll``)."""

    tokens: np.ndarray
    log_odds: np.ndarray
    toll: float

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield the maximal-scoring segments of each text. A word scores the highest log-odds of its tokens."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.tokens >> (64 - _FILTER_BITS)] = True
        word_scores = np.zeros(len(words.starts))
        for word_indices, tokens in _iter_token_hashes(words):
            candidates = np.flatnonzero(prefilter[tokens >> (64 - _FILTER_BITS)])
            positions = np.searchsorted(self.tokens, tokens[candidates]).clip(
                max=len(self.tokens) - 1
            )
            np.maximum.at(
                word_scores,
                word_indices[candidates],
                self.log_odds[positions]
                * (self.tokens[positions] == tokens[candidates]),
            )
        hits = np.flatnonzero(word_scores)
        scored_hits = list(
            zip(
                (hits - words.offsets[words.owners[hits]]).tolist(),
                word_scores[hits].tolist(),
            )
        )
        for start, end in pairwise(np.searchsorted(hits, words.offsets).tolist()):
            yield find_maximal_segments(scored_hits[start:end], self.toll)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ExtremeValues
    calibration: Sigmoid

    def reports(
        self, texts: pa.LargeStringArray, significance: float
    ) -> pa.StructArray:
        words = Words.normalized(texts)
        evidence, passages = [], []
        for segments, offset, word_count in zip(
            self.lexicon.segments(words), words.offsets, words.counts.tolist()
        ):
            evidence.append(
                self.chance.evidence((score for _, _, score in segments), word_count)
            )
            passages.append(
                [
                    (
                        start,
                        end,
                        score,
                        p_value,
                        _extract_passage(words, offset + start, offset + end),
                    )
                    for start, end, score in segments
                    if (p_value := self.chance.p_value(score, word_count))
                    <= significance
                ]
            )
        columns = [
            self.calibration(np.log1p(evidence)),
            np.array(evidence),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "evidence", "passages"])


@dataclass(frozen=True)
class LexiconSettings:
    """Lexicon hyperparameters. ``prior`` is the Dirichlet pseudocount per token and ``toll`` the per-word penalty.

    A token is selected if its log-odds are at least ``min_log_odds`` and its likelihood-ratio statistic is
    at least ``min_statistic``. Only the ``max_tokens`` most significant tokens are kept.
    """

    prior: float = 4.0
    toll: float = 0.05
    min_log_odds: float = 1.5
    min_statistic: float = 15.0
    max_tokens: int = 500_000


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> ToxicityModel:
    """Train on all documents in ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    A quarter of the documents is held out and scored with a lexicon built from the rest, so calibration
    uses unseen text. Only the lexicon and a histogram are collected. With no labels, nothing is toxic.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        signature = text.map_text_batches(_minhash_signatures, "array<bigint>")
        examples = _downweight_near_duplicates(
            materialize(join_labels(docs, labels).withColumn("signature", signature))
        )
        counts = materialize(_token_counts(examples))
        train_lexicon = _build_lexicon(
            counts.selectExpr("token", "toxic", "clean"), settings
        )
        total_counts = counts.selectExpr(
            "token", "toxic + toxic_aside AS toxic", "clean + clean_aside AS clean"
        )
        holdout_scans = materialize(
            examples.filter("aside").select(
                "label", "weight", _scan(train_lexicon).alias("scan")
            )
        )
        null_distribution = _fit_null_distribution(
            holdout_scans.filter("label = 0"),
            settings.min_log_odds - train_lexicon.toll,
        )
        return ToxicityModel(
            _build_lexicon(total_counts, settings),
            null_distribution,
            _fit_calibration(holdout_scans, null_distribution),
        )


def toxicity_report(
    spark: SparkSession, model: ToxicityModel, significance: float = 0.01
) -> Column:
    """Score the ``text`` column, returning a struct of ``score`` (0 to 1), raw ``evidence`` and ``passages``.

    ``passages`` lists all segments with a p-value of at most ``significance``. Positions are zero-based indices
    of words (lowercased alphanumeric runs). An empty text has no evidence and so gets the lowest score.
    """
    broadcast_lexicon = spark.sparkContext.broadcast(
        (model.lexicon.tokens, model.lexicon.log_odds, model.lexicon.toll)
    )
    null_distribution = model.chance
    calibration = model.calibration

    def build_reports(texts: pa.LargeStringArray) -> pa.StructArray:
        return ToxicityModel(
            Lexicon(*broadcast_lexicon.value), null_distribution, calibration
        ).reports(texts, significance)

    return text.map_text_batches(build_reports, REPORT_TYPE)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, without a shuffle."""
    return docs.filter(toxicity_report(docs.sparkSession, model)["score"] < threshold)


def _iter_token_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, token hashes) for whole words, then for each stem length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), words.hashes()
    for stem_length in STEM_BYTES:
        indices = np.flatnonzero(lengths > stem_length)
        yield indices, text.mix64(
            text.hash_byte_ranges(
                words.data, words.starts[indices], words.starts[indices] + stem_length
            )
        )


def _extract_passage(words: Words, start: int, end: int) -> str:
    return words.data[words.starts[start] : words.ends[end - 1]].tobytes().decode()


def _minhash_signatures(texts: pa.LargeStringArray) -> pa.ListArray:
    words = Words.split(texts)
    doc_indices = words.owners
    bigram_hashes, bigram_starts = text.hash_ngrams(words.hashes(), doc_indices, 2)
    minhashes = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for row in minhashes:
        bigram_hashes = text.mix64(bigram_hashes)
        np.minimum.at(row, doc_indices[bigram_starts], bigram_hashes.view(np.int64))
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _NUM_MINHASHES, minhashes.T.ravel()
    )


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Weight each near-duplicate cluster as one document; otherwise all its rare words would look toxic.

    Cluster size is estimated as the median bucket size across a document's MinHash values.
    """
    minhashes = examples.selectExpr(
        "doc_id", "label", "posexplode(signature) AS (place, mark)"
    )
    bucket_sizes = minhashes.groupBy("label", "place", "mark").count()
    cluster_sizes = (
        minhashes.join(prepare_lookup(bucket_sizes), ["label", "place", "mark"])
        .groupBy("doc_id")
        .agg(
            array(
                *exprs(
                    *(f"max(IF(place = {i}, count, 1))" for i in range(_NUM_MINHASHES))
                )
            ).alias("counts")
        )
        .selectExpr("doc_id", f"sort_array(counts)[{_NUM_MINHASHES // 2}] AS family")
    )
    return examples.join(
        materialize_lookup(cluster_sizes.filter("family > 1")), "doc_id", "left"
    ).select(
        text.sanitized_text().alias("text"),
        *exprs(
            "label",
            "1 / coalesce(family, 1) AS weight",
            f"pmod(signature[0], {_CALIBRATION_FOLDS}) = 0 AS aside",
        ),
    )


def _token_counts(examples: DataFrame) -> DataFrame:
    """Compute each token's weighted document frequency by label and train/holdout split."""
    groups = ("clean", "toxic", "clean_aside", "toxic_aside")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            weights = batch["weight"].to_numpy()
            row_offset = 0
            for texts in text.iter_chunks(batch["text"], _COUNTING_CHUNK_BYTES):
                words = Words.normalized(texts)
                for word_indices, tokens in _iter_token_hashes(words):
                    encoded = pa.array(tokens.view(np.int64)).dictionary_encode()
                    doc_token_keys = np.sort(
                        (words.owners[word_indices] + row_offset) << 32
                        | encoded.indices.to_numpy()
                    )
                    doc_token_keys = doc_token_keys[
                        np.diff(doc_token_keys, prepend=-1) != 0
                    ]
                    row_indices = doc_token_keys >> 32
                    vocab_size = len(encoded.dictionary)
                    bins = group_ids[row_indices] * vocab_size + (
                        doc_token_keys & 0xFFFFFFFF
                    )
                    sums = np.bincount(
                        bins, weights[row_indices], len(groups) * vocab_size
                    ).astype(np.float64)
                    yield pa.record_batch(
                        [encoded.dictionary, *sums.reshape(len(groups), vocab_size)],
                        ["token", *groups],
                    )
                row_offset += len(texts)

    schema = ", ".join(["token bigint", *(f"{name} double" for name in groups)])
    partial_counts = examples.selectExpr(
        "text", "weight", "label + 2 * int(aside) AS group"
    ).mapInArrow(count_tokens, schema)
    # Round away floating-point differences from summation order so that reruns are reproducible.
    return partial_counts.groupBy("token").agg(
        *exprs(*(f"rint(sum({name}) * 1024) / 1024 AS {name}" for name in groups))
    )


def _build_lexicon(counts: DataFrame, settings: LexiconSettings) -> Lexicon:
    total_toxic, total_clean = (
        total or 0.0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)
    scaled_toxic = col("toxic") / toxic_share
    scaled_clean = col("clean") / (1 - toxic_share)
    doc_freq = col("toxic") + col("clean")
    statistic = 2 * (
        col("toxic") * log(scaled_toxic / doc_freq)
        + col("clean") * zeroifnull(log(scaled_clean / doc_freq))
    )
    selected = (
        counts.filter(
            log((scaled_toxic + settings.prior) / (scaled_clean + settings.prior))
            >= settings.min_log_odds
        )
        .withColumn("statistic", when(doc_freq > 0, statistic))
        .filter(col("statistic") >= settings.min_statistic)
        .orderBy(desc("statistic"), "token")
        .limit(settings.max_tokens)
        .toArrow()
    )
    tokens, toxic_counts, clean_counts = (
        selected[name].to_numpy() for name in ("token", "toxic", "clean")
    )
    token_log_odds = log_odds(toxic_counts, clean_counts, toxic_share, settings.prior)
    # Segments stay local only if the per-word penalty exceeds the expected word score in clean text.
    expected_clean_score = (
        (1 + len(STEM_BYTES)) * float(token_log_odds @ clean_counts) / (total_clean + 1)
    )
    order = np.argsort(tokens.view(np.uint64))
    return Lexicon(
        tokens.view(np.uint64)[order],
        token_log_odds[order],
        max(settings.toll, 2 * expected_clean_score),
    )


def _scan(lexicon: Lexicon) -> Column:
    def score_segments(texts: pa.LargeStringArray) -> pa.StructArray:
        words = Words.normalized(texts)
        scores = (
            [score for _, _, score in segments] for segments in lexicon.segments(words)
        )
        return pa.array(list(zip(words.counts.tolist(), scores)), _SCAN_TYPE)

    return text.map_text_batches(
        score_segments, "struct<words: bigint, scores: array<double>>"
    )


def _fit_null_distribution(clean_scans: DataFrame, min_score: float) -> ExtremeValues:
    metrics = (
        "scan.words",
        "size(scan.scores)",
        "aggregate(scan.scores, 0D, (total, score) -> total + score)",
    )
    sums = clean_scans.agg(
        *exprs(
            *(f"round(coalesce(sum(weight * {metric}), 0), 3)" for metric in metrics)
        )
    ).first()
    return ExtremeValues.fit(*sums, min_score)


def _fit_calibration(scans: DataFrame, null_distribution: ExtremeValues) -> Sigmoid:
    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, word_counts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    null_distribution.evidence,
                    scores.to_pylist(),
                    word_counts.to_pylist(),
                )
            ),
            pa.float64(),
        )

    evidence_bin = F.round(log1p(compute_evidence("scan.scores", "scan.words")), 2)
    bin_weights = (
        scans.withColumn("level", evidence_bin)
        .groupBy("level", "label")
        .agg(F.round(F.sum("weight"), 6))
    )
    histogram = np.array(sorted(bin_weights.collect())).reshape(-1, 3)
    if len(set(histogram[:, 1])) < 2 or len(set(histogram[:, 0])) < 2:
        return _DEFAULT_CALIBRATION
    fitted = Sigmoid.fit(*histogram.T)
    return fitted if fitted.slope > 0 else _DEFAULT_CALIBRATION
