"""Learn a document quality score from pairwise preferences and set its cutoff at a corpus quantile.

In the Bradley-Terry model each document has a *strength*, and the probability that one is preferred to another
is the logistic function of their difference. Strength is linear in the text features, so fitting reduces to
logistic regression on feature differences. Differences leave the intercept undetermined, so the quantile sets it.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import GOLDEN_GAMMA, run_starts, decode_strings
from clickmill.llm.runtime import prepare_workers
from clickmill.llm.words import code_points, word_hashes

# Score of a document exactly at the cutoff. Documents that score lower are rejected.
QUALITY_THRESHOLD = 0.3

FEATURES = (
    *(
        f"{char_class}_share"
        for char_class in (
            "lower_case",
            "upper_case",
            "digit",
            "space",
            "line_end",
            "stop",
            "symbol",
        )
    ),
    "log_characters",
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "distinct_word_pair_share",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _STOP, _SYMBOL = range(7)
_KNOT_QUANTILES = (0.002, 0.005, 0.01, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 0.995)
_PAIRS_PER_BATCH = 8_192

# Strengths are clipped and binned, so their histogram stays small regardless of corpus size.
_MAX_STRENGTH = 100
_STEPS_PER_UNIT = 100


@cache
def _build_character_classes() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry, a symbol, is also used for all higher code points.
    """

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _UPPER if category == "Lu" else _LOWER
        if character.isspace():
            return _LINE_END if character == "\n" else _SPACE
        return (
            _DIGIT
            if category[0] == "N"
            else _STOP if character in ".,;:?。、，" else _SYMBOL
        )

    return np.fromiter(map(classify, map(chr, range(2**16))), np.intp)


def _extract_features(text: str, words: np.ndarray) -> list[float]:
    class_counts = np.bincount(
        _build_character_classes().take(code_points(text), mode="clip"),
        minlength=_SYMBOL + 1,
    )
    word_count = max(len(words), 1)
    word_frequencies = np.diff(run_starts(np.sort(words)), append=len(words))
    return [
        *class_counts / max(len(text), 1),
        math.log1p(len(text)),
        math.log1p(len(words)),
        math.log1p(
            (class_counts[_LOWER] + class_counts[_UPPER] + class_counts[_DIGIT])
            / word_count
        ),
        math.log1p(len(words) / (class_counts[_LINE_END] + 1)),
        len(word_frequencies) / word_count,
        word_frequencies.max(initial=0) / word_count,
        np.count_nonzero(words[1:] == words[:-1]) / word_count,
        (len(run_starts(np.sort(words[:-1] * GOLDEN_GAMMA + words[1:]))) + 1)
        / word_count,
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text."""
    words, offsets = word_hashes(texts)
    return np.array(
        [
            _extract_features(*document)
            for document in zip(decode_strings(texts), np.split(words, offsets[1:-1]))
        ]
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into 0-to-1 ramps between its knots, so both high and low values can be penalized."""
    low, high = knots[:-1], knots[1:]
    basis = np.clip(
        (features[:, None, :] - low) / np.where(high > low, high - low, np.inf), 0, 1
    )
    return basis.reshape(len(features), low.size)


@dataclass(frozen=True)
class QualityModel:
    """Maps a text to a strength and to a score from 0 to 1. A strength of ``cut`` scores ``QUALITY_THRESHOLD``."""

    knots: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (_piecewise_linear_basis(features, self.knots) * self.weights).sum(axis=1),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )

    def strength(self, text: Column) -> Column:
        prepare_workers(SparkSession.active())

        def quality_strength(texts: pa.Array) -> pa.Array:
            return pa.array(self.strengths(text_features(texts)))

        return F.arrow_udf(quality_strength, "double")(text)

    def score(self, text: Column) -> Column:
        return 1 / (
            1 + (1 / QUALITY_THRESHOLD - 1) * F.exp(self.cut - self.strength(text))
        )


def _fit_pairs(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Minimize the pairwise logistic loss with Newton's method. ``winners`` and ``losers`` are row indices."""
    knot_features = features if len(features) else np.zeros((1, len(FEATURES)))
    knots = np.quantile(knot_features, (0, *_KNOT_QUANTILES, 1), axis=0)
    basis = _piecewise_linear_basis(features, knots)
    weights = np.zeros(basis.shape[1])
    for _ in range(30):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            differences = basis[winners[batch]] - basis[losers[batch]]
            error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient -= error_prob @ differences
            differences *= np.sqrt(error_prob * (1 - error_prob))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(knots, weights)


def _collect_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids found in ``docs`` and one feature row for each.

    The result is collected to the driver, so ``ids`` must be bounded in size.
    """

    def quality_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    prepare_workers(docs.sparkSession)
    requested_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    feature_table = (
        docs.select(corpus.doc_id(), corpus.text())
        .join(F.broadcast(requested_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.arrow_udf(quality_features, "array<double>")("text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = feature_table["features"].combine_chunks().flatten().to_numpy()
    return feature_table["doc_id"].to_numpy(), features.reshape(-1, len(FEATURES))


def _collect_sample(df: DataFrame, max_rows: int) -> list[np.ndarray]:
    """Collect up to ``max_rows`` rows as one array per column. Sampling is hash-based to make it deterministic."""
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1)))
    sample = (
        df.filter(sample_key < max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
    return [column.to_numpy() for column in sample.toArrow().columns]


def _strength_cdf(
    model: QualityModel, docs: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending cutoffs that give distinct corpus splits, and the fraction of documents below each."""
    strength_bin = F.floor(model.strength(corpus.text()) * _STEPS_PER_UNIT).alias(
        "step"
    )
    histogram = (
        docs.select(strength_bin).groupBy("step").count().toArrow().sort_by("step")
    )
    if not histogram.num_rows:
        return np.array([-1.0]), np.zeros(1)
    bins = histogram["step"].to_numpy()
    counts = histogram["count"].to_numpy()
    cutoffs = (
        np.concatenate([[bins[0] - _STEPS_PER_UNIT], (bins[:-1] + 1 + bins[1:]) / 2])
        / _STEPS_PER_UNIT
    )
    return cutoffs, (np.cumsum(counts) - counts) / counts.sum()


def calibrate_threshold(
    model: QualityModel, docs: DataFrame, quantile: float
) -> QualityModel:
    """Return a model that rejects at most the lowest-scoring ``quantile`` of ``docs``. Ties at the cutoff are kept."""
    cutoffs, cdf = _strength_cdf(model, docs)
    return replace(
        model, cut=float(cutoffs[np.searchsorted(cdf, quantile, side="right") - 1])
    )


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, quantile: float, max_pairs: int = 50_000
) -> QualityModel:
    """Fit a model on up to ``max_pairs`` ``(winner, loser)`` document id pairs and set its cutoff at ``quantile``.

    Pairs with a null or unknown id are skipped. If no pairs remain, all documents get the same score and pass.
    """
    pairs = preferences.selectExpr(
        "CAST(winner AS long) AS winner", "CAST(loser AS long) AS loser"
    ).dropna()
    pairs = np.array(_collect_sample(pairs, max_pairs))
    ids, features = _collect_features(docs, np.unique(pairs))
    model = _fit_pairs(
        features, *np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])
    )
    return calibrate_threshold(model, docs, quantile)


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_labels: int = 20_000,
    pairs_per_label: int = 4,
) -> QualityModel:
    """Fit a model on up to ``max_labels`` ``(doc_id, quality)`` rows, using random pairs that prefer label 1 to 0.

    Quantiles are computed over all of ``docs``. If ``quantile`` is omitted, the cutoff minimizes the number of
    misclassified labels. Null labels are skipped, and a document with several labels takes the highest. If either
    class is missing, all documents get the same score and pass.
    """
    binary_labels = (
        labels.groupBy(corpus.doc_id())
        .agg((F.max(F.col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    sampled_ids, sampled_labels = _collect_sample(binary_labels, max_labels)
    ids, features = _collect_features(docs, sampled_ids)
    is_positive = np.isin(ids, sampled_ids[sampled_labels])
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    num_pairs = pairs_per_label * len(ids) if all(map(len, class_indices)) else 0
    rng = np.random.default_rng(1)
    model = _fit_pairs(
        features,
        *(rng.permutation(np.resize(indices, num_pairs)) for indices in class_indices),
    )
    if quantile is not None:
        return calibrate_threshold(model, docs, quantile)

    cutoffs, _ = _strength_cdf(model, docs)
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(model.strengths(features[indices])), cutoffs)
        for indices in class_indices
    )
    net_errors = false_negatives - true_negatives
    best_cutoffs = cutoffs[net_errors == net_errors.min()]
    return replace(
        model,
        cut=float(
            best_cutoffs[
                np.abs(best_cutoffs - (best_cutoffs[0] + best_cutoffs[-1]) / 2).argmin()
            ]
        ),
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, based only on its text. Empty texts are scored normally."""
    scored = docs.select(corpus.doc_id(), model.score(corpus.text()).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least ``QUALITY_THRESHOLD``, with all their columns. Requires no shuffle."""
    return docs.filter(model.score(corpus.text()) >= QUALITY_THRESHOLD)


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_table(spark, data_dir, "labels").filter(~is_held_out())


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and score every document."""
    docs = corpus.read_table(spark, data_dir, "documents")
    scored = score_documents(
        docs, fit_labels(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
