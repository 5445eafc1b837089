"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's merit (its Bradley-Terry log-strength) is a weighted sum of its style features. The
probability that one document is preferred to another is the sigmoid of their merit difference, so
the weights are fitted by minimising logistic loss on feature differences. Merit only defines a
ranking; the pass threshold is a quantile of the merits across the whole corpus.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    exp,
    flatten,
    greatest,
    least,
    lit,
    percentile_approx,
    transform,
    xxhash64,
    zip_with,
)

from depotcast.llm.logistic import minimise_logistic_loss
from depotcast.llm.tables import materialise, text_or_empty
from depotcast.llm.words import (
    hash_windows,
    hash_words,
    mark_run_starts,
    iter_batch_ranges,
    split_words,
)

_BYTE_CLASSES = {
    "capitals": str.isupper,
    "digits": str.isdigit,
    "stops": lambda char: char in ".,;:",
    "exclamations": lambda char: char in "!?",
    "symbols": lambda char: not (
        char.isalnum() or char.isspace() or char in ".,;:'\"()"
    ),
    "line_breaks": lambda char: char == "\n",
}
_IN_CLASS = np.array(
    [
        [code < 128 and predicate(chr(code)) for code in range(256)]
        for predicate in _BYTE_CLASSES.values()
    ]
)
_IS_SYMBOL = _IN_CLASS[list(_BYTE_CLASSES).index("symbols")]
STYLE_METRICS = (
    *_BYTE_CLASSES,
    "words_starting_with_symbol",
    "words_ending_in_symbol",
    "short_words",
    "word_length",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "length",
)
# Each metric lies in [0, 1] and gets one ramp feature per interval, for a piecewise-linear effect.
_RAMP_INTERVALS = tuple(pairwise([0.0, 0.05, 0.15, 0.3, 0.6, 1.0]))
_PAIRS_PER_DOCUMENT = 2
_QUANTILE_ACCURACY = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the minimum passing merit, and the slope in log-odds per unit of merit."""

    weights: tuple[float, ...]
    threshold: float = 0.0
    slope: float = 1.0

    def merit(self, metrics: Column) -> Column:
        """Compute the Bradley-Terry log-strength from the output of `compute_style_metrics`."""
        ramps = transform(
            metrics,
            lambda x: array(
                *(
                    _clip((x - low) / (high - low), 0, 1)
                    for low, high in _RAMP_INTERVALS
                )
            ),
        )
        terms = zip_with(flatten(ramps), lit(list(self.weights)), lambda x, w: x * w)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, metrics: Column, pass_score: float) -> Column:
        """Map merit to a score in [0, 1], such that the threshold maps to `pass_score`."""
        log_odds = _clip(self.slope * (self.merit(metrics) - self.threshold), -700, 700)
        return pass_score / (pass_score + (1 - pass_score) * exp(-log_odds))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pass_score: float = 0.7,
    reject_share: float | None = None,
    max_labels: int = 20_000,
) -> DataFrame:
    """Return ``doc_id, score, predicted``, where ``predicted`` is 1 if ``score >= pass_score``.

    `labels` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels and documents with
    conflicting labels are ignored, and at most `max_labels` documents are used for training. The
    lowest-scoring `reject_share` of all documents fail; by default this fraction is estimated from
    the labels. Documents with equal merit get the same prediction. If either class has no examples,
    every document passes. An empty text has all metrics set to 0 and is scored normally.
    """
    metrics_df = _measure_documents(documents)
    return _predict_quality(
        metrics_df,
        fit_quality_model(metrics_df, labels, reject_share, max_labels),
        pass_score,
    )


def drop_low_quality_documents(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = 20_000,
) -> DataFrame:
    """Return the rows that pass `score_quality`, with all their columns. No text is shuffled."""
    model = fit_quality_model(
        _measure_documents(documents), labels, reject_share, max_labels
    )
    return documents.filter(
        model.merit(compute_style_metrics(text_or_empty())) >= model.threshold
    )


def rank_by_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    pass_score: float = 0.7,
    max_pairs: int = 40_000,
) -> DataFrame:
    """Score like `score_quality`, but train on at most `max_pairs` ``better_id, worse_id`` pairs.

    Pairs are deduplicated, and those with an unknown id are ignored. `reject_share` is required
    because the fraction of bad documents cannot be inferred from preferences.
    """
    metrics_df = _measure_documents(documents)
    pairs_df = (
        preferences.select("better_id", "worse_id")
        .join(metrics_df.toDF("better_id", "better"), "better_id")
        .join(metrics_df.toDF("worse_id", "worse"), "worse_id")
    )
    sample = _sample_by_hash(pairs_df, max_pairs)
    differences = _build_features(sample["better"]) - _build_features(sample["worse"])
    weights = tuple(
        minimise_logistic_loss(differences, 1 / max(len(sample), 1)).tolist()
    )
    threshold = (
        _compute_threshold(metrics_df, QualityModel(weights), reject_share)
        if len(sample)
        else 0.0
    )
    return _predict_quality(metrics_df, QualityModel(weights, threshold), pass_score)


def _predict_quality(
    metrics_df: DataFrame, model: QualityModel, pass_score: float
) -> DataFrame:
    scored_df = metrics_df.select(
        "doc_id", model.score(col("measures"), pass_score).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= pass_score).cast("int"))


def fit_quality_model(
    metrics_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None,
    max_labels: int,
) -> QualityModel:
    """Fit weights on a sample of ``doc_id, measures`` rows and set the threshold from all rows.

    Preference pairs are built by pairing each sampled document with a few from the opposite class.
    """
    good, bad = _collect_labelled_features(metrics_df, labels, max_labels)
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * good.shape[1])
    n_examples = len(good) + len(bad)
    permute = np.random.default_rng(0).permutation
    n_pairs = max(_PAIRS_PER_DOCUMENT * n_examples, 2048)
    differences = good[permute(n_pairs) % len(good)] - bad[permute(n_pairs) % len(bad)]
    weights = minimise_logistic_loss(differences, ridge=1 / n_examples)

    # Pairs only determine relative merit, so calibrate it against the labels separately.
    merits = np.concatenate([good @ weights, bad @ weights])
    centre = float(merits[: len(good)].mean() + merits[len(good) :].mean()) / 2
    signs = np.repeat([1.0, -1.0], [len(good), len(bad)])
    calibration_features = np.column_stack([(merits - centre) * signs, signs])
    slope, intercept = minimise_logistic_loss(
        calibration_features, ridge=0.01 / n_examples
    ).tolist()
    slope = max(slope, 1e-6)
    calibrated = QualityModel(
        tuple(weights.tolist()), centre - intercept / slope, slope
    )
    return QualityModel(
        calibrated.weights,
        _compute_threshold(metrics_df, calibrated, reject_share),
        slope,
    )


def _collect_labelled_features(
    metrics_df: DataFrame, labels: DataFrame, max_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    is_good = col("quality").cast("int") > 0
    labelled_df = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(is_good).alias("good"), F.max(is_good).alias("ever_good"))
        .filter(col("good") == col("ever_good"))
        .join(metrics_df, "doc_id")
    )
    sample = _sample_by_hash(labelled_df, max_labels)
    features = _build_features(sample["measures"])
    good_mask = np.array(sample["good"].to_pylist(), bool)
    return features[good_mask], features[~good_mask]


def _sample_by_hash(df: DataFrame, limit: int) -> pa.Table:
    """Collect the `limit` distinct rows with the lowest hashes, sorting only about twice as many."""
    df, scaled_hash = materialise(df.distinct()), xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash * df.count() <= 2 * limit)
        .orderBy(scaled_hash)
        .limit(limit)
        .toArrow()
    )


def _build_features(metrics: pa.ChunkedArray) -> np.ndarray:
    values = metrics.combine_chunks().flatten().to_numpy().astype(float)
    ramps = [
        np.clip((values - low) / (high - low), 0, 1) for low, high in _RAMP_INTERVALS
    ]
    return np.column_stack(ramps).reshape(-1, len(STYLE_METRICS) * len(_RAMP_INTERVALS))


def _compute_threshold(
    metrics_df: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return the midpoint between the highest rejected merit and the lowest accepted merit."""
    metrics = col("measures")
    n_docs, good_share = metrics_df.agg(
        F.count("*"), avg(model.score(metrics, 0.5))
    ).first()
    n_rejected = round(
        n_docs * (1 - good_share if reject_share is None else reject_share)
    )
    percentiles = [
        min(max((n_rejected + offset) / n_docs, 0.0), 1.0) for offset in (-0.5, 0.5)
    ]
    merit_bounds = percentile_approx(
        model.merit(metrics), percentiles, _QUANTILE_ACCURACY
    )
    lower, upper = metrics_df.agg(merit_bounds).first()[0]
    if n_rejected == 0:
        return min(model.threshold, lower)
    if n_rejected == n_docs:
        return max(model.threshold, upper + 1)
    # Duplicates can tie at the quantile; use the model's own threshold to decide whether they pass.
    if lower == upper:
        return lower + math.copysign(1e-6, model.threshold - lower)
    return (lower + upper) / 2


def _measure_documents(documents: DataFrame) -> DataFrame:
    metrics = compute_style_metrics(text_or_empty()).alias("measures")
    return materialise(documents.select(col("doc_id").cast("long"), metrics))


def compute_style_metrics(text: Column) -> Column:
    """Compute `STYLE_METRICS` over the full text, as an array of values in [0, 1]."""
    return arrow_udf(_measure_texts, "array<float>")(text)


def _measure_texts(texts: pa.Array) -> pa.Array:
    metrics = np.zeros((len(texts), len(STYLE_METRICS)), np.float32)
    class_masks = _IN_CLASS.astype(float)
    for start, stop in iter_batch_ranges(texts):
        words = split_words(texts[start:stop])
        hashes = hash_words(words)
        lengths = words.ends - words.starts
        trigram_hashes = hash_windows(hashes, 3)
        symbol_flags = (
            _IS_SYMBOL[words.data[offsets]]
            for offsets in (words.starts, words.ends - 1)
        )
        word_features = np.stack(
            [*symbol_flags, lengths <= 3, np.minimum(lengths / 20, 1)]
        )
        for row, (first, last) in enumerate(pairwise(words.bounds.tolist()), start):
            if first < last:
                data = words.data[words.starts[first] : words.ends[last - 1]]
                metrics[row] = (
                    *class_masks @ np.bincount(data, minlength=256) / len(data),
                    *word_features[:, first:last].sum(axis=1) / (last - first),
                    *_repetition_ratios(
                        hashes[first:last], trigram_hashes[first : max(last - 2, first)]
                    ),
                    min(math.log10(1 + last - first) / 6, 1),
                )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STYLE_METRICS), metrics.ravel()
    )


def _repetition_ratios(
    word_hashes: np.ndarray, trigram_hashes: np.ndarray
) -> list[float]:
    run_starts = np.flatnonzero(mark_run_starts(np.sort(word_hashes)))
    duplicate_counts = (
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(word_hashes) - len(run_starts),
        np.diff(run_starts, append=len(word_hashes)).max() - 1,
        len(trigram_hashes)
        - np.count_nonzero(mark_run_starts(np.sort(trigram_hashes))),
    )
    return [count / len(word_hashes) for count in duplicate_counts]


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(float(low))), lit(float(high)))
