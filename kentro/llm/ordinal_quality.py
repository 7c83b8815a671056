"""A quality classifier for graded ratings, using ordinal regression on hashed word features.

The model is a cumulative logit (McCullagh, "Regression Models for Ordinal Data", 1980). All grades
share one weight per hashed feature, and the probability of grade ``g`` or higher is the logistic
function of the document's score minus the threshold for ``g``. Thresholds increase with the grade,
so these probabilities decrease.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.corpus import flat_map_rows, deduplicate_by_key, select_text_bytes
from kentro.operators.skew import skew_safe_join, with_group_aggregates
from kentro.storage import materialize

_FEATURES_SCHEMA = "doc_id bigint, buckets array<int>, values array<float>"
_STEM_BYTES = (5, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimiser settings for training.

    Training uses the full text of a random sample of at most ``max_rows`` rated documents. Spark
    scores each feature by how well its presence alone predicts the grade. Of the features in at
    least ``min_texts`` documents, the most informative are collected to the driver, up to
    ``max_values`` occurrences in total. The optimiser then minimises the summed log loss plus an L2
    term of ``penalty`` times half the squared weights, reduced for informative features. It stops
    when no recent step improves the objective by more than the relative ``tolerance``.
    """

    buckets: int = 1 << 20
    max_rows: int = 20_000
    max_values: int = 2_000_000
    min_texts: int = 5
    penalty: float = 1.0
    tolerance: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending ``grades``, a threshold for each but the first, and a weight per hash bucket."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray


def hash_word_features(text: bytes, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's features and the square root of each one's frequency.

    Frequencies are relative to the word count. Each word's features are the word itself, its prefix
    stems, and its binned term frequency. Commas and full stops are removed. Case and other
    punctuation are preserved because they help identify low-quality text.
    """
    words = text.translate(None, b".,").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    prefixes = np.array(words, "S8").view("<u8")
    stems = (
        prefixes[prefixes >= 256 ** (size - 1)] % 256**size for size in _STEM_BYTES
    )
    _, term_counts = np.unique(hashes, return_counts=True)
    frequency_bins = np.frexp(len(words) // term_counts)[1] * 4 + np.minimum(
        np.frexp(term_counts)[1], 3
    )

    features = np.concatenate(
        [hashes, *stems, np.repeat(frequency_bins.astype(np.uint64), term_counts)]
    )
    buckets, counts = np.unique(
        (features * _HASH_MULTIPLIER >> 32) % num_buckets, return_counts=True
    )
    return buckets.astype(np.int32), np.sqrt(
        counts / max(len(words), 1), dtype=np.float32
    )


def fit_ordinal(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit a model to documents labelled with an integer ``grade`` in ``ratings``, by ``doc_id``.

    Null ids and grades are ignored, ids are deduplicated, and conflicting grades resolve to the
    lowest. With only one distinct grade, the model always predicts it. With none, the model is
    empty and makes no predictions.
    """
    texts = select_text_bytes(docs)
    sort_key = F.xxhash64("doc_id", F.lit(config.seed))
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("bigint").alias("grade"))
        .dropna()
    )
    labels = grades.join(texts.select("doc_id"), "doc_id", "semi")
    sampled_labels = F.broadcast(
        materialize(labels.orderBy(sort_key, "doc_id").limit(config.max_rows))
    )
    features = flat_map_rows(
        deduplicate_by_key(texts.join(sampled_labels, "doc_id", "semi")),
        lambda doc_id, text: [(doc_id, *hash_word_features(text, config.buckets))],
        _FEATURES_SCHEMA,
    )
    features = materialize(features.join(sampled_labels, "doc_id"))
    penalties = _compute_penalties(features, config)
    is_selected = docs.sparkSession.sparkContext.broadcast(np.isfinite(penalties))

    def filter_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, *list_columns, row_grades = batch.columns
            selected_indices = np.flatnonzero(
                is_selected.value[list_columns[0].flatten().to_numpy()]
            )
            offsets = np.searchsorted(
                selected_indices, np.r_[0, np.cumsum(list_columns[0].value_lengths())]
            )
            list_columns = (
                pa.ListArray.from_arrays(
                    offsets, column.flatten().take(selected_indices)
                )
                for column in list_columns
            )
            yield pa.record_batch(
                [doc_ids, *list_columns, row_grades], batch.schema.names
            )

    sample = (
        features.mapInArrow(filter_features, f"{_FEATURES_SCHEMA}, grade bigint")
        .toArrow()
        .sort_by("doc_id")
    )
    buckets, values = (sample[name].combine_chunks() for name in ("buckets", "values"))
    columns = (
        buckets.value_lengths(),
        buckets.flatten(),
        values.flatten(),
        sample["grade"],
    )
    return fit_sample(
        *(column.to_numpy() for column in columns), penalties, config.tolerance
    )


def _compute_penalties(features: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the L2 penalty for each bucket's weight, or infinity if the bucket is not selected.

    Each bucket is scored by its log-likelihood ratio against the null hypothesis that it occurs at
    the same rate in all grades.
    """
    grade_sizes = features.groupBy("grade").agg(F.sum(F.size("buckets")).alias("size"))
    grade_totals = with_group_aggregates(grade_sizes, [], F.sum("size").alias("total"))
    counts = features.select("grade", F.explode("buckets").alias("bucket"))
    counts = skew_safe_join(
        counts.groupBy("bucket", "grade").count(), grade_totals, ["grade"]
    )
    count, doc_freq = F.col("count"), F.sum("count")
    log_ratio = F.sum(
        count * F.log(count * F.col("total") / F.col("size"))
    ) - doc_freq * F.log(doc_freq)
    bucket_stats = counts.groupBy("bucket").agg(
        doc_freq.alias("texts"), F.round(log_ratio, 6)
    )
    bucket_stats = bucket_stats.filter(F.col("texts") >= config.min_texts).toArrow()

    buckets, doc_freq, log_ratios = (
        column.to_numpy() for column in bucket_stats.columns
    )
    order = np.lexsort((buckets, -log_ratios / np.sqrt(doc_freq)))
    selected = order[np.cumsum(doc_freq[order]) <= config.max_values]
    penalties = np.full(config.buckets, np.inf)
    penalties[buckets[selected]] = config.penalty / (1 + log_ratios[selected] / 2)
    return penalties


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each document with ``model``, without a shuffle.

    The columns are ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.
    ``tail_probability`` is the probability of ``min_grade`` or higher, and ``kept`` is true when it
    is at least ``min_probability``. Null or empty text scores 0, and long text is not truncated. A
    model without grades returns null predictions and keeps every document. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_document(doc_id: int | None, text: bytes) -> list[tuple]:
        buckets, values = hash_word_features(text, len(weights.value))
        return [(doc_id, float((weights.value[buckets] * values).sum()))]

    scores = flat_map_rows(
        select_text_bytes(docs), score_document, "doc_id bigint, score double"
    )
    expected_grade = tail_prob = F.lit(None).cast("double")
    if model.grades:
        tail_probs = [
            F.lit(1.0),
            *(1 / (1 + F.exp(t - F.col("score"))) for t in model.thresholds),
        ]
        increments = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            increment * prob for increment, prob in zip(increments, tail_probs)
        )
        tail_prob = next(
            (p for g, p in zip(model.grades, tail_probs) if g >= min_grade), F.lit(0.0)
        )
    is_kept = F.coalesce(tail_prob >= min_probability, F.lit(True))
    return scores.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
    )


def fit_sample(
    lengths: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    ratings: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> OrdinalModel:
    """Fit a model in memory to sparse rows.

    ``buckets`` and ``values`` hold the flattened features, and ``lengths`` their count per row.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(len(penalties))
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return OrdinalModel(tuple(grades.tolist()), (), weights)

    active_buckets, col_indices = np.unique(buckets, return_inverse=True)
    row_indices, penalties = (
        np.repeat(np.arange(len(lengths)), lengths),
        penalties[active_buckets],
    )
    # Precondition frequent and rare features to a similar curvature, which saves most iterations.
    scales = (np.bincount(col_indices, values**2) / 20 + penalties) ** -0.5
    values = values * scales[col_indices]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        gaps = params[:num_thresholds]
        coefs = params[num_thresholds:]
        scores = np.bincount(row_indices, coefs[col_indices] * values, len(levels))
        loss, score_grad, gap_grad = ordinal_loss(scores, gaps, levels)
        penalty_grad = penalties * scales**2 * coefs
        coef_grad = (
            np.bincount(col_indices, score_grad[row_indices] * values, len(coefs))
            + penalty_grad
        )
        return loss + coefs @ penalty_grad / 2, np.concatenate([gap_grad, coef_grad])

    solution = _minimise_lbfgs(
        objective, np.zeros(num_thresholds + len(scales)), tolerance
    )
    weights[active_buckets] = solution[num_thresholds:] * scales
    return OrdinalModel(
        tuple(grades.tolist()),
        tuple(_gaps_to_thresholds(solution[:num_thresholds]).tolist()),
        weights,
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Convert an unconstrained first threshold and log increments to increasing thresholds."""
    return np.cumsum([gaps[0], *np.exp(gaps[1:])])


def ordinal_loss(
    scores: np.ndarray, gaps: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to ``scores`` and ``gaps``.

    The probability of a level is factored as F(upper - s) F(s - lower) (1 - exp(lower - upper)),
    which is numerically stable in the tails of the logistic function F.
    """
    edges = np.array([-np.inf, *_gaps_to_thresholds(gaps), np.inf])
    upper_loss = np.logaddexp(0, scores - edges[levels + 1])
    lower_loss = np.logaddexp(0, edges[levels] - scores)
    widths = np.exp(gaps[1:])
    interior_counts = np.bincount(levels, minlength=len(gaps) + 1)[1:-1]
    loss = (
        upper_loss.sum()
        + lower_loss.sum()
        - interior_counts @ np.log(-np.expm1(-widths))
    )

    prob_above = -np.expm1(-upper_loss)
    prob_below = -np.expm1(-lower_loss)
    edge_grad = np.bincount(
        np.r_[levels, levels + 1], np.r_[prob_below, -prob_above], len(edges)
    )
    gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
    gap_grad[1:] = (
        gap_grad[1:] + interior_counts * np.exp(-widths) / np.expm1(-widths)
    ) * widths
    return loss, prob_above - prob_below, gap_grad


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    improvements = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any() and max(improvements) > tolerance * max(loss, 1):
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        improvements.append(loss - trial[0])
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
