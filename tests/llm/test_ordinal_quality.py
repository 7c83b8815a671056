from collections import Counter

import numpy as np
import pytest

from kentro.llm import queries, recipe
from kentro.llm.ordinal_quality import (
    OrdinalModel,
    TrainingConfig,
    fit_ordinal,
    fit_sample,
    grade_documents,
    ordinal_loss,
)
from kentro.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents

RATINGS_SCHEMA = "doc_id bigint, grade int"


def _logistic(x):
    return 1 / (1 + np.exp(-x))


def test_loss_and_gradients_match_cumulative_logit():
    rng = np.random.default_rng(0)
    params = rng.normal(size=23)
    levels = np.arange(20) % 4

    def reference_loss(params):
        thresholds = np.array(
            [-np.inf, *np.cumsum([params[20], *np.exp(params[21:])]), np.inf]
        )
        probs = _logistic(thresholds[levels + 1] - params[:20]) - _logistic(
            thresholds[levels] - params[:20]
        )
        return -np.log(probs).sum()

    loss, *gradients = ordinal_loss(params[:20], params[20:], levels)
    finite_diffs = [
        (reference_loss(params + d) - reference_loss(params - d)) / 2e-6
        for d in np.eye(23) * 1e-6
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradients) == pytest.approx(finite_diffs, abs=1e-6)


def test_fit_recovers_true_logits():
    rng = np.random.default_rng(1)
    weights = np.array([-2, 0, 1.5])
    thresholds = np.array([-1, 0, 2])
    buckets = rng.integers(3, size=30_000)
    ratings = np.searchsorted(
        thresholds, weights[buckets] + rng.logistic(size=len(buckets))
    )
    ones = np.ones(len(buckets), int)
    model = fit_sample(
        ones, buckets, 1.0 * ones, 10 * ratings, np.full(3, 0.01), tolerance=1e-8
    )
    assert model.grades == (0, 10, 20, 30)
    margins = model.weights[:, None] - model.thresholds
    assert margins == pytest.approx(weights[:, None] - thresholds, abs=0.1)


def test_expected_grade_and_tail_probability_match_hand_computed_values(spark):
    # A short word produces two features, and every word in this text produces the same two.
    model = OrdinalModel((1, 2, 5), (0.0, 2.0), np.ones(1000))
    graded = grade_documents(
        documents(spark, [(1, "word word"), (2, None)]), model, min_grade=5
    )
    text_row, null_row = sorted(graded.collect())
    assert text_row[1:] == pytest.approx((2.0, 1 + _logistic(2) + 3 * 0.5, 0.5, True))
    assert null_row[1:] == pytest.approx(
        (0.0, 1.5 + 3 * _logistic(-2), _logistic(-2), False)
    )


def test_classifies_held_out_documents(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    ratings = recipe.labels_to_ratings(read_table(spark, large_dir, "labels"))
    model = fit_ordinal(docs, ratings.filter("doc_id % 5 > 0"))
    held_out = ratings.filter("doc_id % 5 = 0")
    graded = grade_documents(docs, model, recipe.CLEAN).join(held_out, "doc_id")
    keep_rates = dict(
        graded.selectExpr("grade", "double(kept)")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert (
        keep_rates[recipe.CLEAN] > 0.98
        and keep_rates[recipe.TOXIC] < 0.15
        and keep_rates[recipe.JUNK] < 0.03
    )


def test_edge_case_rows(odd_docs, table):
    ratings = [(-3, 2), (1, 0), (2, 0), (4, 2), (7, 2)]
    ratings += [(5, 1), (5, 2), (6, None), (None, 1), (99, 7)]
    small_sample_config = TrainingConfig(min_texts=2, penalty=0.01)
    model = fit_ordinal(odd_docs, table(ratings, RATINGS_SCHEMA), small_sample_config)
    graded = grade_documents(odd_docs, model, min_grade=2).collect()
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    assert Counter(row.doc_id for row in graded) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id: row.kept for row in graded}.items() >= {
        1: False,
        2: False,
        4: True,
    }.items()


def test_training_sample_respects_size_limits(spark, table):
    docs = documents(spark, [(i, "two words") for i in range(10)])
    ratings = table([(i, i) for i in range(10)], RATINGS_SCHEMA)
    # Each of the six sampled texts has the same four features.
    model = fit_ordinal(docs, ratings, TrainingConfig(max_rows=6, max_values=2 * 6 + 1))
    assert (len(model.grades), np.count_nonzero(model.weights)) == (6, 2)


def test_keeps_all_documents_without_ratings(odd_docs, no_docs, table):
    model = fit_ordinal(no_docs, table([], RATINGS_SCHEMA))
    predictions = {row[2:] for row in grade_documents(odd_docs, model, 1).collect()}
    assert predictions == {(None, None, True)}
    assert grade_documents(no_docs, model, 1).isEmpty()


def test_job_grades_every_document(spark, small_dir):
    graded = queries.quality_grades(spark, small_dir).collect()
    assert len(graded) == read_table(spark, small_dir, "documents").count()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in graded
    )
