import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kentro.llm import queries, queries_sql
from kentro.llm.quality_rules import (
    SCORE_LEVELS,
    RiskGuarantee,
    apply_rules,
    binomial_cdf,
    drop_low_quality,
    select_cutoffs,
    add_quality_signals,
)
from kentro.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

SIGNAL_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
HOLDOUT_SCHEMA = "stratum string, good boolean, share double"
LABELS_SCHEMA = "doc_id bigint, quality int"


def _expected_signals(text):
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_signals_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#😀   \n\r", k=rng.randrange(90))) for _ in range(300)
    ]
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "a a a",
        "a a a a",
        "spam " * 50_000,
        *random_texts,
    ]
    signals = add_quality_signals(documents(spark, enumerate(texts)).repartition(2))
    actual = signals.orderBy("doc_id").select(*SIGNAL_COLUMNS).collect()
    assert list(map(tuple, actual)) == list(map(_expected_signals, texts))
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_binomial_cdf_matches_exact_values(table):
    cases = [
        (0, 1),
        (0, 15),
        (1, 20),
        (1, 21),
        (0, 300),
        (21, 300),
        (170, 2000),
        (199, 2000),
    ]
    cdf = binomial_cdf(F.col("k"), F.col("n"), 0.1)
    for k, n, actual in (
        table(cases, "k bigint, n bigint").withColumn("p", cdf).collect()
    ):
        exact = Fraction(
            sum(math.comb(n, i) * 9 ** (n - i) for i in range(k + 1)), 10**n
        )
        assert actual == pytest.approx(float(exact), rel=1e-10, abs=0)


def test_good_rows_required_for_cutoff_increase_with_stratum_count(table):
    def get_cutoffs(**good_counts):
        rows = [
            (name, True, 0.1)
            for name, count in good_counts.items()
            for _ in range(count)
        ]
        holdout = table(
            rows + [(name, False, 0.5) for name in good_counts], HOLDOUT_SCHEMA
        )
        cutoffs = select_cutoffs(
            holdout, {"share": F.col("share")}, RiskGuarantee(risk=0.1)
        )
        return {row.stratum: row.cutoff for row in cutoffs.collect()}

    # 0.9 ** n first falls below 0.05 at n = 29, and below 0.05 / 2 (two strata) at n = 36.
    assert get_cutoffs(en=28) == {}
    assert get_cutoffs(en=29) == {"en": 299}
    assert get_cutoffs(en=35, de=36) == {"de": 299}


def test_risk_bound_holds_simultaneously_for_all_strata(table):
    rng = random.Random(1)
    rows = [
        (str(s), good, rng.random()) for s in range(40) for good in (True, False) * 200
    ]
    guarantee = RiskGuarantee(risk=0.2, cost=0.0)
    cutoffs = select_cutoffs(
        table(rows, HOLDOUT_SCHEMA), {"share": F.col("share")}, guarantee
    ).collect()
    risks = [1 - row.cutoff / SCORE_LEVELS for row in cutoffs]
    assert len(risks) == 40 and 0.1 < sum(risks) / 40 and max(risks) <= 0.2


def test_applies_cutoffs_per_stratum(spark, table):
    # Simulate low-quality text by appending symbols to the words.
    def generate_junk(seed):
        return generate_text(60, seed).replace(" ", "### ")

    rows = [(i, generate_text(60, i), None) for i in range(40)] + [
        (50, generate_junk(1), None),
        (51, generate_junk(2), None),
    ]
    rows += [
        (60, generate_text(60, 3), "rare"),
        (61, generate_junk(4), "rare"),
        (62, generate_text(49, 5), "rare"),
    ]
    labels = [(i, 1) for i in range(40)]
    labels += [(50, 0), (50, 1), (51, None), (60, 1), (61, 0), (None, 1)]
    signals = add_quality_signals(documents(spark, rows))
    results = apply_rules(
        signals, table(labels, LABELS_SCHEMA), guarantee=RiskGuarantee(risk=0.2)
    ).collect()
    rejected = {row.doc_id: row.failed_rules for row in results if not row.kept}
    assert len(results) == len(rows) and rejected == {
        50: ["symbols"],
        51: ["symbols"],
        62: [],
    }


def test_filters_edge_case_rows_without_modifying_them(odd_docs, table):
    filtered = drop_low_quality(odd_docs, table([], LABELS_SCHEMA))
    expected = [
        row for row in odd_docs.collect() if row.doc_id in (-3, 4, 5, 6, 7, None)
    ]
    assert filtered.dtypes == odd_docs.dtypes and Counter(
        filtered.collect()
    ) == Counter(expected)


def test_empty_input(no_docs, table):
    assert apply_rules(
        add_quality_signals(no_docs), table([(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    signals = queries.quality_verdicts(spark, medium_dir).drop("kept", "failed_rules")
    assert_matches_sql(signals, queries_sql.QUALITY_SIGNALS_SQL, medium_dir)


def test_job_drops_low_quality_and_keeps_high_quality_documents(spark, large_dir):
    results = queries.quality_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled = results.join(read_table(spark, large_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02, keep_rates
