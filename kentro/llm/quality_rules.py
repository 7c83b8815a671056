"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each candidate cutoff is a hypothesis, tested on labelled documents with an exact binomial test
(Angelopoulos et al., "Learn then Test", 2021). Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kentro.functions.geometry import truncated_divide
from kentro.llm.corpus import SPACE, WORD, bind_once, text_or_empty
from kentro.operators.skew import skew_safe_join
from kentro.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule scores are ratios in [0, 1]. Candidate cutoffs are multiples of 1 / SCORE_LEVELS.
SCORE_LEVELS = 1000

_REPEAT_WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class RiskGuarantee:
    """Bound on the false rejection rate of each rule in each stratum.

    With probability ``confidence``, no rule rejects more than a ``risk`` fraction of any stratum's
    good documents. The bound holds simultaneously for all rules and strata, among documents that
    pass the base rules, provided the labelled documents are an independent random sample of them.
    ``cost`` only ranks the qualifying cutoffs: it is the number of bad documents that must be
    rejected to offset rejecting one good document.
    """

    risk: float = 0.02
    confidence: float = 0.95
    cost: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "risk must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def default_rules() -> dict[str, Column]:
    """Return score expressions over the ``add_quality_signals`` columns. Higher is worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "long_words": 1
        - F.try_divide("n_words", F.col("word_chars") - F.col("n_symbols")),
    }


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules, overwriting any with the same names.

    The columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a
    repeated trigram). ``base_failed`` flags texts that are too short or too repetitive.
    Null text is treated as empty and fails. A long text costs one sort over its words.
    """
    text = text_or_empty()

    def compute_word_stats(segments: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            (F.length(text) - (F.size(segments) - 1)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        duplicate_count = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), duplicate_count.alias("n_dup_lines")
        )

    word_stats = bind_once(
        F.split(text, SPACE),
        lambda segments: bind_once(
            F.array_remove(segments, ""),
            lambda words: compute_word_stats(segments, words),
        ),
    )
    line_stats = bind_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), compute_line_stats
    )
    counts = {
        "n_words": F.col("n_words.n_words"),
        "word_chars": F.col("n_words.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.col("n_lines.n_lines"),
        "n_dup_lines": F.col("n_lines.n_dup_lines"),
        "n_repeat_words": F.col("n_words.n_repeat_words"),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.withColumns({"n_words": word_stats, "n_lines": line_stats})
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are sorted by hash first, so only the few with matching hashes are compared as strings.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(position: Column) -> list[Column]:
        return [
            F.get(words, position + offset) for offset in range(_REPEAT_WINDOW_WORDS)
        ]

    def pack_entry(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def unpack_entry(entry: Column) -> Column:
        position = entry.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("place"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WINDOW_WORDS)),
        )

    entries = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS), pack_entry
    )
    candidates = _filter_duplicate_keys(
        entries, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    repeats = _filter_duplicate_keys(
        F.transform(candidates, unpack_entry), lambda entry: entry["window"]
    )
    count = bind_once(F.sort_array(repeats["place"]), count_covered_words)
    return F.when(F.size(words) > _REPEAT_WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(entries: Column, key) -> Column:
    """Return the entries with a non-unique key. The key must be their primary sort order."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate)

    return bind_once(F.sort_array(entries), filter_duplicates)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``k < n * p``.

    Computed as the last term times the sum of all terms relative to it. Terms more than ten
    standard deviations below ``k`` are skipped: they are under 1e-21 of that sum, which is beyond
    double precision.
    """
    log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    last_term = F.exp(log_coefficient + k * math.log(p) + (n - k) * math.log1p(-p))
    counts = F.sequence(F.greatest(k - F.ceil(10 * F.sqrt(k)) - 1, F.lit(0)), k)
    odds = (1 - p) / p
    return last_term * F.aggregate(
        counts, F.lit(0.0), lambda acc, i: 1 + acc * odds * i / (n - i + 1)
    )


def _log_factorial(n: Column) -> Column:
    """Return ``log(n!)``.

    Above 20 the factorial overflows a bigint, and Stirling's series is accurate to double precision.
    """
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20))))).otherwise(
        stirling
    )


def _quantize_scores(rules: Mapping[str, Column]) -> Column:
    """Map each rule name to its score, rounded up to an integer level. Null scores map to 0."""
    clamped_scores = (
        F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) for score in rules.values()
    )
    return F.map_from_arrays(
        F.lit(list(rules)), F.array(*(F.ceil(s * SCORE_LEVELS) for s in clamped_scores))
    )


def select_cutoffs(
    holdout: DataFrame,
    rules: Mapping[str, Column],
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Select a ``cutoff`` level per ``stratum`` and ``rule`` from a labelled holdout set.

    ``holdout`` must have ``stratum`` and ``good`` columns. A cutoff qualifies if the binomial test
    rules out a false rejection rate above the risk. The significance level is Bonferroni-corrected
    across strata and rules. A rule's cutoffs need no further correction: they are nested, so
    fixed-sequence testing from loosest to strictest applies.

    The qualifying cutoff with the highest gain is placed midway to the next higher observed level
    and returned with ``n_good``, ``good_rejected``, ``bad_rejected`` and ``p_value``. Rules with no
    qualifying cutoff of positive gain are omitted.
    """
    scores = holdout.select(
        "stratum", "good", F.explode(_quantize_scores(rules)).alias("rule", "level")
    )
    histogram = materialize(
        scores.groupBy("stratum", "rule", "level").agg(
            F.count_if("good").alias("goods"), F.count_if(~F.col("good")).alias("bads")
        )
    )
    num_families = max(histogram.select("stratum", "rule").distinct().count(), 1)

    family_window = Window.partitionBy("stratum", "rule")
    level_desc_window = family_window.orderBy(F.desc("level"))
    gap_end = F.lag("level").over(level_desc_window) - 1
    candidates = histogram.select(
        "stratum",
        "rule",
        truncated_divide(F.col("level") + gap_end, F.lit(2)).alias("cutoff"),
        F.sum("goods").over(family_window).alias("n_good"),
        (F.sum("goods").over(level_desc_window) - F.col("goods")).alias(
            "good_rejected"
        ),
        (F.sum("bads").over(level_desc_window) - F.col("bads")).alias("bad_rejected"),
    )
    good_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    p_value = F.when(
        good_rejected < n_good * guarantee.risk,
        binomial_cdf(good_rejected, n_good, guarantee.risk),
    )
    gain = F.col("bad_rejected") - guarantee.cost * good_rejected
    return (
        candidates.withColumn("p_value", p_value)
        .filter(
            (gain > 0) & (F.col("p_value") <= (1 - guarantee.confidence) / num_families)
        )
        .withColumn(
            "choice",
            F.row_number().over(family_window.orderBy(gain.desc(), F.desc("cutoff"))),
        )
        .filter(F.col("choice") == 1)
        .drop("choice")
    )


def apply_rules(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, Column] | None = None,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Add or overwrite ``failed_rules`` and ``kept`` on the output of ``add_quality_signals``.

    The input is materialized, so drop the text column first if it is not needed. All of ``labels``
    (``doc_id``, ``quality`` > 0 for good) is used as the holdout set. Null labels are ignored, and
    conflicting labels resolve to the lowest quality.

    A row is kept if it passes the base rules and no score exceeds its cutoff; ties pass. Null is
    treated as its own stratum. Strata with too few labels for the guarantee use only the base
    rules. The output has one row per input row, even for null or duplicate ids, and empty input
    gives empty output.
    """
    rules = rules or default_rules()
    signals = materialize(signals)
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    scores = {name: F.col("scores")[name] for name in rules}
    passing = signals.filter(~F.col("base_failed")).select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.struct(*(score.alias(name) for name, score in rules.items())).alias("scores"),
    )
    selected_cutoffs = select_cutoffs(
        passing.join(doc_labels, "doc_id").distinct(), scores, guarantee
    )
    cutoff_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    cutoffs = selected_cutoffs.groupBy("stratum").agg(
        F.array(*(cutoff_by_rule[r] for r in rules)).alias("cutoffs")
    )

    rows = signals.select(
        F.struct("*").alias("row"),
        F.col(stratum).alias("stratum"),
        _quantize_scores(rules).alias("levels"),
    )
    failed_rules = F.filter(
        F.lit(list(rules)), lambda r, i: F.col("levels")[r] > F.get("cutoffs", i)
    )
    is_kept = ~F.col("row.base_failed") & (F.size(failed_rules) == 0)
    result_row = (
        F.col("row").withField("kept", is_kept).withField("failed_rules", failed_rules)
    )
    rows = skew_safe_join(rows, cutoffs, ["stratum"], "left")
    return rows.select(result_row.alias("row")).select("row.*")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return the documents that pass ``apply_rules``, with all columns unchanged."""
    rows = docs.select(
        "doc_id", "text", F.col(stratum).alias("group"), F.struct("*").alias("doc")
    )
    evaluated = apply_rules(
        add_quality_signals(rows).drop("text"), labels, "group", guarantee=guarantee
    )
    return evaluated.filter("kept").select("doc.*")
