"""Tests for quality counts (against pure Python) and the risk guarantee (exact arithmetic, holdout rows)."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import queries
from tillworks.llm.quality_rules import evaluate_quality
from tillworks.llm.risk_control import (
    RiskGuarantee,
    binomial_cdf,
    calibrate_slack,
    propose_cutoffs,
)

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(doc_id, text) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def exact_binomial_cdf(n: int, k: int, rate: str) -> float:
    p = Fraction(rate)
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_sample_report_matches_reference_counts(spark, sample_folder, sample_rows):
    verdicts_df = queries.quality_verdicts(spark, sample_folder)
    assert_rows_equal(
        verdicts_df.select(COUNT_COLUMNS),
        [reference_counts(*row) for row in sample_rows],
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    assert not verdicts_df.filter("NOT base_failed AND NOT kept").isEmpty()


def test_edge_cases_use_only_base_rules_when_labels_are_insufficient(spark):
    half_repeated = f"{random_text(7, 15)} {random_text(8, 30)} {random_text(7, 15)}"
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(6, 49)),
        (21, random_text(6, 50)),
        (22, half_repeated),
        (23, "a a a a"),
    ]
    labels_df = spark.createDataFrame(
        [(10, 0), (10, 1), (21, None), (None, 1), (22, 0)], LABELS_SCHEMA
    )
    verdicts_df, cutoffs_df = evaluate_quality(
        corpus(spark, rows), labels_df, stratum="kept"
    )
    expected = [reference_counts(*row) for row in rows]
    assert_rows_equal(
        verdicts_df.select(*COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert cutoffs_df.isEmpty()
    assert evaluate_quality(
        corpus(spark, []), labels_df.limit(0), stratum="kept"
    ).verdicts.isEmpty()


def test_retains_good_documents_in_each_stratum(spark, no_broadcasts):
    """Good documents in the null stratum have more symbols than the proposed cutoff allows."""
    rng, rows = random.Random(8), []
    for doc_id in range(6000):
        lang, is_good = "en" if doc_id % 4 else None, rng.random() < 0.6
        n_symbols = (
            rng.randint(0, 20 if lang else 90) if is_good else rng.randint(40, 140)
        )
        rows.append(
            (doc_id, random_text(doc_id, 50) + "#" * n_symbols, lang, int(is_good))
        )
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )
    verdicts_df, cutoffs_df = evaluate_quality(docs, docs.filter("doc_id < 3000"))

    holdout_df = verdicts_df.join(docs.filter("doc_id >= 3000"), "doc_id")
    rate_rows = (
        holdout_df.groupBy("lang", "quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    retention = {(lang, quality): rate for lang, quality, rate in rate_rows}
    assert retention["en", 1] >= 0.95 and retention[None, 1] >= 0.95
    assert retention["en", 0] < 0.05 and retention[None, 0] < 0.6
    symbol_cutoffs = {row.stratum: row.max_symbols for row in cutoffs_df.collect()}
    assert symbol_cutoffs["en"] < 0.15 < symbol_cutoffs[None]


def test_calibration_selects_strictest_step_allowed_by_bonferroni_correction(spark):
    stratum_sizes = {"large": 900, "just enough": 80, "too small": 79}
    rows = [
        (name, slack)
        for name, size in stratum_sizes.items()
        for slack in range(1, size + 1)
    ]
    good_df = spark.createDataFrame(rows, "stratum string, needed long")
    max_rejected = max(
        k for k in range(45) if exact_binomial_cdf(900, k, "0.05") <= 0.05 / 3
    )
    assert_rows_equal(
        calibrate_slack(good_df, RiskGuarantee(0.05, 0.95)).drop("p_value"),
        [("large", 900 - max_rejected, 900, max_rejected), ("just enough", 80, 80, 0)],
    )


@pytest.mark.parametrize("rate", ["0.001", "0.05", "0.9"])
def test_binomial_cdf_matches_exact_values(spark, rate):
    cases = [(n, n * step // 20) for n in (1, 30, 700) for step in range(21)]
    cdf = binomial_cdf(F.col("n"), F.col("k"), float(rate))
    actual_df = spark.createDataFrame(cases, "n long, k long").withColumn("tail", cdf)
    assert_rows_equal(
        actual_df, [(n, k, exact_binomial_cdf(n, k, rate)) for n, k in cases]
    )

    cdf_at_median = (
        spark.sql(f"SELECT bigint(1e9) AS n, bigint(1e9 * {rate}) AS k")
        .select(cdf)
        .first()
    )
    assert cdf_at_median[0] == pytest.approx(0.5, abs=0.001)


def test_proposes_cutoff_only_if_it_removes_more_bad_rows_than_good(spark):
    rows = [(True, 0.1, 0.9), (True, 0.2, 0.8), (False, 0.6, 0.1), (False, 0.9, 0.1)]
    holdout_df = spark.createDataFrame(
        rows, "good boolean, telling double, misleading double"
    )
    cutoffs = propose_cutoffs(
        holdout_df, {name: F.col(name) for name in holdout_df.columns[1:]}
    )
    assert cutoffs == {"telling": pytest.approx(0.4, abs=0.002)}
