"""Rule-based quality filtering with cutoffs calibrated per stratum on labelled documents.

Two fixed base rules are applied first. Among the good documents that pass them, the calibrated
rules stay within the guaranteed false rejection rate in every stratum; see ``risk_control``. Only
DataFrame functions are used, and the texts are read once and never shuffled.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_matches
from tillworks.llm.corpus import sanitize_text
from tillworks.llm.risk_control import (
    RELAXATION_STEPS,
    RiskGuarantee,
    calibrate_slack,
    relax_cutoff,
    propose_cutoffs,
    steps_needed,
)
from tillworks.llm.text_statistics import compute_text_statistics
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is a ratio of two ``compute_text_statistics`` counts: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# One in this many labelled texts is held out to propose cutoffs. The rest are used for calibration.
HOLDOUT_MODULUS = 3


class QualityReport(NamedTuple):
    """Quality filter results. ``verdicts`` holds each row's ``compute_text_statistics`` counts,
    ``stratum``, ``base_failed``, comma-separated ``failed_rules`` and ``kept``.

    ``cutoffs`` holds the calibration statistics and active rule cutoffs of each calibrated stratum.
    """

    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Mapping[str, tuple[str, str]] = RULES,
) -> QualityReport:
    """Calibrate on all of ``labels`` (``doc_id``, and ``quality`` 1 or 0) and evaluate every row.

    A null or empty text fails the base rules. Null is treated as its own stratum. In a stratum with
    too few labels for the guarantee, only the base rules apply. Null labels are ignored. Duplicate
    labelled texts count once, as good if any is labelled good. A score equal to its cutoff passes.
    Rows are evaluated independently, regardless of id. Empty input produces an empty result.
    """
    extra_cols = F.col(stratum).alias("stratum"), F.xxhash64(sanitize_text()).alias(
        "text_hash"
    )
    stats = materialize(compute_text_statistics(docs, *extra_cols)).withColumns(
        # Wrap the stratum in a struct to make it a null-safe join key.
        {
            "stratum": F.struct(F.col("stratum").alias("name")),
            "base_failed": _fails_base_rules(),
        }
    )
    scores = {name: _capped_ratio(*count_cols) for name, count_cols in rules.items()}

    labelled = materialize(
        _get_distinct_labelled_texts(stats.filter("NOT base_failed"), labels, scores)
    )
    is_holdout = F.pmod("text_hash", F.lit(HOLDOUT_MODULUS)) == 0
    stored_scores = {name: F.col("scores")[name] for name in rules}
    proposals = propose_cutoffs(labelled.filter(is_holdout), stored_scores)
    active_rules = [name for name in rules if name in proposals]

    steps_per_rule = (
        steps_needed(stored_scores[name], proposals[name]) for name in active_rules
    )
    required_steps = F.array_max(F.array(F.lit(0), *steps_per_rule))
    positives = labelled.filter(~is_holdout & F.col("good")).select(
        "stratum", required_steps.alias("needed")
    )
    calibrated = materialize(calibrate_slack(positives, guarantee))

    slack = F.coalesce("slack", F.lit(RELAXATION_STEPS))
    failed_rules = all_matches(
        {n: steps_needed(scores[n], proposals[n]) > slack for n in active_rules}
    )
    slack_by_stratum = calibrated.select("stratum", "slack")
    verdicts = lookup(
        stats, slack_by_stratum, "stratum", "left", spread_by="doc_id"
    ).withColumns(
        {
            "stratum": F.col("stratum.name"),
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (failed_rules == ""),
        }
    )
    cutoffs = {
        f"max_{name}": relax_cutoff(proposals[name], slack) for name in active_rules
    }
    return QualityReport(
        verdicts.drop("slack", "text_hash"),
        calibrated.withColumns({"stratum": F.col("stratum.name"), **cutoffs}).drop(
            "slack"
        ),
    )


def _fails_base_rules() -> Column:
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def _capped_ratio(numerator: str, denominator: str) -> Column:
    return F.least(F.col(numerator) / F.greatest(denominator, F.lit(1)), F.lit(1.0))


def _get_distinct_labelled_texts(
    stats: DataFrame, labels: DataFrame, scores: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate labelled texts per stratum, because duplicates are not independent samples."""
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") != 0).alias("good")
    ).dropna()
    scores_struct = F.struct(*(score.alias(name) for name, score in scores.items()))
    return (
        stats.join(valid_labels.distinct(), "doc_id")
        .groupBy("stratum", "text_hash", scores_struct.alias("scores"))
        .agg(F.bool_or("good").alias("good"))
    )
