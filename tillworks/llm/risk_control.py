"""Calibrate cutoffs with a bounded false rejection rate using split fixed-sequence testing.

Implements "Learn then Test" (Angelopoulos et al., 2021) with DataFrame functions only. A rule
scores a row from 0 to 1 and rejects it above a cutoff. Two separate labelled holdouts are used:

1. The first is used to propose, for each rule, the cutoff with the fewest misclassifications.
2. The second is used for calibration. All cutoffs are relaxed together in ``RELAXATION_STEPS``
   steps, from the proposed values up to 1, where nothing is rejected. Each stratum gets the
   strictest step at which an exact binomial test shows that the combined false rejection rate of
   all rules is within the limit.

The steps are nested, so testing them from loose to strict needs no multiple-testing correction. A
Bonferroni correction across strata makes the guarantee hold for all of them simultaneously. Rows
are aggregated per step before any window function runs, so large strata do not cause skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELAXATION_STEPS = 1000

# Beyond this many standard deviations from the mean, the binomial tail mass is negligible
# relative to 1 in double precision.
_REACH = 15


@dataclass(frozen=True)
class RiskGuarantee:
    """Bounds every stratum's false rejection rate by ``false_rejection`` at this ``confidence``.

    Assumes that the labelled rows of a stratum are independent samples from that stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "The false rejection rate and the confidence must lie between 0 and 1"
            )


def propose_cutoffs(
    holdout: DataFrame, rules: Mapping[str, Column]
) -> dict[str, float]:
    """Return the cutoff that minimises misclassifications for each rule.

    The cutoff is the midpoint between the lowest rejected score and the highest accepted score. A
    rule is omitted if no cutoff rejects more bad rows than ``good`` ones.
    """
    steps = [
        F.ceil(score * RELAXATION_STEPS).alias(name) for name, score in rules.items()
    ]
    scores = holdout.select("good", *steps).unpivot("good", list(rules), "rule", "step")
    counts = scores.groupBy("rule", "step").agg(
        F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain")
    )
    rule_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    candidates = counts.select(
        "rule",
        F.sum("gain").over(rule_window).alias("gain"),
        (
            (F.col("step") - 1 + F.lead("step").over(rule_window))
            / (2 * RELAXATION_STEPS)
        ).alias("cutoff"),
    )
    eligible = candidates.filter("gain > 0 AND cutoff IS NOT NULL")
    return dict(
        eligible.groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
        .collect()
    )


def steps_needed(score: Column, cutoff: float) -> Column:
    """Return the number of relaxation steps needed to accept the score (0 if already accepted)."""
    return F.greatest(
        F.ceil((score - cutoff) / (1 - cutoff) * RELAXATION_STEPS), F.lit(0)
    )


def relax_cutoff(cutoff: float, slack: Column) -> Column:
    """Return the cutoff relaxed by ``slack`` steps."""
    return cutoff + (1 - cutoff) * slack / RELAXATION_STEPS


def calibrate_slack(good_rows: DataFrame, guarantee: RiskGuarantee) -> DataFrame:
    """Compute each stratum's ``slack`` from the ``stratum`` and ``needed`` columns of good rows.

    The result also has the sample size ``n_good``, the rejection count ``n_rejected`` and the
    ``p_value``. Strata with too few rows to reach significance are omitted.
    """
    counts = good_rows.groupBy("stratum", "needed").count()
    n_strata = counts.select("stratum").distinct().count()
    alpha = (1 - guarantee.confidence) / max(n_strata, 1)

    zero_slack = counts.select(
        "stratum", F.lit(0).alias("needed"), F.lit(0).alias("count")
    )
    stratum_window = Window.partitionBy("stratum")
    rejected_window = stratum_window.orderBy(F.desc("needed")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    candidates = counts.union(zero_slack.distinct()).select(
        "stratum",
        F.col("needed").alias("slack"),
        F.sum("count").over(stratum_window).alias("n_good"),
        F.zeroifnull(F.sum("count").over(rejected_window)).alias("n_rejected"),
    )
    p_value = binomial_cdf(
        F.col("n_good"), F.col("n_rejected"), guarantee.false_rejection
    )
    tested = candidates.withColumn("p_value", p_value)
    min_slack = F.min(F.struct("slack", "n_good", "n_rejected", "p_value")).alias(
        "chosen"
    )
    calibrated = (
        tested.filter(F.col("p_value") <= alpha).groupBy("stratum").agg(min_slack)
    )
    return calibrated.select("stratum", "chosen.*")


def binomial_cdf(n: Column, k: Column, rate: float) -> Column:
    """Compute P(Binomial(n, rate) <= k) by direct summation.

    Terms are computed by recurrence and normalised by their total, which avoids factorials. The
    number of non-negligible terms is O(sqrt(n)).
    """
    half_width = _REACH * (F.sqrt(n * rate * (1 - rate)) + 1)
    lower = F.greatest(F.floor(n * rate - half_width), F.lit(0))
    upper = F.least(F.ceil(n * rate + half_width), n)

    def build_state(term: Column, tail: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), tail.alias("tail"), total.alias("total"))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"]
        tail = acc["tail"]
        total = acc["total"]
        next_term = term * (n - i) / (i + 1) * (rate / (1 - rate))
        return build_state(
            next_term, F.when(i <= k, tail + term).otherwise(tail), total + term
        )

    initial = build_state(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        F.sequence(lower, upper),
        initial,
        add_term,
        lambda acc: acc["tail"] / acc["total"],
    )
