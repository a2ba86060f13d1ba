"""Probabilistic record linkage for customers, based on Fellegi and Sunter (JASA 1969).

Records are deduplicated, and similar ones are grouped into blocks for pairwise comparison. Field
agreement rates for non-matches (u probabilities) are estimated from random pairs, and those for
matches (m probabilities) are learned without labels by expectation maximisation. Likely matches
and shared customer ids are then linked transitively. The cost is linear in the number of rows and
candidate pairs. A large block has quadratically many pairs, which are distributed across tasks.

A row without a personal email address is linked by customer id only. It could otherwise match on
name alone, and different people can have the same name.
"""

from collections import Counter
from collections.abc import Mapping
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.emails import is_denied_email
from tillworks.functions.labels import tokenize_name
from tillworks.operators.components import connected_components, build_star_edges
from tillworks.operators.dedup import keep_first
from tillworks.operators.joins import lookup
from tillworks.operators.profile import value_counts
from tillworks.operators.rows import literal_rows
from tillworks.plans.cleaning import convert_customers
from tillworks.plans.identity import MAX_IDS_PER_PERSONAL_EMAIL
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import materialize

FIELDS = ("spelling", "mailbox", "domain")
MAX_EDIT_DISTANCE = 2
EM_ITERATIONS = 30

# Approximate number of records per side of a self-join tile. Affects partitioning, not results.
TILE_SIZE = 128

# Initial values for EM: the probability of each agreement level given that a pair is a match.
_INITIAL_M_PROBABILITIES = {"same": 0.6, "close": 0.35, "different": 0.05}

# Captures mailbox and domain, even if the address is padded, truncated or written with " at ".
_EMAIL_PATTERN = r"\A\s*+([^@\s]++)(?:@| at )([\w.-]*\w)?"

# A pair's agreement level for each of FIELDS; None if the field is missing from either row.
AgreementPattern = tuple[str | None, ...]


def link_customers(raw_customers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Assign each row a ``person_id``, the lowest ``row_no`` among that person's rows.

    ``match_probability`` is the row's highest score against a different id, or null if it has none.
    """
    records = materialize(_normalise_customers(raw_customers))
    scored = score_candidates(records)
    rows_with_id = records.filter("customer_id IS NOT NULL").select(
        "customer_id", "row_no"
    )
    links = scored.filter(F.col("probability") >= threshold).select("a", "b")
    components = connected_components(
        links.union(build_star_edges(rows_with_id, "customer_id", "row_no"))
    )
    best_scores = (
        scored.select(F.explode(F.array("a", "b")).alias("row_no"), "probability")
        .groupBy("row_no")
        .agg(F.max("probability").alias("match_probability"))
    )
    return (
        raw_customers.join(
            components.withColumnRenamed("node", "row_no"), "row_no", "left"
        )
        .join(best_scores, "row_no", "left")
        .select(
            *raw_customers.columns,
            F.coalesce("component", "row_no").alias("person_id"),
            F.coalesce("size", F.lit(1)).alias("person_rows"),
            "match_probability",
        )
    )


def score_candidates(records: DataFrame) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that do not share an id, with a match ``probability``.

    Every pair is scored, but training counts each row once per pattern. Otherwise one large block
    of non-matches could outnumber all true matches and dominate the m probabilities.
    The broadcast model has one row per ``AgreementPattern``, so at most 64 rows.
    """
    record_count = records.count()
    pairs = materialize(_generate_candidate_pairs(records))
    record_pairs = pairs
    for side, other_side in ("ab", "ba"):
        side_records = records.select(
            F.col("row_no").alias(side), F.struct("*").alias(f"record_{side}")
        )
        record_pairs = lookup(
            record_pairs, side_records, side, spread_by=other_side, sample_from=pairs
        )
    ids_differ = "coalesce(record_a.customer_id != record_b.customer_id, true)"
    agreement = _compare_fields(F.col("record_a"), F.col("record_b")).alias("pattern")
    candidates = materialize(
        record_pairs.filter(ids_differ).select("a", "b", agreement)
    )

    random_pairs = _sample_random_pairs(records, record_count).select(agreement)
    examples = candidates.select("a", "pattern").distinct()
    match_probs = estimate_match_probabilities(
        _count_patterns(examples), _count_patterns(random_pairs), record_count
    )
    model = literal_rows(
        records.sparkSession,
        [
            {"pattern": dict(zip(FIELDS, pattern)), "probability": match_probs[pattern]}
            for pattern in match_probs
        ],
        f"pattern {candidates.schema['pattern'].dataType.simpleString()}, probability double",
    )
    return candidates.join(F.broadcast(model), "pattern")


def estimate_match_probabilities(
    candidate_counts: Mapping[AgreementPattern, int],
    random_counts: Mapping[AgreementPattern, int],
    record_count: int,
) -> dict[AgreementPattern, float]:
    """Estimate each pattern's match probability by EM from candidate and random pair counts."""

    def estimate_rates(
        pattern_counts: Mapping[AgreementPattern, float], prior: Mapping[str, float]
    ) -> list[dict[str, float]]:
        field_counts = [Counter(prior) for _ in FIELDS]
        for pattern, pair_count in pattern_counts.items():
            for counts, level in zip(field_counts, pattern):
                if level:
                    counts[level] += pair_count
        return [
            {level: n / counts.total() for level, n in counts.items()}
            for counts in field_counts
        ]

    u_probs = estimate_rates(
        random_counts, {"same": 0.1, "close": 0.1, "different": 1.0}
    )
    total_pairs = max(1, record_count * (record_count - 1) // 2)
    m_probs = [_INITIAL_M_PROBABILITIES for _ in FIELDS]
    match_count = sum(candidate_counts.values()) / 2
    match_probs = {}
    for _ in range(EM_ITERATIONS):
        for pattern in candidate_counts:
            evidence = zip(pattern, m_probs, u_probs)
            likelihood_ratios = (
                m[level] / u[level] for level, m, u in evidence if level
            )
            odds = match_count / total_pairs * prod(likelihood_ratios)
            match_probs[pattern] = odds / (1 + odds)
        expected = {
            pattern: candidate_counts[pattern] * p for pattern, p in match_probs.items()
        }
        m_probs = estimate_rates(expected, _INITIAL_M_PROBABILITIES)
        match_count = sum(expected.values())
    return match_probs


def _normalise_customers(raw_customers: DataFrame) -> DataFrame:
    """Normalise case, accents and punctuation in names, and split personal emails at the ``@``."""

    def null_if_empty(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    allowed_email = F.when(~is_denied_email("email"), F.lower("email"))
    rows = convert_customers(raw_customers).select(
        "row_no",
        "customer_id",
        tokenize_name("name").alias("words"),
        allowed_email.alias("email"),
    )
    ids_per_email = rows.groupBy("email").agg(
        F.count_distinct("customer_id").alias("holders")
    )
    shared_emails = materialize(
        ids_per_email.filter(F.col("holders") > MAX_IDS_PER_PERSONAL_EMAIL)
    )
    personal_email = F.when(F.isnull("holders"), F.col("email"))
    return (
        lookup(rows, shared_emails, "email", "left", spread_by="row_no")
        .select(
            "row_no",
            "customer_id",
            "words",
            null_if_empty(F.array_join("words", "")).alias("spelling"),
            null_if_empty(F.regexp_extract(personal_email, _EMAIL_PATTERN, 1)).alias(
                "mailbox"
            ),
            null_if_empty(F.regexp_extract(personal_email, _EMAIL_PATTERN, 2)).alias(
                "domain"
            ),
        )
        .withColumn("number", F.regexp_replace("mailbox", "[^0-9]", ""))
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair distinct records that share a block, and each duplicate with its first occurrence."""
    keyed = records.filter("mailbox IS NOT NULL").withColumn(
        "fields", F.struct("words", *FIELDS)
    )
    deduplicated = materialize(keep_first(keyed, ["fields"]).drop("fields"))
    pairs = _generate_block_pairs(_generate_blocking_keys(deduplicated))
    return pairs.union(build_star_edges(keyed, "fields", "row_no")).distinct()


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Generate every pair ``(a, b)`` within each block, regardless of block size.

    Members are hashed into groups, and each pair of groups is joined as a separate tile. The
    optimizer only sees the size before the explode, so broadcasting and coalescing are prevented.
    """
    members = materialize(members.distinct())
    block_sizes = value_counts(members, "block").filter("row_count > 1")
    members_with_size = materialize(
        lookup(members, block_sizes, "block", spread_by="row_no")
    )
    num_groups = F.ceil(F.col("row_count") / TILE_SIZE)
    tile_keys = ["block", "group_a", "group_b"]

    def prepare_side(side: str, other_side: str) -> DataFrame:
        return members_with_size.select(
            "block",
            F.col("row_no").alias(side),
            F.pmod(F.xxhash64("row_no"), num_groups).alias(f"group_{side}"),
            F.explode(F.sequence(F.lit(0), num_groups - 1)).alias(
                f"group_{other_side}"
            ),
        ).repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)

    return (
        prepare_side("a", "b")
        .join(prepare_side("b", "a").hint("merge"), tile_keys)
        .filter("a > b")
        .select("a", "b")
    )


def _generate_deletion_keys(
    rows: DataFrame, anchor_col: str, text_col: str
) -> DataFrame:
    """Hash the anchor with the text and each single-character deletion to form ``block`` keys."""
    positions = F.explode(F.sequence(F.lit(1), F.zeroifnull(F.length(text_col)) + 1))
    block = F.xxhash64(anchor_col, F.overlay(text_col, F.lit(""), "left_out", 1))
    return rows.withColumn("left_out", positions).select("row_no", block.alias("block"))


def _generate_blocking_keys(records: DataFrame) -> DataFrame:
    """Block rows that are one edit apart in mailbox or name and match exactly on other fields.

    Uses symmetric deletion: strings one edit apart match after deleting at most one character from
    each. The blocking rule that omits the name also covers rows whose names differ.
    """

    def blocking_rule(fuzzy_field: str, *exact_fields: str) -> Column:
        anchor = F.xxhash64(F.lit(",".join(exact_fields)), *exact_fields)
        return F.struct(anchor.alias("anchor"), F.col(fuzzy_field).alias("text"))

    rules = F.array(
        blocking_rule("spelling", "mailbox"),
        blocking_rule("letters", "number", "spelling"),
        blocking_rule("letters", "number", "domain"),
    )
    anchored = (
        records.withColumn("letters", F.regexp_replace("mailbox", "[0-9]", ""))
        .select("row_no", F.inline(rules))
        .filter("text IS NOT NULL")
    )
    # A row with unique exact-match fields cannot form a pair, so skip its deletion variants.
    shared_anchors = value_counts(anchored, "anchor").filter("row_count > 1")
    candidates = materialize(
        lookup(anchored, shared_anchors, "anchor", "left_semi", spread_by="row_no")
    )
    return _generate_deletion_keys(candidates, "anchor", "text")


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample random record pairs by hashing rows into buckets of about two rows each."""
    bucket = F.pmod(F.xxhash64("row_no"), record_count // 2 + 1)
    record = F.struct(*records.columns)
    pairs = records.groupBy(bucket).agg(
        F.min_by(record, "row_no").alias("record_a"),
        F.max_by(record, "row_no").alias("record_b"),
    )
    return pairs.filter("record_a.row_no != record_b.row_no")


def _compare_fields(left: Column, right: Column) -> Column:
    """Return each field's agreement level: ``same``, ``close``, ``different``, or null if missing.

    Names are also close if one contains all words of the other, e.g. with a nickname or a comma.
    Mailboxes with different digits are never close, as digits distinguish people who share a name.
    """
    is_close = {
        field: F.levenshtein(left[field], right[field], MAX_EDIT_DISTANCE) >= 0
        for field in FIELDS
    }
    shared_word_count = F.size(F.array_intersect(left.words, right.words))
    min_word_count = F.least(F.size(left.words), F.size(right.words))
    is_close["spelling"] |= shared_word_count >= F.greatest(min_word_count, F.lit(2))
    is_close["mailbox"] &= left.number == right.number

    def agreement_level(field: str) -> Column:
        is_equal = left[field] == right[field]
        return first_match(
            {"same": is_equal, "close": is_close[field], "different": ~is_equal}
        ).alias(field)

    return F.struct(*map(agreement_level, FIELDS))


def _count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    """Count pairs per pattern. Collects at most 64 rows: three fields with four outcomes each."""
    counts = sorted(comparisons.groupBy("pattern").count().collect(), key=str)
    return {tuple(pattern): pair_count for pattern, pair_count in counts}
