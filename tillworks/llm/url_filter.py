"""Allow or block URLs using host and path rules, scaling to rule lists of any size.

Reversing a host (``www.example.net`` becomes ``net.example.www.``) makes a domain a prefix of all
its subdomains, so ``prefix_sweep`` can treat it as an interval. The first sweep finds all matching
domains that have rules, and the second finds the matching path prefixes under each of them. Only
DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import sanitize_text
from tillworks.llm.prefix_sweep import find_matching_prefixes
from tillworks.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. A null path
    matches any path, and rules with no host or verdict are ignored. The longest match by combined
    host and path length takes precedence, with ties going to the longer host and then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rows are evaluated independently, regardless of id, and empty input returns an empty result.
    """
    rules = materialize(_normalise_rules(rules))
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        _ascii_lower(
            F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host_matches = find_matching_prefixes(
        pages.select(page.alias("point")).withColumn(
            "key", _reverse_host(F.col("point.host"))
        ),
        rules.select(
            F.col("domain").alias("key"), F.col("domain").alias("entry")
        ).distinct(),
    )
    # Materialize the generated row ids so they stay stable across task retries.
    point_with_id = F.col("point").withField("row", F.monotonically_increasing_id())
    host_matches = materialize(host_matches.withColumn("point", point_with_id))

    probes = host_matches.select("point", F.explode("stack").alias("domain"))
    path_matches = find_matching_prefixes(
        probes.select("point", F.concat_ws("/", "domain", "point.path").alias("key")),
        rules.select(F.concat_ws("/", "domain", "path").alias("key"), "entry"),
    )
    longest_match = F.try_element_at("stack", F.lit(-1))
    best_matches = path_matches.groupBy("point").agg(
        F.max(longest_match).alias("winner")
    )
    unmatched = host_matches.filter(F.size("stack") == 0).select("point")
    return best_matches.unionByName(unmatched, allowMissingColumns=True).select(
        "point.page_id",
        "point.host",
        "point.path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate by reversed ``domain`` and ``path``, keeping the highest-precedence ``entry``."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = F.col("verdict")
    error_message = F.concat(
        F.lit(f"A verdict must be {ALLOW} or {BLOCK}, not "), verdict
    )
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(error_message)
    )
    entry = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        validated_verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    return (
        rules.filter(host.rlike(r"\A[^/]+\z") & verdict.isNotNull())
        .select(
            _reverse_host(host).alias("domain"),
            path.alias("path"),
            entry.alias("entry"),
        )
        .groupBy("domain", "path")
        .agg(F.max("entry").alias("entry"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(host: Column) -> Column:
    """Reverse the host's labels. A trailing dot stops ``example.net`` matching ``examples.net``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
