"""Test the URL filter against a brute-force reference that checks every rule on every URL."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal
from tests.llm.corpora import corpus
from tillworks.llm import queries, recipe
from tillworks.llm.url_filter import apply_url_rules

PAGES = ("page_id", "url")
RULES = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/x?q=/de/#top",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net.test/en/",
    "http://example.net./en/",
    "http://example.net:80/en/",
    "http://internet/",
    "http://example.com?/de/",
    "http://a..example.com/de/#x://org/fr/",
    "see#x://É.org/fr/é\n😀\0",
    "http://" + "a." * 5000 + "org/fr/" + "b" * 100_000,
]


def brute_force(rows, rules, default="allow") -> list[tuple]:
    expected = []
    for page_id, url in rows:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = host_and_path.partition("/")[0].encode().lower().decode()
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        expected.append((page_id, host, path, rule, verdict))
    return expected


def test_report_matches_brute_force_on_sample(spark, sample_folder):
    pages = pq.read_table(
        f"{sample_folder}/pages.parquet", columns=list(PAGES)
    ).to_pydict()
    expected = brute_force(zip(*pages.values()), recipe.URL_RULES)
    assert_rows_equal(queries.url_verdicts(spark, sample_folder), expected)


def test_handles_edge_case_urls_with_duplicate_rows_and_null_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *enumerate(EDGE_CASE_URLS),
        *((None, url) for url in EDGE_CASE_URLS),
    ]
    result_df = apply_url_rules(
        corpus(spark, rows, PAGES), recipe.build_url_rules(spark)
    )
    assert_rows_equal(result_df, brute_force(rows, recipe.URL_RULES))


def test_handles_nested_rules_hot_url_and_keys_longer_than_splitters(
    spark, no_broadcasts
):
    rng = random.Random(12)

    def make_host_path(max_depth: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "a-b", "l" * 70], k=rng.randint(1, max_depth)
        )
        return ".".join(labels), "".join(
            rng.choices(["/a", "/b", "/", "/é"], k=rng.randrange(5))
        )

    rules = [(*make_host_path(3), rng.choice(["allow", "block"])) for _ in range(400)]
    urls = ["x://" + "".join(make_host_path(4)) for _ in range(2000)] + [
        "x://b.a/a/b"
    ] * 1000
    rows = list(enumerate(urls))
    result_df = apply_url_rules(
        corpus(spark, rows, PAGES), spark.createDataFrame(rules, RULES), "block"
    )
    assert_rows_equal(result_df, brute_force(rows, rules, "block"))
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_incomplete_rules_and_empty_input(spark):
    pages = corpus(spark, [(1, "x://a.test")], PAGES)
    rules = [(None, "", "block"), ("a.test", "", None), ("TEST", None, "block")]
    rules = spark.createDataFrame(rules, RULES)
    assert_rows_equal(
        apply_url_rules(pages, rules), [(1, "a.test", "", "test", "block")]
    )
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0)), [(1, "a.test", "", None, "allow")]
    )
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    with pytest.raises(PySparkException, match="not deny"):
        apply_url_rules(pages, rules.replace("block", "deny"))
