"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tillworks.plans.synthetic import generate_exports
from tillworks.queries import integrity, quality, revenue, sales
from tillworks.schema import Datasets
from tillworks.sources.snapshot import Snapshot


@pytest.fixture
def folder(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [revenue.revenue_from_exports, integrity.reload_changes],
)
def test_joins_do_not_prevent_map_side_deduplication(spark, folder, plan_of, query):
    plan = plan_of(query(spark, folder))
    partial_limits = re.findall(r"WindowGroupLimit .*Partial", plan)
    assert len(partial_limits) == plan.count("Window [row_number()") >= 5


@pytest.mark.parametrize(
    "query",
    [
        revenue.revenue_from_exports,
        revenue.revenue_table_audit,
        quality.category_spellings,
        sales.category_revenue_rollup,
        sales.top_customers_per_category,
    ],
)
def test_queries_do_not_force_broadcast_of_unbounded_tables(
    spark, folder, no_broadcasts, plan_of, query
):
    plan = plan_of(query(spark, folder))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_top_customers_aggregates_before_join_and_avoids_global_sort(
    spark, folder, plan_of
):
    plan = plan_of(revenue.top_customers(spark, folder))
    assert re.search(
        r"partial_sum.*\n.*Filter.*\n.*struct<customer_id:string,amount:double>", plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_exports_are_generated_without_join_or_shuffle(spark, folder, plan_of):
    snapshot_date = Snapshot(spark, folder).time.date()
    for df in generate_exports(spark, Datasets(10**11, 10**9, 10**12), snapshot_date):
        assert "Exchange" not in plan_of(df)


def test_quality_summary_scans_each_export_once(spark, folder, plan_of):
    assert plan_of(quality.quality_summary(spark, folder)).count("FileScan") == 3
