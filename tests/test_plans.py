"""Test that physical plans scale to very large inputs."""

import re

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans import books
from tallyhouse.plans.spend import allocate_brand_spend

LAZY_JOBS = [
    "allocate_brand_spend",
    "allocation_reconciliation",
    "brand_pnl_statement",
    "budget_variance",
    "data_mart",
    "duplicate_postings",
    "feed_profile",
    "ledger_reconciliation",
    "orphan_keys",
    "price_volume_mix",
    "restatement_since_close",
    "sales_by_portfolio_as_of",
    "sales_share",
    "spend_response",
    "top_skus_by_contribution",
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, small_dir, at_scale, plan_of, job
):
    plan = plan_of(JOBS[job](spark, small_dir))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow|Pandas", plan
    )


def test_line_totals_avoids_full_outer_join_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["line_totals"](spark, small_dir))
    assert not re.findall("FullOuter|Window|arrived_at|delivery_id", plan)
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month)]" in plan


def test_fact_table_allocates_spend_once(spark, small_dir, plan_of, monkeypatch):
    plans = []
    original_materialize = books.materialize

    def record_and_materialize(df):
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(books, "materialize", record_and_materialize)
    plans.append(plan_of(JOBS["fact_table"](spark, small_dir)))
    assert [
        sum(plan.count(feed) for plan in plans)
        for feed in ("brand_spend_feed", "cogs_feed")
    ] == [1, 1]


@pytest.mark.parametrize("job", ["top_skus_by_contribution", "staging_preview"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS[job](spark, small_dir))
    )
