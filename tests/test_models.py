"""Test models on holdout months, against brute-force results, or on data with a known ground truth."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tallyhouse.functions.periods import Period
from tallyhouse.models import HOLDOUT_START
from tallyhouse.models.advertising import marketing_mix_attribution, spend_response
from tallyhouse.models.baseline import like_for_like_baseline
from tallyhouse.models.classification import classify_unmapped_postings
from tallyhouse.models.clustering import cluster_numbers
from tallyhouse.models.costs import (
    estimate_missing_costs,
    pnl_anomaly_scores,
    sku_cost_segments,
)
from tallyhouse.models.demand import discontinuation_risk, sales_forecast
from tallyhouse.operators.groups import MAX_ROWS_PER_GROUP_KEY
from tallyhouse.sources.layouts import LEDGER_FEEDS, SALES
from tests.support.compare import assert_same_rows, run_reference_query, to_row_multiset
from tests.support.tables import (
    make_cost_row,
    add_row_numbers,
    read_tables,
    make_sales_row,
    write_tables,
)

COST_COLUMNS = ["duties", "discounts", "selling_cost", "cogs", "logistics"]
SKU_MONTH_KEYS = ["sku_code", "year", "month"]
MODELS = [
    sales_forecast,
    discontinuation_risk,
    like_for_like_baseline,
    spend_response,
    marketing_mix_attribution,
    sku_cost_segments,
    estimate_missing_costs,
    pnl_anomaly_scores,
    classify_unmapped_postings,
]


def to_pandas(data) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, casting decimals to floats."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    return table.to_pandas().astype(
        {field.name: float for field in table.schema if "decimal" in str(field.type)}
    )


def copy_with_perturbed_holdout(data_dir: str, output_dir, feeds) -> str:
    """Copy the input tables, scaling the given feeds' holdout amounts except on rows with a sales account code."""
    tables = read_tables(data_dir)
    sales_codes = {
        code for _, code, line, *_ in tables["pl_structure"] if line == "Gross sales"
    }

    def perturb_row(row: tuple) -> tuple:
        *leading_values, amount, year, month, sku = row
        if (
            amount
            and (year or 0, month or 0) >= HOLDOUT_START
            and leading_values[-1] not in sales_codes
        ):
            amount *= 7
        return *leading_values, amount, year, month, sku

    return write_tables(
        output_dir,
        **tables
        | {feed.table: list(map(perturb_row, tables[feed.table])) for feed in feeds},
    )


def get_fully_costed_sales(data_dir: str) -> pd.DataFrame:
    return (
        to_pandas(run_reference_query("line_totals", data_dir))
        .query("gross_sales > 0")
        .dropna(subset=COST_COLUMNS)
    )


def make_cost_feeds(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Build the cost feeds from ``(costs, sku, year, month)`` rows, with ``costs`` in ``COST_COLUMNS`` order."""

    def make_feed(*accounts: tuple[int, str]) -> list[tuple]:
        return [
            make_cost_row(code, costs[index], *key)
            for costs, *key in rows
            for index, code in accounts
        ]

    return {
        "duties_discounts_feed": make_feed((0, "4100"), (1, "4200")),
        "selling_costs_feed": make_feed((2, "5000")),
        "cogs_feed": make_feed((3, "6000")),
        "logistics_feed": make_feed((4, "6500")),
    }


def make_monthly_periods(count: int) -> list[Period]:
    return [Period(2020 + n // 12, n % 12 + 1) for n in range(count)]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_outputs_are_finite_on_edge_case_data(spark, awkward_dir, model):
    values = (
        value for row in to_row_multiset(model(spark, awkward_dir)) for value in row
    )
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


@pytest.mark.parametrize("group_limit", [100_000, 3])
def test_baseline_converges_on_long_chain_of_short_lived_products(
    spark, tmp_path, configure, group_limit
):
    configure({MAX_ROWS_PER_GROUP_KEY: group_limit})
    sales = [
        make_sales_row(100 * 3**age, str(sku), *make_monthly_periods(36)[sku + age])
        for sku in range(35)
        for age in (0, 1)
    ]
    products = add_row_numbers((str(sku), "Alpha", None) for sku in range(35))
    baseline_pdf = to_pandas(
        like_for_like_baseline(
            spark, write_tables(tmp_path, product_master=products, sales_feed=sales)
        )
    )
    for groups in (
        baseline_pdf.groupby("sku_code"),
        baseline_pdf.groupby(["year", "month"]),
    ):
        np.testing.assert_allclose(
            groups.expected.sum(), groups.amount.sum(), rtol=0.002
        )


def test_spend_response_matches_least_squares_when_solution_is_unique(spark, tmp_path):
    rng = np.random.default_rng(3)
    random_spend = rng.integers(0, 900, 15)
    random_sales = rng.integers(0, 500, 14)
    linear_spend = 10**12 + np.arange(15)
    series_by_brand = {
        "Fit": (random_spend, random_sales),
        "Ramp": (linear_spend, random_sales),
        "Flat": (random_spend, [7] * 14),
        "Young": (random_spend, random_sales[:11]),
    }
    series_by_brand["Silent"] = ([], random_sales)
    data_dir = write_tables(
        tmp_path,
        product_master=add_row_numbers(
            (str(sku), brand, None) for sku, brand in enumerate(series_by_brand)
        ),
        sales_feed=[
            make_sales_row(amount, str(sku), *period)
            for sku, (_, sales) in enumerate(series_by_brand.values())
            for amount, period in zip(sales, make_monthly_periods(15)[1:])
        ],
        brand_spend_feed=[
            make_cost_row("7000", amount, brand, *period)
            for brand, (spend, _) in series_by_brand.items()
            for amount, period in zip(spend, make_monthly_periods(15))
        ],
    )
    coefficients, (residual_sum_of_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(14), random_spend[1:], random_spend[:-1]]),
        random_sales,
    )
    assert {
        brand: fit for brand, *fit in spend_response(spark, data_dir).collect()
    } == {
        "Fit": pytest.approx(
            [14, *coefficients, 1 - residual_sum_of_squares / (14 * random_sales.var())]
        ),
        "Ramp": [14, None, None, None, None],
        "Silent": [14, None, None, None, None],
        "Flat": [14, 7, 0, 0, None],
    }


def test_marketing_mix_identifies_effective_channel(spark, tmp_path):
    rng = np.random.default_rng(4)
    periods = make_monthly_periods(48)
    media_spend, events_spend = rng.exponential(500, (2, 48)).round(2)
    adstock = (
        np.convolve(media_spend, 0.5 ** np.arange(48))[:48] * 0.5 / media_spend.mean()
    )
    base_sales = 10_000 * np.exp(
        0.2 * np.sin(np.arange(48) * np.pi / 6) + rng.normal(0, 0.005, 48)
    )
    sales = (base_sales * np.exp(0.4 * adstock / (adstock + 1))).round(2)
    data_dir = write_tables(
        tmp_path,
        product_master=add_row_numbers([("1", "Alpha", "Core")]),
        sales_feed=[
            make_sales_row(amount, "1", *period)
            for amount, period in zip(sales, periods)
        ],
        brand_spend_feed=[
            make_cost_row(code, amount, "Alpha", *period)
            for code, spend in (("7000", media_spend), ("7010", events_spend))
            for amount, period in zip(spend, periods)
        ],
        **make_cost_feeds(
            [
                ([round(amount / 10, 2)] * 5, "1", *period)
                for amount, period in zip(sales, periods)
            ]
        ),
    )
    mix_pdf = to_pandas(marketing_mix_attribution(spark, data_dir)).set_index("channel")
    assert (
        set(mix_pdf.status) == {"reallocated"}
        and (mix_pdf.held_out_error < 0.3 * mix_pdf.held_out_error_without_spend).all()
    )
    assert mix_pdf.retention["Media"] == 0.5 and mix_pdf.explained["Media"] > 0.9
    assert mix_pdf.extra_sales["Media"] == pytest.approx(
        (sales - base_sales).sum(), rel=0.15
    )
    assert (
        mix_pdf.extra_contribution["Media"] > 0 > mix_pdf.extra_contribution["Events"]
    )
    assert mix_pdf.proposed_spend["Media"] > mix_pdf.spend["Media"]
    assert mix_pdf.proposed_spend.sum() == pytest.approx(mix_pdf.spend.sum())
    assert mix_pdf.proposed_extra_contribution.sum() > mix_pdf.extra_contribution.sum()


def test_marketing_mix_reports_all_spend_and_does_not_reallocate_without_evidence(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    periods = make_monthly_periods(36)
    spend = [
        make_cost_row(code, rng.integers(-100, 900), "Noise", *month)
        for code in ("7000", "7010")
        for month in periods
    ]
    spend += [
        make_cost_row("7000", 5, "Noise", None),
        make_cost_row("7000", 9, "Young"),
        make_cost_row("7000", -2, "Young", month=2),
    ]
    spend += [make_cost_row("7000", 4, None), make_cost_row("7010", -3, "Refunded")]
    month_count_by_brand = {"Noise": 36, "Young": 11, "Refunded": 12}
    data_dir = write_tables(
        tmp_path,
        product_master=add_row_numbers(
            (str(month_count), brand, None)
            for brand, month_count in month_count_by_brand.items()
        ),
        sales_feed=[
            make_sales_row(rng.integers(900, 1100), str(n), *month)
            for n in month_count_by_brand.values()
            for month in periods[:n]
        ],
        brand_spend_feed=spend,
    )
    mix_pdf = to_pandas(marketing_mix_attribution(spark, data_dir))
    expected_statuses = {
        "Noise": "no_evidence",
        "Young": "too_few_months",
        "Refunded": "no_net_spend",
        None: "no_sales",
    }
    assert (
        len(mix_pdf) == 5
        and dict(zip(mix_pdf.short_brand, mix_pdf.status)) == expected_statuses
    )
    assert (
        mix_pdf.spend.sum() == sum(row[3] for row in spend)
        and (mix_pdf.proposed_spend == mix_pdf.spend).all()
    )


def test_clustering_finds_small_outlier_cluster_and_logs_non_convergence(spark, caplog):
    noise_expr = "pmod(hash(id), 1000) / 1e5"
    points_df = spark.range(30_000).selectExpr(
        f"if(id < 9, 0.9, id % 3 / 10) + {noise_expr} AS x", f"{noise_expr} AS y", "id"
    )
    clustered_df = points_df.withColumn(
        "cluster", cluster_numbers(points_df, ["x", "y"], 4)
    )
    assert (
        to_row_multiset(clustered_df, "cluster")
        == {(0,): 9997, (1,): 9997, (2,): 9997, (3,): 9}
        and not caplog.text
    )
    cluster_numbers(points_df, ["y"], 2, max_passes=0)
    assert "not settled" in caplog.text


def test_anomaly_scores_are_null_for_small_or_singular_portfolios(spark, tmp_path):
    independent = np.random.default_rng(5).integers(1, 99, (30, 5))
    constant = independent.copy()
    collinear = independent.copy()
    constant[:, 2], collinear[:, 4] = (
        np.arange(1, 31),
        independent[:, 0] + 2 * independent[:, 1],
    )
    portfolios = {
        "free": independent,
        "small": independent[:29],
        "constant": constant,
        "dependent": collinear,
    }
    keys = [
        (str(sku), *period)
        for sku in range(len(portfolios))
        for period in make_monthly_periods(30)
    ]
    rows = [
        (costs, *key)
        for n, cost_matrix in enumerate(portfolios.values())
        for costs, key in zip(cost_matrix, keys[30 * n :])
    ]
    data_dir = write_tables(
        tmp_path,
        product_master=add_row_numbers(
            (str(sku), "Alpha", name) for sku, name in enumerate(portfolios)
        ),
        sales_feed=[
            make_sales_row(round((n % 30 + 1) * 70.07, 2), *key)
            for n, key in enumerate(keys)
        ],
        **make_cost_feeds(rows),
    )
    scored_df = pnl_anomaly_scores(spark, data_dir).dropna(
        how="all", subset=["score", "unusual"]
    )
    assert to_row_multiset(scored_df, "brand_portfolio_type") == {("free",): 30}


def test_classifies_postings_without_label_leakage(spark, medium_dir, tmp_path):
    predictions_df = classify_unmapped_postings(spark, medium_dir)
    predictions_pdf = to_pandas(predictions_df)
    labeled_pdf = predictions_pdf.dropna(subset="known_line")
    assert set(predictions_pdf.predicted_line) == {"Duties", "Discounts"}
    assert (
        len(labeled_pdf) > 1000
        and (labeled_pdf.predicted_line == labeled_pdf.known_line).mean() > 0.75
    )

    tables = read_tables(medium_dir)
    tables["duties_discounts_feed"] = [
        (
            delivery,
            arrived_at,
            code if arrived_at < datetime(*HOLDOUT_START, 1) else None,
            *rest,
        )
        for delivery, arrived_at, code, *rest in tables["duties_discounts_feed"]
    ]
    masked_predictions_df = classify_unmapped_postings(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        masked_predictions_df.drop("gl_code_sap", "known_line"),
        predictions_df.drop("gl_code_sap", "known_line"),
    )
