"""Test that sketches stay within their error bounds and restatements match two independently computed closes."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.quality.lateness import restatement_since_close
from tallyhouse.quality.profiles import PERCENTILES, approx_amount_quantiles
from tests.support.awkward import MAX_AMOUNT
from tests.support.compare import run_reference_query
from tests.support.tables import add_row_numbers, make_sales_row, write_tables


@pytest.fixture(scope="module")
def many_skus_dir(tmp_path_factory) -> str:
    sales = [
        make_sales_row(n * 7919 % 100_003 - 500, str(n % 40_000), 2022, n % 7 + 1)
        for n in range(100_000)
    ]
    sales += [make_sales_row(MAX_AMOUNT, year=None), make_sales_row(None, year=21)]
    products = add_row_numbers(
        (str(sku), "Alpha", "Core") for sku in range(0, 40_000, 3)
    )
    return write_tables(
        tmp_path_factory.mktemp("many_skus"), sales_feed=sales, product_master=products
    )


@pytest.fixture(params=["awkward_dir", "many_skus_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_attribute_by_sku(data_dir: str, attribute: str) -> dict:
    return {
        row["sku_code"]: row[attribute]
        for row in run_reference_query("dim_products", data_dir).to_pylist()
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in (
        run_reference_query("all_feeds", data_dir, "amount IS NOT NULL")
        .sort_by("amount")
        .to_pylist()
    ):
        amounts_by_group[row["source"], row["year"]].append(row["amount"])
    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*key, percentile) for key in amounts_by_group for percentile in PERCENTILES
    )
    for source, year, percentile, row_count, amount in estimates:
        amounts = amounts_by_group[source, year]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * row_count + 1
        assert row_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )
