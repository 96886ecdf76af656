from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.functions.money import from_cents, prorate, integer_divide
from tallyhouse.functions.periods import is_after_close
from tallyhouse.storage import schema
from tallyhouse.storage.warehouse import count_rows_by_partition

CENTS = (
    st.integers(-(10**18) + 1, 10**18 - 1)
    | st.integers(-(10**7), 10**7)
    | st.integers(-8, 8)
)


def evaluate_expression(spark, expression, **columns) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def compute_exact_share_cents(
    amount: int, weight: int, total_weight: int
) -> int | None:
    if total_weight == 0:
        return None
    share = Fraction(amount * weight, total_weight)
    return int(share + Fraction(1 if share > 0 else -1, 2))


@settings(deadline=None, database=None, max_examples=25)
@given(st.lists(st.tuples(CENTS, CENTS, CENTS), min_size=20, max_size=100))
@example(
    [
        (1, 1, 2),
        (-1, 1, 2),
        (5, -1, -2),
        (1, 10**17, 2 * 10**17 + 1),
        (1, 10**17, 2 * 10**17 - 1),
        (1, 1, 0),
    ]
)
def test_prorate_rounds_exact_share_half_up(spark, cases):
    amounts, weights, total_weights = zip(*cases)
    shares = evaluate_expression(
        spark, prorate(*map(from_cents, "apw")), a=amounts, p=weights, w=total_weights
    )
    assert [None if share is None else Fraction(share) * 100 for share in shares] == [
        compute_exact_share_cents(*c) for c in cases
    ]


def test_integer_divide_handles_small_and_large_amounts(spark):
    amounts = [
        Decimal(text)
        for text in ("49999.99", "50000.00", "-100000.01", "99999999999999999999.99")
    ]
    assert evaluate_expression(
        spark, integer_divide(col("a"), Decimal(50000)), a=amounts
    ) == [0, 1, -2, 2 * 10**15 - 1]


def test_extract_sku_number_parses_first_digit_sequence(spark):
    expected_by_sku = {
        "SKU_101": 101,
        "SKU-102": 102,
        "201": 201,
        "SKU_007": 7,
        "sku 55/30": 55,
        "A1-SKU_23": 1,
        "-5": 5,
    }
    expected_by_sku |= {
        "0" * 40 + "2147483647": 2**31 - 1,
        "2147483648": None,
        "UNKNOWN": None,
        "٣": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, extract_sku_number(), sku_code=list(expected_by_sku)
    ) == list(expected_by_sku.values())


def test_period_closes_on_fifteenth_of_next_month(spark):
    arrival_times = [
        datetime(2022, 12, 20),
        datetime(2023, 1, 14, 23, 59, 59),
        datetime(2023, 1, 15),
        datetime(2023, 2, 1),
    ]
    is_late = is_after_close(col("at").cast("timestamp_ntz"))
    period_columns = {"year": [2022] * 4, "month": [12] * 4}
    assert evaluate_expression(
        spark, is_late, at=list(map(str, arrival_times)), **period_columns
    ) == [False, False, True, True]


def test_invalid_periods_share_one_partition(spark):
    df = spark.createDataFrame(
        pa.table(
            {"year": [2023, 2023, None, None, 1], "month": [1, None, 1, None, 2023]}
        )
    )
    assert count_rows_by_partition(schema.FACT, df) == {
        202301: 1,
        schema.INVALID_PERIOD_PARTITION: 4,
    }
