"""Small synthetic input tables with a high density of edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import (
    CHART_OF_ACCOUNTS,
    make_cost_row,
    add_row_numbers,
    make_sales_row,
)

MAX_AMOUNT = Decimal("9999999999999999.99")

BRANDS = [
    "Alpha",
    "Beta",
    "Alpha ",
    "ALPHA",
    "",
    'a,"b"\\',
    "two\nlines\r\nor\rthree",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{PILL}" * 255,
    "\N{HALFWIDTH WHITE CIRCLE}" * 256,
    "null",
    None,
]

_PORTFOLIOS = ["Core", "Core", "Growth", "core", "", None]
_EDGE_CASE_SKUS = [
    None,
    "",
    "none",
    "SKU_99999999999",
    "٣٤",
    "R2-SKU_3",
    "0",
    "2147483647",
    "999",
    "x" * 300 + "4",
]
_EDGE_CASE_CODES = [
    None,
    "",
    "9999",
    "6000 ",
    "Sales code",
    "4000",
    "7000",
    "1",
    "3",
    "8000",
    "8100",
    "c" * 256,
]
_EDGE_CASE_AMOUNTS = [
    None,
    None,
    0,
    "0.01",
    "-0.01",
    "0.03",
    12_500,
    50_000,
    "-125000.50",
    "9999999.99",
    "10000000.01",
]
_EDGE_CASE_PERIODS = [
    (None, 1),
    (2023, None),
    (None, None),
    (23, 1),
    (2023, 0),
    (2023, 13),
    (2000, 1),
    (2099, 12),
]
_EXTREME_PERIODS = [(2**31 - 1, 1), (-(2**31), 1), (2023, 2**31 - 1), (-1, -1)]
_PERIODS = [
    (2021, 12),
    (2022, 1),
    (2022, 11),
    (2022, 12),
    (2023, 1),
    (2023, 2),
    (2023, 10),
]
_EDGE_CASE_ACCOUNTS = [
    ("4000", "Duties", None, None),
    ("4100", "Duties", "Deductions", "Import duties"),
    ("", "COGS", None, "Materials"),
    ("6000 ", "Logistics", "Supply", "n" * 256),
    ("8000", None, "Supply", None),
    ("8100", "COGS ", "", ""),
    ("0", "Gross Profit", "Subtotal", None),
    (None, None, None, None),
]
_ACCOUNT_CODES_BY_COST_FEED = {
    "cogs_feed": ["6000"],
    "duties_discounts_feed": ["4100", "4100", "4200", "4210"],
    "logistics_feed": ["6500"],
    "selling_costs_feed": ["5000"],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    def generate_sku() -> str | None:
        number = sample_value([1, 1, 1, 2, 3, 4, 5, 6], list(range(7, 25)))
        return sample_value(
            [f"SKU_{number}", f"SKU-{number:04}", f" {number}/30"], _EDGE_CASE_SKUS
        )

    def generate_posting(key: str | None) -> tuple:
        year, month = sample_value(_PERIODS, _EDGE_CASE_PERIODS * 3 + _EXTREME_PERIODS)
        period = (year, month) if (year, month) in _PERIODS else (2023, 2)
        close_date = datetime(period[0] + period[1] // 12, period[1] % 12 + 1, 15)
        delay = timedelta(
            days=sample_value([-14, -7, -7, -3], [-60, 0, 200]),
            microseconds=sample_value([0], [-1, 1]),
        )
        amount = sample_value(
            [100, 100, -100, 250, Decimal(rng.randrange(1, 90_000)) / 100],
            _EDGE_CASE_AMOUNTS,
        )
        return amount, key, year, month, rng.randrange(-2, 6), close_date + delay

    tables = {
        "sales_feed": [
            make_sales_row(*generate_posting(generate_sku())) for _ in range(700)
        ]
    }
    for table, codes in _ACCOUNT_CODES_BY_COST_FEED.items():
        tables[table] = [
            make_cost_row(
                sample_value(codes, _EDGE_CASE_CODES), *generate_posting(generate_sku())
            )
            for _ in range(150 + 100 * len(codes))
        ]
    spend = [
        generate_posting(
            rng.choice([*BRANDS, "Alpha", "Alpha", "Beta", "Beta", "Unknown"])
        )
        for _ in range(200)
    ]
    tables["brand_spend_feed"] = [
        make_cost_row(sample_value(["7000", "7010"], _EDGE_CASE_CODES), *row)
        for row in spend
    ]

    # Allocations and derived lines that overflow, sales that net to 0, and a timestamp in a daylight saving time gap.
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    tables["sales_feed"] += [
        make_sales_row(MAX_AMOUNT, "1", 2022, 3, 7, dst_gap_time)
    ] * 12
    tables["sales_feed"] += [
        make_sales_row(-MAX_AMOUNT, "2", 2022, 3, 7, dst_gap_time)
    ] * 12 + [make_sales_row(3, "2", 2022, 3)]
    tables["sales_feed"] += [
        make_sales_row(5, "1", 2022, 4),
        make_sales_row(-5, "2", 2022, 4),
        make_sales_row(None, "1", 2022, 5),
    ]
    tables["duties_discounts_feed"] += [
        make_cost_row("4100", 1, "1", 2022, 3),
        make_cost_row("4200", None, "1", 2022, 3),
    ]
    tables["brand_spend_feed"] += [
        make_cost_row("7000", amount, "Alpha", 2022, month)
        for amount in (1, 9)
        for month in (3, 4, 5)
    ]

    # Sheets redelivered in a different row order, and near-duplicates that differ only by a duplicate row or null placement.
    sheet = [
        make_sales_row(1, "3", None, 5),
        make_sales_row(2, ""),
        make_sales_row(2, ""),
    ]
    variants = [
        sheet,
        sheet[::-1],
        sheet,
        sheet[:2],
        [make_sales_row(1, "3", 5, None), *sheet[1:]],
        [*sheet[:2], make_sales_row(2, None)],
    ]
    tables["sales_feed"] += [
        (20 - n, *row[1:]) for n, variant in enumerate(variants) for row in variant
    ]

    brands = ["Alpha", "Alpha", "Alpha", "Beta", "Beta", *BRANDS]
    products = [
        (f"SKU_{number}", brand, rng.choice(_PORTFOLIOS))
        for number, brand in enumerate(brands, start=1)
    ]
    products += [
        products[0],
        ("SKU-002", "Gamma", None),
        ("none", "Delta", "Core"),
        (None, None, None),
        ("0", "", ""),
    ]
    december = datetime(2022, 12, 1)
    timestamps = [
        december,
        december + timedelta(microseconds=1),
        datetime(1990, 1, 1),
        datetime(2150, 1, 1),
        dst_gap_time,
    ]
    revisions = [
        (
            revision_id,
            rng.choice(timestamps),
            generate_sku(),
            sample_value(["Alpha", "Beta"], BRANDS),
            sample_value(["Core"], _PORTFOLIOS),
        )
        for revision_id in rng.sample(range(100), 60)
    ]
    shipments = [
        (
            n,
            *generate_posting(generate_sku())[1:4],
            sample_value([1, 2, 7, 30], [None, 0, -3, 10**9]),
        )
        for n in range(400)
    ]
    budget_rows = [
        generate_posting(sample_value(["Alpha", "Beta", None], BRANDS))[:4]
        for _ in range(300)
    ]
    labels = sorted({line for _, line, *_ in CHART_OF_ACCOUNTS})
    return tables | {
        "sales_quantities": shipments,
        "brand_budget": [
            (
                n,
                *key,
                sample_value(labels, [None, "", "COGS "]),
                make_sales_row(amount)[2],
            )
            for n, (amount, *key) in enumerate(budget_rows)
        ],
        "product_master": add_row_numbers(products),
        "product_revisions": revisions + revisions[:5],
        "pl_structure": add_row_numbers(CHART_OF_ACCOUNTS + _EDGE_CASE_ACCOUNTS),
    }
