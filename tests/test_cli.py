from datetime import datetime

import pytest

from tallyhouse import cli
from tallyhouse.lines import AS_WRITTEN_FORMULAS, COGS


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("load_dds in --formulas as_written", {"formulas": AS_WRITTEN_FORMULAS}),
        (
            "build_warehouse in --load-time 2024-01-31",
            {"load_time": datetime(2024, 1, 31)},
        ),
        (
            "incremental_refresh in --warehouse out --follow",
            {"warehouse": "out", "follow": True},
        ),
        ("sales_forecast in --start 2024-01", {"start": (2024, 1)}),
        (
            "filter_line in --line COGS --conf a=b=c",
            {"line": COGS, "conf": [("a", "b=c")]},
        ),
    ],
)
def test_parses_options_into_job_parameters(arguments, expected):
    options = vars(cli.build_parser().parse_args(arguments.split()))
    assert {name: options[name] for name in expected} == expected


@pytest.mark.parametrize(
    "arguments",
    ["sales_gaps in --follow", "load_dds in --formulas other", "no_such_job in"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments.split())
