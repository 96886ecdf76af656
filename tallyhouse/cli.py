"""Command-line interface: ``python -m tallyhouse JOB DATA_DIR``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal

from tallyhouse import lines
from tallyhouse.functions.periods import Period
from tallyhouse.jobs import JOBS
from tallyhouse.session import create_session


def preset(name: str) -> Sequence[lines.Formula]:
    if name not in lines.FORMULA_PRESETS:
        raise ValueError(name)
    return lines.FORMULA_PRESETS[name]


def posted_line(label: str) -> lines.StatementLine:
    return lines.POSTED_LINES[lines.get_labels(lines.POSTED_LINES).index(label)]


def period(text: str) -> Period:
    parsed = datetime.strptime(text, "%Y-%m")
    return Period(parsed.year, parsed.month)


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "warehouse": {
        "metavar": "LOCATION",
        "help": "where the tables are kept; by default a new trial warehouse",
    },
    "database": {"metavar": "URL", "help": "the JDBC address to export to"},
    "follow": {
        "action": "store_true",
        "help": "keep running, and look for new files each minute",
    },
    "run_id": {
        "help": "names this build; give the name of one that stopped to resume it"
    },
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "from when products are valid; by default now, in UTC",
    },
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "deliveries from this moment on are the late ones",
    },
    "formulas": {"type": preset, "help": " or ".join(lines.FORMULA_PRESETS)},
    "line": {"type": posted_line, "help": "the label of a posted line"},
    "start": {
        "type": period,
        "metavar": "YYYY-MM",
        "help": "the first month that the model doesn't learn from",
    },
    "first_point": {
        "type": Decimal,
        "help": "the running total at which the first posting is picked",
    },
    "interval": {"type": Decimal, "help": "the amount between two sampling points"},
    "deviations": {"type": int, "help": "how many median deviations make an outlier"},
    "min_months": {"type": int, "help": "the shortest streak to report"},
    "one_in": {
        "type": int,
        "help": "report products with at least one in so many postings",
    },
    "places": {"type": int, "help": "how many products to list on each side"},
    "retention": {
        "type": float,
        "help": "the share of pressure that lasts into the next month",
    },
    "segments": {"type": int, "help": "how many segments to form"},
    "target_bytes": {"type": int, "help": "the size that files should have"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job of the profit-and-loss warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or a folder tree of workbooks"
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", type=setting, action="append", default=[], metavar="NAME=VALUE"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in _OPTIONS:
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    if "load_time" in inspect.signature(job).parameters:
        options.setdefault("load_time", datetime.now(timezone.utc).replace(tzinfo=None))
    spark = create_session(options.pop("master"), dict(options.pop("conf")))
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
