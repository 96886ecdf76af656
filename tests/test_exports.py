from pathlib import Path

import pyarrow as pa
import pytest

from tallyhouse.operators.dimensions import build_calendar_dimension
from tallyhouse.sinks.csv import read_csv, write_csv
from tallyhouse.storage import schema
from tests.support.awkward import BRANDS
from tests.support.compare import assert_same_rows

EDGE_CASE_STRINGS = [
    *BRANDS,
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "#comment",
    "\r",
    "\r\n",
    "\n\n",
]
EDGE_CASE_STRINGS += ["\t", "\\N", ",", "\N{BOM}a", "a\0b"]


def test_csv_round_trips_strings_and_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    write_csv(
        spark.createDataFrame(pa.table({"year": [1999], "a": ["old"], "b": ["old"]})),
        path,
        "year",
    )
    years = [None, *[2023] * (len(EDGE_CASE_STRINGS) - 1)]
    df = spark.createDataFrame(
        pa.table({"year": years, "a": EDGE_CASE_STRINGS, "b": EDGE_CASE_STRINGS[::-1]})
    )
    write_csv(df, path, "year")
    assert_same_rows(read_csv(spark, path, df.schema), df)
    assert next(Path(path).glob("year=2023/*.csv")).read_bytes().startswith(b"a,b\n")
