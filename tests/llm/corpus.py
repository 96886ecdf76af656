"""Helpers for building small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_result",
    "_outline",
    "node",
    "root",
    "row",
    "line",
    "pos",
    "col",
    "count",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "x",
    "\x00\x1c\x85\xa0 ",
    "İẞ 東京 🙂🙂 é",
    "!!! ... ???",
]


def table(spark, schema: dict[str, pa.DataType], rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples, adding pass-through columns."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    return with_conflicting_columns(table(spark, schema, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(3)


def collect(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and the conflicting columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in collect(df)}


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_random_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return a copy of the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(
        range(len(words)), num_replacements
    ):
        words[position] = make_random_text(1, (seed, position))
    return " ".join(words)


def brute_force_components(
    items: Sequence, is_connected: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and is_connected(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
