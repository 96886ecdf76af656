"""Helpers for running NumPy code on size-limited Arrow batches of text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = ord(" ")
_BROADCAST_CACHE: WeakKeyDictionary[object, dict[str, Broadcast]] = WeakKeyDictionary()


class _PickleByValue:
    """Wrapper that unpickles to its value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker reuses it, along with its caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_or_create_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Reuse one broadcast per object, because workers evict broadcasts that the current task doesn't reference."""
    broadcasts = _BROADCAST_CACHE.setdefault(value, {})
    app_id = spark.sparkContext.applicationId
    if app_id not in broadcasts:
        broadcasts[app_id] = broadcast_value(spark, value)
    return broadcasts[app_id]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since indexes built on a batch are many times larger."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "4m")


def apply_batch_udf(
    spark: SparkSession, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Return a struct column of ``schema``. ``func`` maps one Arrow array per input to one sequence per field."""
    limit_arrow_batch_size(spark)
    struct_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def apply(*columns: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for field, values in zip(fields, func(*columns), strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every filter on the struct.
    return arrow_udf(apply, struct_type).asNondeterministic()(*inputs)


def apply_row_udf(
    spark: SparkSession, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Row-wise version of :func:`apply_batch_udf`: ``func`` takes one row's values and returns its output fields."""

    def map_rows(*columns: pa.Array) -> list[tuple]:
        return list(zip(*map(func, *(column.to_pylist() for column in columns))))

    return apply_batch_udf(spark, map_rows, schema, *inputs)


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, with the total size as the last offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def build_translation_table(separators: bytes, *, fold_case: bool) -> bytes:
    """Build a byte table for :func:`split_words` that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights for each text."""
        return np.bincount(self.owners(), weights, minlength=len(self.counts))


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Split a whole batch of texts into words using a table from :func:`build_translation_table`."""
    data, offsets = flatten_to_bytes(texts)
    data = data.translate(translation_table)
    in_word = np.frombuffer(b" " + data + b" ", np.uint8) != _SPACE
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(None, b" ")),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordBatch(
        values.cast(pa.binary()), np.diff(np.searchsorted(starts, offsets))
    )
