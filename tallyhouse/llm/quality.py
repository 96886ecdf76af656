"""Quality filtering based on per-document metrics and per-host boilerplate line detection."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    posexplode,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    WordBatch,
    build_translation_table,
    apply_batch_udf,
    split_words,
)
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    store,
    stored,
    to_utf8_bytes,
    remove_lines,
)
from tallyhouse.operators.joins import lookup_join

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_PROFILE_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in METRIC_COLUMNS),
        "line_hashes array<bigint>, line_sizes array<int>",
    ]
)
_WHITESPACE = string.whitespace.encode()
_WORD_SPLIT_TABLE = build_translation_table(_WHITESPACE, fold_case=False)
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = _WHITESPACE + bytes(range(0x80, 0xC0))
_LINE_NORMALIZATION_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10).lower()
_IGNORED_LINE_BYTES = _WHITESPACE.replace(b"\n", b"") + string.punctuation.encode()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering documents and lines.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated word trigrams. A line is boilerplate if it
    appears in more than ``max_documents`` of a host's documents, or in at least ``min_documents`` that
    make up more than ``max_host_share`` of the host. A document is ``depleted`` if less than
    ``min_share_left`` of its letters and digits remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 20
    min_documents: int = 5
    max_host_share: float = 0.05
    min_share_left: float = 0.4


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Remove boilerplate lines and add quality flags to each document. No rows are dropped.

    Adds the :data:`METRIC_COLUMNS` of the original text, ``base_failed``, ``n_lines_removed``, ``depleted``,
    and ``kept``, which is true if both ``base_failed`` and ``depleted`` are false.

    Lines are compared by a hash that ignores whitespace, ASCII punctuation and ASCII case, and treats all
    digits as equal. Lines that are empty after normalization are always kept. Identical texts within a host
    count as one document, so duplicates don't cause the original to be flagged as boilerplate. A null text
    is measured as empty and stays null. Documents with a null or empty host are grouped as one host.
    """
    key = fingerprint(host, text)
    profile = apply_batch_udf(
        docs.sparkSession, _profile_batch, _PROFILE_SCHEMA, to_utf8_bytes(text)
    )
    profiles = docs.select(
        key.alias("key"),
        xxhash64(fingerprint(host)).alias("host"),
        profile.alias("profile"),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_words = result["n_words"]
        failed = (n_words < rules.min_words) | (
            100 * result["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        depleted = (
            result["size"] - zeroifnull(result["size_removed"])
            < rules.min_share_left * result["size"]
        )
        return {
            text: remove_lines(text, result["removed"]),
            **{name: result[name] for name in METRIC_COLUMNS},
            "base_failed": failed,
            "n_lines_removed": zeroifnull(array_size(result["removed"])).cast("bigint"),
            "depleted": depleted,
            "kept": ~failed & ~depleted,
        }

    return join_results(
        docs, key, _flag_boilerplate_lines(profiles, rules), build_output_columns
    )


@stored
def _flag_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per distinct document with its metrics and the positions of its boilerplate lines."""
    profiles = store(
        profiles.dropDuplicates(["key"]).select("key", "host", "profile.*")
    )
    lines = profiles.select(
        "key", "host", posexplode(arrays_zip("line_hashes", "line_sizes"))
    )
    lines = lines.select(
        "key", "host", "pos", col("col.line_hashes").alias("line"), "col.line_sizes"
    )
    boilerplate = (
        lookup_join(
            lines, _find_frequent_lines(profiles, rules), ["host", "line"], "left_semi"
        )
        .groupBy("key")
        .agg(
            collect_list("pos").alias("removed"),
            F.sum("line_sizes").alias("size_removed"),
        )
    )
    total_size = aggregate("line_sizes", lit(0), lambda acc, line_size: acc + line_size)
    return profiles.select("key", *METRIC_COLUMNS, total_size.alias("size")).join(
        boilerplate, "key", "left"
    )


def _find_frequent_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    lines = profiles.select(
        "host", explode(array_distinct("line_hashes")).alias("line")
    )
    counts = lines.where(isnotnull("line")).groupBy("host", "line").count()
    counts = counts.where(
        col("count") >= min(rules.min_documents, rules.max_documents + 1)
    )
    host_limits = profiles.groupBy("host").agg(
        (count("*") * rules.max_host_share).alias("host_limit")
    )
    exceeds_limit = col("count") > least("host_limit", lit(rules.max_documents))
    return (
        lookup_join(counts, host_limits, ["host"], "inner")
        .where(exceeds_limit)
        .select("host", "line")
    )


def _profile_batch(texts: pa.Array) -> list:
    words = split_words(texts, _WORD_SPLIT_TABLE)
    word_chars, n_symbols, n_dup_lines, line_hashes, line_sizes = zip(
        *map(_compute_text_metrics, texts.to_pylist())
    )
    return [
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        line_hashes,
        line_sizes,
    ]


def _compute_text_metrics(text: bytes) -> tuple:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    normalized_lines = text.translate(
        _LINE_NORMALIZATION_TABLE, _IGNORED_LINE_BYTES
    ).split(b"\n")
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        [
            xxh3_64_intdigest(line) - 2**63 if line else None
            for line in normalized_lines
        ],
        [len(line) for line in normalized_lines],
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """For each text, count the words covered by a trigram that occurs more than once in that text."""
    text_indices = words.owners()
    n_words = len(words.values)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = text_indices[starts]
    for offset in range(3):
        trigram_ids = pd.factorize(trigram_ids * n_words + word_ids[starts + offset])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(n_words, bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return words.totals(covered).astype(np.int64)
