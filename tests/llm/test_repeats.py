import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import suffixes
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.run_index import RunIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    make_documents,
    make_random_text,
    replace_random_words,
    read_sample_rows,
)


def reference_remove_repeats(texts: list[str | None], window_size: int) -> dict:
    """Map each text to its removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + window_size])
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[hash(data[start : start + window_size])] > 1:
                mask[start : start + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results[text] = spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
    return results


@pytest.mark.parametrize("packed_bits", [21, 2])
def test_suffix_array_is_sorted_for_small_and_large_shards(monkeypatch, packed_bits):
    monkeypatch.setattr(suffixes, "_PACKED_BITS", packed_bits)
    symbols = random.Random(0).choices([1, 2], k=200) * 2 + [suffixes.SEPARATOR]
    assert suffixes.build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(401), key=lambda start: symbols[start:]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_matching_statistics_match_brute_force(texts):
    all_suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in all_suffixes[:i] + all_suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(all_suffixes)
    ]
    assert (
        np.maximum(*RunIndex(pa.array(texts)).matching_statistics()).tolist()
        == expected
    )


def test_duplicate_texts_do_not_increase_run_count():
    single_index, duplicated_index = (
        RunIndex(pa.array([make_random_text(100, 0).encode()] * num_copies))
        for num_copies in (1, 50)
    )
    assert (
        len(duplicated_index.run_symbols) == len(single_index.run_symbols)
        and duplicated_index.run_lengths.sum() == 50 * single_index.run_lengths.sum()
    )


@pytest.mark.parametrize("max_anchor_bytes", [1 << 20, 150])
def test_edge_case_and_repetitive_texts_match_reference(
    spark, small_batches, at_scale, max_anchor_bytes
):
    original = make_random_text(80, "original")
    passage = make_random_text(20, "passage")
    long_text = make_random_text(12_000, "long")
    ascii_text = make_random_text(20, "exact").encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50,
        "b" * 51,
        "cd" * 2000,
        f"1{ascii_text[:50]}é",
        f"2{ascii_text[:50]}ß",
        f"3{ascii_text[:49]}",
    ]
    texts += [
        passage[:30],
        passage[30:60],
        long_text,
        long_text[32_000:32_900],
        original,
    ]
    texts += [replace_random_words(original, 6, seed) for seed in range(20)]
    texts += [
        f"{make_random_text(5, seed)} {passage} {make_random_text(5, -seed)}"
        for seed in range(30)
    ]
    rows = [
        *enumerate(texts),
        (None, make_random_text(30, "no id")),
        (1, make_random_text(30, "twice")),
        (1, make_random_text(30, "twice")),
    ]

    result = collect(
        remove_repeated_substrings(
            make_documents(spark, rows), min_bytes=50, max_anchor_bytes=max_anchor_bytes
        )
    )
    expected = reference_remove_repeats([text for _, text in rows], 50)
    assert len(result) == len(rows)
    assert {
        row["text"]: (row["removed_spans"], row["kept_bytes"]) for row in result
    } == expected


def test_handles_empty_input(spark):
    assert collect(remove_repeated_substrings(make_documents(spark, []))) == []


def test_report_matches_reference(spark, small_dir):
    rows, expected = read_sample_rows(small_dir), []
    reference_by_text = reference_remove_repeats([row["text"] for row in rows], 400)
    for row in rows:
        (spans, kept_bytes), num_bytes = reference_by_text[row["text"]], len(
            row["text"].encode()
        )
        expected.append(
            (
                row["doc_id"],
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(repeated_passages(spark, small_dir).collect()) == sorted(expected)
