import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import col

from tallyhouse.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from tallyhouse.storage import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect,
    brute_force_components,
    make_documents,
    jaccard,
    make_random_text,
    replace_random_words,
    table,
)


def shingles(line: str) -> set:
    line = line.strip().lower()
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def test_keeps_one_line_per_connected_component(spark, at_scale):
    original = make_random_text(50, "original") + " 🙂"
    notice = make_random_text(22, "notice")
    lines = [replace_random_words(original, i % 6, i) for i in range(70)]
    lines += [f"{make_random_text(12, i)} {notice}" for i in range(40)]
    lines += [
        lines[80] + "!",
        "Short",
        " SHORT\r",
        "shorts",
        make_random_text(40, "chain"),
    ]
    for step in range(12):
        lines.append(replace_random_words(lines[-1], 1, step))
    random.Random(0).shuffle(lines)

    labels = brute_force_components(
        [shingles(line) for line in lines],
        lambda left, right: jaccard(left, right) >= 0.8,
    )
    indices_by_doc = {
        start: range(start, min(start + 4, len(lines)))
        for start in range(0, len(lines), 4)
    }
    docs_df = make_documents(
        spark,
        [
            (doc_id, "\n".join(lines[i] for i in indices))
            for doc_id, indices in indices_by_doc.items()
        ],
    )
    result = collect_by_id(
        drop_duplicate_lines(docs_df, LineDedupConfig(tile_members=6))
    )
    for doc_id, indices in indices_by_doc.items():
        expected_lines = [lines[i] for i in indices if labels[i] == i]
        assert (result[doc_id]["text"], result[doc_id]["n_lines_removed"]) == (
            "\n".join(expected_lines),
            len(indices) - len(expected_lines),
        )


def test_deduplicates_pairs_at_similarity_threshold_but_not_below(spark):
    texts = [make_random_text(40, seed).replace(" ", "-") for seed in range(600)]
    rows = [
        (doc_id, f"{text[:107]}\n{text[: 87 - doc_id % 2]}")
        for doc_id, text in enumerate(texts)
    ]
    result = collect(drop_duplicate_lines(make_documents(spark, rows)))
    removed_by_parity = Counter(
        row["doc_id"] % 2 for row in result if row["n_lines_removed"]
    )
    assert removed_by_parity[0] >= 297 and removed_by_parity[1] == 0


def test_verifies_pairs_using_integer_shingles(spark):
    original = make_random_text(40, "original")
    config = LineDedupConfig()
    lines = [
        "x",
        "X",
        "seven77",
        "eight888",
        "eight8888",
        "ab" * 6,
        "AB" * 300,
        "東京🙂" * 9,
        "東京🙂" * 4 + "é",
    ]
    lines += [
        original,
        original * 3,
        *(
            replace_random_words(original, num_replacements, num_replacements)
            for num_replacements in range(1, 6)
        ),
    ]
    rows = [
        (left, right, lines[left], lines[right])
        for left, right in combinations(range(len(lines)), 2)
    ]
    schema = {
        "left": pa.int64(),
        "right": pa.int64(),
        "left_text": pa.string(),
        "right_text": pa.string(),
    }
    pairs_df = table(spark, schema, rows)

    expected = [
        (left, right)
        for left, right, *texts in rows
        if jaccard(*map(shingles, texts)) >= 0.8
    ]
    assert sorted(config.verify(pairs_df).select("left", "right").collect()) == expected
    shingles_df = pairs_df.select(
        "left_text", config.shingles(col("left_text")).alias("shingles")
    )
    assert all(
        len(actual) == len(shingles(line)) for line, actual in shingles_df.collect()
    )
    assert dict(shingles_df.dtypes)["shingles"] == "array<bigint>"


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = scratch.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    long_text = make_random_text(30_000, "long")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x\nno id"),
        (20, "a\n\na\n"),
        (20, "a\n\na\n"),
        (30, f"{long_text}\n{long_text}."),
    ]
    result = collect(drop_duplicate_lines(make_documents(spark, rows)))
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a\n\n"),
        (20, "a\n\n"),
        (30, long_text),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
    assert collect(drop_duplicate_lines(make_documents(spark, []))) == []
