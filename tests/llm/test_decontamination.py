import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect,
    make_documents,
    make_random_text,
    table,
)
from tests.support.compare import assert_same_rows, run_reference_query

QUESTION_WORDS = make_random_text(30, "question").split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, "Two words?"),
    (9, "Two words?"),
    (None, "nameless"),
    (1, None),
    (2, "..."),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def assert_report_matches_reference(spark, data_dir) -> None:
    expected = run_reference_query("benchmark_contamination", str(data_dir))
    assert any(expected["n_hit"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(data_dir)), expected)


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 100])
def test_finds_longest_matches_and_offsets(spark, max_block_bytes):
    rows = [
        (1, f"TWO, words: {'-'.join(QUESTION_WORDS[5:25])} end"),
        (2, " ".join(QUESTION_WORDS[:12])),
        (3, " ".join(QUESTION_WORDS[12:24])),
        (4, f"{make_random_text(247, 4)} {' '.join(QUESTION_WORDS[:13])}"),
        (5, f"{make_random_text(248, 5)} {' '.join(QUESTION_WORDS[:13])}"),
        (6, "nameless"),
    ]
    result = collect_by_id(
        find_contamination(
            make_documents(spark, rows),
            make_benchmark(spark),
            max_block_bytes=max_block_bytes,
        )
    )
    assert [tuple(match.values()) for match in result[1]["matches"]] == [
        ("10", 5, 2, 20),
        ("9", 0, 0, 2),
    ]
    assert {
        doc_id: (row["n_hit"], row["item_ids"], row["contaminated"])
        for doc_id, row in result.items()
    } == {
        1: (22, ["10", "9"], True),
        2: (0, [], False),
        3: (0, [], False),
        4: (13, ["10"], True),
        5: (13, ["10"], False),
        6: (1, [], True),
    }


def test_keeps_clean_edge_case_rows_and_handles_empty_input(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (30, "two " * 300_000),
    ]
    docs_df = make_documents(
        spark, [*clean_rows, (1, "two words"), (None, "two words " * 20_000)]
    )
    decontaminated_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert decontaminated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect(decontaminated_df)
    ) == Counter(clean_rows)
    assert (
        drop_contaminated(docs_df, make_benchmark(spark, [])).count()
        == len(clean_rows) + 2
    )
    assert (
        collect(find_contamination(make_documents(spark, []), make_benchmark(spark)))
        == []
    )


def test_report_matches_reference_with_small_vocabulary(spark, small_batches, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "É"], [6, 6, 3, 1], k=rng.randint(5, 60)))
        for _ in range(150)
    ]
    pq.write_table(
        pa.table({"doc_id": range(128), "text": texts[:120] + EDGE_CASE_TEXTS}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [*range(15)] * 2, "text": texts[120:]}),
        tmp_path / "benchmark.parquet",
    )
    assert_report_matches_reference(spark, tmp_path)


def test_report_matches_reference(spark, small_dir):
    assert_report_matches_reference(spark, small_dir)
