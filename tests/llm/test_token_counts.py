from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from tallyhouse.llm.segment_tree import SegmentTree
from tallyhouse.llm.token_counts import (
    EDITS_TYPE,
    IncrementalTokenCounter,
    apply_edits,
    count_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect, make_documents, make_random_text

TEXTS = st.lists(
    st.sampled_from(
        [*"ab l'1.\n東|>", "'ll", "the ", "  ", "<|endoftext|>", "<|endoftext"]
    )
).map("".join)
EDITS = st.lists(st.tuples(st.integers(0, 60), st.integers(0, 20), TEXTS), max_size=8)


def with_edits(docs_df, edits_expr: str):
    return docs_df.withColumn("edits", expr(edits_expr).cast(EDITS_TYPE))


@settings(max_examples=400, deadline=None)
@given(TEXTS, EDITS, st.integers(1, 6))
def test_incremental_count_matches_full_recount(
    tokenizer, library_tokenizer, text, edits, leaf_chars
):
    counter = IncrementalTokenCounter(tokenizer, leaf_chars)
    tree = counter.build(text)
    for start, length, replacement in edits:
        expected = text[:start] + replacement + text[start + length :]
        tree = SegmentTree.from_bytes(tree.to_bytes())
        text, _ = counter.edit(text, tree, start, length, replacement)
        assert text == expected
        assert tree.total_tokens == len(library_tokenizer.encode(text).ids)


def test_consecutive_inserts_keep_reencoding_bounded(tokenizer):
    counter = IncrementalTokenCounter(tokenizer, 32)
    text = make_random_text(2000, 1)
    tree = counter.build(text)
    for step in range(600):
        text, reencoded_size = counter.edit(text, tree, 5000 + 5 * step, 0, "word ")
        assert reencoded_size < 120
    assert tree.total_tokens == tokenizer.count(text)


def test_applies_edits_to_persisted_trees(spark, tokenizer, tmp_path):
    text = make_random_text(30_000, 2)
    count_tokens(make_documents(spark, [(1, text)]), tokenizer).write.parquet(
        str(tmp_path / "counted")
    )
    edited_df = apply_edits(
        with_edits(
            spark.read.parquet(str(tmp_path / "counted")), "array((9, 3, 'new'))"
        ),
        tokenizer,
    )
    (row,) = collect(
        apply_edits(with_edits(edited_df, "array((90000, 500, ''))"), tokenizer)
    )
    assert row["text"] == text[:9] + "new" + text[12:90_000] + text[90_500:]
    assert row["n_tokens"] == tokenizer.count(row["text"])
    assert row["n_recounted"] < 300


def test_handles_edge_case_rows_and_edits(spark, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "twice"), (1, "twice")]
    counted_df = count_tokens(make_documents(spark, rows), tokenizer)
    counted_df = counted_df.withColumn(
        "token_tree", when(col("doc_id") != 6, col("token_tree"))
    )
    edits_expr = "if(doc_id = 7, NULL, array(NULL, (NULL, 1, 'x'), (-5, NULL, '<'), (999, 9, '>'), (0, -1, NULL)))"
    result = collect(apply_edits(with_edits(counted_df, edits_expr), tokenizer))
    assert [row["text"] for row in result] == [
        text if doc_id == 7 else f"<{text or ''}>" for doc_id, text in rows
    ]
    assert all(row["n_tokens"] == tokenizer.count(row["text"]) for row in result)
    assert (
        collect(
            apply_edits(
                with_edits(
                    count_tokens(make_documents(spark, []), tokenizer), edits_expr
                ),
                tokenizer,
            )
        )
        == []
    )
