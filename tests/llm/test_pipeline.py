import pyarrow as pa
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    make_documents,
    make_random_text,
    replace_random_words,
    table,
)


def run(spark, folder, rows):
    docs_df = make_documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "kept": lit("mine")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = table(
        spark,
        {"item_id": pa.int64(), "text": pa.string()},
        [(1, make_random_text(20, "question"))],
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.columns == [*docs_df.columns, "token_ids", "n_tokens", "lossless"]
    return collect(result_df)


def test_applies_all_stages(spark, tmp_path, library_tokenizer):
    clean_texts = {
        doc_id: make_random_text(80, doc_id) for doc_id in (*range(100, 110), None)
    }
    rows = [
        (doc_id, f"Accept our cookies\n{text}", "site")
        for doc_id, text in clean_texts.items()
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), rows[0], (200, "spam " * 100)]
    rows += [
        (
            201,
            f"{replace_random_words(clean_texts[101], 1, 0)}\n{make_random_text(60, 'own')}",
        ),
        (202, clean_texts[102]),
    ]
    rows += [
        (203, clean_texts[103].replace(" ", "\n", 40)),
        (204, f"{make_random_text(60, 'leak')} {make_random_text(20, 'question')}"),
    ]

    result = run(spark, tmp_path, rows)
    assert len(result) == len(clean_texts) + 1
    assert {row["doc_id"]: row["text"] for row in result} == clean_texts | {
        201: make_random_text(60, "own")
    }
    for row in result:
        assert row["token_ids"] == library_tokenizer.encode(row["text"]).ids
        assert (row["n_chars"], row["kept"], row["lossless"]) == (
            len(row["text"]),
            "mine",
            True,
        )


def test_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
