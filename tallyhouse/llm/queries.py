"""One report query per operator, over the ``documents``, ``pages`` and ``benchmark`` tables in a data directory."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from tallyhouse.llm.batches import apply_batch_udf
from tallyhouse.llm.bpe import Tokenizer, decode_token_ids, encode_texts
from tallyhouse.llm.capture_index import index_captures
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.lattice import PieceVocabulary
from tallyhouse.llm.likelihood import fit_model, score_texts
from tallyhouse.llm.line_dedup import drop_duplicate_lines
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import METRIC_COLUMNS, apply_quality_rules
from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.style_tree import extract_main_text
from tallyhouse.llm.tables import to_utf8_bytes
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.scratch import new_scoped_temp_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return encode_texts(read_corpus_table(spark, data_dir), tokenizer).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        apply_batch_udf(spark, _digest_ids, "digest string", col("token_ids"))[
            "digest"
        ].alias("ids_sha256"),
        sha2(decode_token_ids(spark, tokenizer), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using ``source`` as the host."""
    results = apply_quality_rules(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_lines_removed", "depleted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the class representative."""
    docs = find_near_duplicates(read_corpus_table(spark, data_dir))
    return docs.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id <=> class_id AS kept"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record with its capture index fields."""
    archive_dir = new_scoped_temp_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(
        index_captures(read_archives(spark, archive_dir, payloads=False))
    )
    storage_columns = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.select(
        "page_id", *storage_columns, "url_key", "captured_at", "capture_number"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated 400-byte substrings, and a digest of the remaining bytes."""
    n_bytes = length(to_utf8_bytes("text")).cast("bigint")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a summary of the matched items, and its longest match in words."""
    docs = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a model trained without the 20% ``held_out`` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    vocabulary = PieceVocabulary.from_file(
        resolve_vocabulary_path(PIECES_FILE, tokenizer_dir)
    )
    model = fit_model(docs.where(~col("held_out")), vocabulary)
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "vocabulary_score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with the site template removed."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _digest_ids(id_lists: pa.ListArray) -> list[list[str]]:
    return [
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
    ]
