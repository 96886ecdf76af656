"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes the session, the previous stage's output, and the data directory. Every stage except
the last preserves its input schema and keeps ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from tallyhouse.llm.bpe import Tokenizer, decode_token_ids, encode_texts
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_duplicate_lines
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import apply_quality_rules
from tallyhouse.llm.queries import (
    BYTE_BPE_FILE,
    read_corpus_table,
    resolve_vocabulary_path,
)
from tallyhouse.llm.tables import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or over-stripped documents. Null text counts as short."""
    return _refresh_char_count(
        apply_quality_rules(_select_inputs_with_row(docs, "source")).where("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per group of similar lines, and drop documents that become blank as a result."""
    deduped_df = drop_duplicate_lines(_select_inputs_with_row(docs, "doc_id"))
    return _refresh_char_count(
        deduped_df.where((col("n_lines_removed") == 0) | col("text").rlike(r"\S"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Identical rows form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Null and empty texts have no tokens."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_BPE_FILE))
    is_lossless = decode_token_ids(spark, tokenizer) == coalesce("text", lit(""))
    tokenized_df = encode_texts(docs, tokenizer).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )
    return tokenized_df.withColumn("lossless", is_lossless)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage)(spark, docs, sf_dir)
    return docs


def _select_inputs_with_row(docs: DataFrame, input_col: str) -> DataFrame:
    """Select an operator's inputs plus the original row as a struct, so output columns can't overwrite it."""
    return docs.select("text", input_col, struct("*").alias("row"))


def _refresh_char_count(df: DataFrame) -> DataFrame:
    docs = df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
