"""Score documents by their likelihood under a subword unigram language model.

Text is tokenized by splitting on whitespace, lowercasing A-Z and appending an end token. Pieces never
cross token boundaries, so a text's marginal probability is the product of its tokens' marginals,
and the lattice only needs to be built once per distinct token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    zeroifnull,
)

from tallyhouse.llm.batches import (
    WordBatch,
    build_translation_table,
    limit_arrow_batch_size,
    sizes_to_offsets,
    apply_batch_udf,
    broadcast_value,
    split_words,
)
from tallyhouse.llm.lattice import END_TOKEN, Lattice, PieceVocabulary
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    store,
    stored,
    to_utf8_bytes,
)
from tallyhouse.operators.joins import lookup_join

MAX_COMMON_WORDS = 400_000

_WORD_SPLIT_TABLE = build_translation_table(string.whitespace.encode(), fold_case=True)
_MAX_COMMON_WORD_BYTES = 32
_SMOOTHING_COUNT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """The result of :func:`fit_model`: fitted piece scores and a (``word``, ``count``) frequency table."""

    vocabulary: PieceVocabulary
    scores: np.ndarray
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int


def fit_model(
    docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text", *, passes: int = 2
) -> LanguageModel:
    """Count the tokens in ``docs`` and fit piece scores by expectation-maximization, keeping the pieces fixed.

    Each of the ``passes`` reweights every piece by its expected count in the corpus, using the original
    vocabulary scores as a prior worth one pseudocount per piece. With zero passes or no documents, the
    original scores are retained. Null text is treated as empty, and duplicate rows are all counted.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    partial_counts = docs.select(to_utf8_bytes(text)).mapInArrow(
        _count_tokens, "word binary, count bigint"
    )
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct_tokens = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    vocabulary_bc = broadcast_value(spark, vocabulary)
    scores = vocabulary.scores
    for _ in range(passes):
        expected_df = word_counts.mapInArrow(
            partial(_compute_expected_counts, vocabulary_bc, scores),
            "piece bigint, uses double",
        )
        piece_counts = (
            expected_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = len(scores) * np.exp(vocabulary.scores)
        smoothed_counts[piece_counts["piece"].to_numpy()] += piece_counts[
            "uses"
        ].to_numpy()
        scores = np.log(smoothed_counts / smoothed_counts.sum())
    return LanguageModel(
        vocabulary, scores, word_counts, num_tokens, num_distinct_tokens
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    *,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add document-level log10 probabilities. Null or empty text is scored as just the end token.

    * ``score``: marginalized over all segmentations, using the fitted scores.
    * ``vocabulary_score``: the same, using the original vocabulary scores.
    * ``base_score``: a baseline from whole-token counts with add-0.5 smoothing.
    * ``n_tokens`` and ``n_known``: the total token count and the number of those seen in training.

    Counts for up to ``max_common_words`` short, frequent words are broadcast, which removes the hot
    keys from the lookup join for the remaining words.
    """
    return join_results(
        docs,
        fingerprint(text),
        _compute_scores(
            docs.select(to_utf8_bytes(text).alias("text")), model, max_common_words
        ),
    )


@stored
def _compute_scores(
    texts: DataFrame, model: LanguageModel, max_common_words: int
) -> DataFrame:
    spark = texts.sparkSession
    marginals = partial(
        _compute_log_marginals, broadcast_value(spark, model.vocabulary), model.scores
    )
    common_df = _select_common_words(model.word_counts, max_common_words)
    common_df = common_df.withColumn(
        "sums",
        apply_batch_udf(spark, marginals, "score double, own double", col("word")),
    )
    common_words_bc = broadcast_value(
        spark, common_df.select("word", "count", "sums.*").toArrow().combine_chunks()
    )

    schema = "n_tokens bigint, score double, vocabulary_score double, known bigint, gain double, rare array<binary>"
    doc_scores = apply_batch_udf(
        spark, partial(_score_batch, common_words_bc, marginals), schema, col("text")
    )
    doc_scores = texts.select(
        fingerprint("text").alias("key"), doc_scores.alias("sums")
    ).dropDuplicates(["key"])
    doc_scores = store(doc_scores.select("key", "sums.*"))

    # A token's gain is the log10 ratio of its smoothed probability to that of an unseen token.
    rare_df = lookup_join(
        doc_scores.select("key", explode("rare").alias("word")),
        model.word_counts,
        ["word"],
        "inner",
    )
    total_gain = F.sum(log10(1 + col("count") / _SMOOTHING_COUNT))
    rare_df = rare_df.groupBy("key").agg(
        count("*").alias("rare_known"), total_gain.alias("rare_gain")
    )
    unseen_log_prob = math.log10(
        _SMOOTHING_COUNT
        / (model.tokens + _SMOOTHING_COUNT * (model.distinct_tokens + 1))
    )
    return doc_scores.join(rare_df, "key", "left").select(
        "key",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (
            col("n_tokens") * unseen_log_prob + col("gain") + zeroifnull("rare_gain")
        ).alias("base_score"),
        "score",
        "vocabulary_score",
    )


def _select_common_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent short words, using a power-of-two count threshold."""
    short_words = word_counts.where(length("word") <= _MAX_COMMON_WORD_BYTES)
    magnitude = floor(log2("count")).alias("magnitude")
    for exponent, num_words in sorted(
        short_words.groupBy(magnitude).count().collect(), reverse=True
    ):
        limit -= num_words
        if limit < 0:
            return short_words.where(magnitude > exponent)
    return short_words


def _tokenize(texts: pa.Array) -> WordBatch:
    """Split texts into dictionary-encoded tokens, appending an end token to each text."""
    words = split_words(texts, _WORD_SPLIT_TABLE)
    encoded = words.values.dictionary_encode()
    indexes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(words.counts), len(encoded.dictionary)
    )
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
    return WordBatch(
        pa.DictionaryArray.from_arrays(indexes, dictionary), words.counts + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = _tokenize(batch.column(0)).values
        yield pa.record_batch(
            {"word": tokens.dictionary, "count": np.bincount(tokens.indices.to_numpy())}
        )


def _compute_expected_counts(
    vocabulary: Broadcast, scores: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(scores))
    for batch in batches:
        expected_counts += Lattice(vocabulary.value, batch["word"]).expected_uses(
            scores, batch["count"].to_numpy()
        )
    yield pa.record_batch(
        {
            "piece": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts > 0],
        }
    )


def _compute_log_marginals(
    vocabulary: Broadcast, scores: np.ndarray, words: pa.Array
) -> list[np.ndarray]:
    lattice = Lattice(vocabulary.value, words)
    return [
        lattice.log_marginals(weights) / math.log(10)
        for weights in (scores, vocabulary.value.scores)
    ]


def _score_batch(common_words: Broadcast, marginals: partial, texts: pa.Array) -> list:
    common_table: pa.Table = common_words.value
    tokens = _tokenize(texts)
    dictionary = tokens.values.dictionary
    indexes = tokens.values.indices.to_numpy()
    word_stats = common_table.drop_columns("word").take(
        pc.index_in(dictionary, common_table["word"])
    )
    counts = word_stats["count"].fill_null(0).to_numpy()
    is_rare = counts == 0

    scores = np.array(
        [word_stats[name].fill_null(0).to_numpy() for name in ("score", "own")]
    )
    scores[:, is_rare] = marginals(dictionary.filter(is_rare))
    rare_counts = tokens.totals(is_rare[indexes]).astype(np.int64)
    return [
        tokens.counts,
        *(tokens.totals(word_scores[indexes]) for word_scores in scores),
        tokens.counts - rare_counts,
        tokens.totals(np.log10(1 + counts / _SMOOTHING_COUNT)[indexes]),
        pa.ListArray.from_arrays(
            sizes_to_offsets(rare_counts), dictionary.take(indexes[is_rare[indexes]])
        ),
    ]
