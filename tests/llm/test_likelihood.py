import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.lattice import END_TOKEN, Lattice, PieceVocabulary
from tallyhouse.llm.likelihood import fit_model, score_texts
from tallyhouse.llm.queries import lattice_likelihood
from tests.llm.corpus import EDGE_CASE_TEXTS, collect, make_documents, read_sample_rows

VOCABULARY = PieceVocabulary(
    {
        b" ": 3,
        b" a": 5,
        b"a": 4,
        b"b": 4,
        b"ab": 6,
        b"bab": 2,
        b"b a": 2,
        "é".encode(): 1,
    }
)


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def reference_probability(token: bytes, scores: np.ndarray) -> float:
    return sum(
        math.exp(scores[segmentation].sum())
        for segmentation in enumerate_segmentations(
            token if token == END_TOKEN else b" " + token
        )
    )


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_unigram_score(
    text: str | None, counts: Counter, total_tokens: int
) -> tuple:
    base_score = sum(
        math.log10((counts[token] + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
        for token in tokens(text)
    )
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        pytest.approx(base_score),
    )


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"ababab", b"b", b"a", "aéb東".encode(), END_TOKEN]
    counts = np.arange(1, 6)
    scores = VOCABULARY.scores
    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_marginals(scores) == pytest.approx(
        [math.log(reference_probability(word, scores)) for word in words]
    )

    expected_counts = np.zeros(len(scores))
    for word, count in zip(words, counts):
        for segmentation in enumerate_segmentations(
            word if word == END_TOKEN else b" " + word
        ):
            np.add.at(
                expected_counts,
                segmentation,
                count
                * math.exp(scores[segmentation].sum())
                / reference_probability(word, scores),
            )
    assert lattice.expected_uses(scores, counts) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    space_score, letter_score = (
        VOCABULARY.scores[VOCABULARY.pieces.index(piece)] for piece in (b" ", b"z")
    )
    marginals = Lattice(VOCABULARY, pa.array([b"z" * 70_000])).log_marginals(
        VOCABULARY.scores
    )
    assert marginals == pytest.approx([space_score + 70_000 * letter_score])


@pytest.mark.parametrize("max_common_words", [0, 3, 1000])
def test_edge_case_scores_are_independent_of_broadcast_size(spark, max_common_words):
    train_texts = ["ab ab ab AB bab", "a b ab\té", None, "x", "x"]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + train_texts),
        (None, "abab unseen ab"),
        (1, "ab"),
        (1, "ab"),
    ]
    model = fit_model(make_documents(spark, enumerate(train_texts)), VOCABULARY)
    result = collect(
        score_texts(
            make_documents(spark, rows), model, max_common_words=max_common_words
        )
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert len(result) == len(rows) and np.exp(model.scores).sum() == pytest.approx(1)
    for row in result:
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == reference_unigram_score(row["text"], counts, model.tokens)
        for column, scores in (
            ("score", model.scores),
            ("vocabulary_score", VOCABULARY.scores),
        ):
            assert row[column] == pytest.approx(
                sum(
                    math.log10(reference_probability(token, scores))
                    for token in tokens(row["text"])
                )
            )


def test_empty_training_set_falls_back_to_vocabulary_scores(spark):
    model = fit_model(make_documents(spark, []), VOCABULARY)
    (row,) = collect(score_texts(make_documents(spark, [(1, "ab " * 300_000)]), model))
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(row["vocabulary_score"]),
    )
    assert collect(score_texts(make_documents(spark, []), model)) == []


def test_report_matches_reference_and_improves_held_out_likelihood(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(small_dir)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total_tokens = counts.total()
    result = lattice_likelihood(spark, small_dir).collect()
    assert (
        len(result) == len(texts)
        and {row.doc_id for row in result if row.held_out} == held_out_ids
    )
    for row in result:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_unigram_score(
            texts[row.doc_id], counts, total_tokens
        )
        assert row.train_tokens == total_tokens
    held_out_rows = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.vocabulary_score for row in held_out_rows
    )
