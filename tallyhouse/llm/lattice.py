"""Subword segmentation lattices for computing the marginal probabilities of words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallyhouse.llm.batches import flatten_to_bytes

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = b"\n"

_WORD_START_MARKER = "▁"


class PieceVocabulary:
    """A vocabulary of subword pieces (as bytes), with their natural log probabilities in ``scores``.

    A space marks the start of a word. Single bytes missing from ``weights`` get the minimum weight,
    so that every word can be segmented.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        self.pieces = list(weights)
        self.sizes = np.array([len(piece) for piece in weights])
        self.scores = np.log(np.array(list(weights.values())) / sum(weights.values()))

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = defaultdict(float)
        for piece_id, weight in zip(
            piece_ids, 1 / ranks if np.all(scores == scores.round()) else np.exp(scores)
        ):
            weights[
                model.id_to_piece(piece_id).replace(_WORD_START_MARKER, " ").encode()
            ] += weight
        return cls(weights)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds the ids of all pieces in bytes decoded as Latin-1."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(self.pieces):
            automaton.add_word(piece.decode("latin-1"), piece_id)
        automaton.make_automaton()
        return automaton


class Lattice:
    """Segmentation lattices for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        prefixed_words = pc.if_else(
            pc.equal(words, END_TOKEN),
            words,
            pc.binary_join_element_wise(b" ", words, b""),
        )
        data, offsets = flatten_to_bytes(prefixed_words)
        matches = np.fromiter(
            chain.from_iterable(vocabulary.automaton.iter(data.decode("latin-1"))),
            np.int32,
        )
        ends, piece_ids = matches[::2] + 1, matches[1::2]
        word_indexes = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )[ends - 1]
        depths = ends - offsets[word_indexes]
        within_word = np.flatnonzero(vocabulary.sizes[piece_ids] <= depths)
        edges = within_word[
            np.argsort(
                depths[within_word].astype(np.min_scalar_type(depths.max(initial=0))),
                kind="stable",
            )
        ]

        self._pieces = piece_ids[edges]
        self._owners = word_indexes[edges]
        self._targets = ends[edges] + self._owners
        self._sources = self._targets - vocabulary.sizes[self._pieces]
        self._first_nodes = offsets[:-1] + np.arange(len(words))
        self._last_nodes = offsets[1:] + np.arange(len(words))
        self._node_count = len(data) + len(words)
        # Each step processes, across all words, the edges that end at the same offset within their word.
        step_bounds = [*np.flatnonzero(np.diff(depths[edges], prepend=0)), len(edges)]
        self._steps = [
            slice(start, end) for start, end in zip(step_bounds, step_bounds[1:])
        ]

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return self._forward(scores[self._pieces])[self._last_nodes]

    def expected_uses(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using the forward-backward algorithm."""
        weights = scores[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._sweep(
            self._last_nodes, self._targets, self._sources, weights, self._steps[::-1]
        )
        log_posteriors = (
            log_alpha[self._sources]
            + weights
            + log_beta[self._targets]
            - log_alpha[self._last_nodes][self._owners]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posteriors) * word_counts[self._owners],
            minlength=len(scores),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._first_nodes, self._sources, self._targets, weights, self._steps
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_probs = np.full(self._node_count, -np.inf)
        log_probs[start_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_probs, targets[step], log_probs[sources[step]] + weights[step]
            )
        return log_probs
