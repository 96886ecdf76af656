"""Incremental token counting that applies edits without re-tokenizing whole documents.

Each document stores a segment tree. Its leaves are short runs of whole pre-tokens, and every node
holds the character and token counts of its subtree. An edit finds the affected leaves, re-tokenizes
them, and updates the sums in their ancestors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import apply_batch_udf, get_or_create_broadcast
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.segment_tree import SegmentTree
from tallyhouse.llm.tables import extend, to_utf8_bytes

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"


class IncrementalTokenCounter:
    """Builds and updates per-document segment trees."""

    def __init__(self, tokenizer: Tokenizer, leaf_chars: int):
        self._tokenizer = tokenizer
        # A pre-token always ends where whitespace begins or letters end, regardless of the wider context.
        # Never start a leaf on a non-initial character of an added token, so added tokens are never split.
        added_token_chars = regex.escape(
            "".join(token[1:] for token in tokenizer.added_tokens)
        )
        boundary = r"(?:(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L}))" + (
            f"(?![{added_token_chars}])" if added_token_chars else ""
        )
        self._leaf = regex.compile(rf".{{{leaf_chars},}}?{boundary}|.+", regex.DOTALL)

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.of(self._leaves(text))

    def edit(
        self, text: str, tree: SegmentTree, start: int, length: int, replacement: str
    ) -> tuple[str, int]:
        """Replace a span and update ``tree`` in place. Return the new text and the number of characters re-tokenized."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        # A boundary depends on one character on each side, so include both characters adjacent to the edit.
        first_leaf, left, _ = tree.leaf_at(max(start - 1, 0))
        last_leaf, _, right = tree.leaf_at(max(min(end, len(text) - 1), 0))
        region = text[left:start] + replacement + text[end:right]
        tree.replace(first_leaf, last_leaf, self._leaves(region))
        return text[:left] + region + text[right:], len(region)

    def _leaves(self, text: str) -> list[tuple[int, int]]:
        return [
            (len(segment), self._tokenizer.count(segment))
            for segment in self._leaf.findall(text)
        ]


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", *, leaf_chars: int = 128
) -> DataFrame:
    """Add ``n_tokens`` and a ``token_tree`` to persist with the text. Null and empty texts have zero tokens.

    A leaf ends at the first guaranteed pre-token boundary after ``leaf_chars`` characters.
    """

    def build_tree(
        counter: IncrementalTokenCounter, text_bytes: bytes
    ) -> tuple[int, bytes]:
        tree = counter.build(text_bytes.decode(errors="replace"))
        return tree.total_tokens, tree.to_bytes()

    return _apply_token_counter(
        docs,
        tokenizer,
        leaf_chars,
        build_tree,
        "n_tokens bigint, token_tree binary",
        to_utf8_bytes(text),
    )


def apply_edits(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    edits: str = "edits",
    *,
    leaf_chars: int = 128,
) -> DataFrame:
    """Apply each document's ``edits`` and update its text, ``token_tree`` and ``n_tokens``.

    ``docs`` is the output of :func:`count_tokens` or of a previous call. An edit replaces ``length`` code
    points at ``start``, a 0-based offset into the text after all preceding edits. Spans are clamped to
    the text. A null list, edit or start is a no-op; a null length is 0; a null replacement or text is
    treated as empty; a null tree is rebuilt. ``n_recounted`` is the number of characters re-tokenized.
    """

    def update_document(
        counter: IncrementalTokenCounter,
        text_bytes: bytes,
        tree_bytes: bytes | None,
        doc_edits: Sequence[Mapping] | None,
    ) -> tuple:
        current_text = text_bytes.decode(errors="replace")
        tree, n_recounted = (
            (SegmentTree.from_bytes(tree_bytes), 0)
            if tree_bytes
            else (counter.build(current_text), len(current_text))
        )
        for edit in doc_edits or ():
            if edit and edit["start"] is not None:
                span = edit["start"], edit["length"] or 0
                current_text, encoded_chars = counter.edit(
                    current_text, tree, *span, edit["replacement"] or ""
                )
                n_recounted += encoded_chars
        return current_text, tree.total_tokens, tree.to_bytes(), n_recounted

    schema = f"`{text}` string, n_tokens bigint, token_tree binary, n_recounted bigint"
    return _apply_token_counter(
        docs,
        tokenizer,
        leaf_chars,
        update_document,
        schema,
        to_utf8_bytes(text),
        col("token_tree"),
        col(edits),
    )


def _apply_token_counter(
    docs: DataFrame,
    tokenizer: Tokenizer,
    leaf_chars: int,
    row_fn: Callable,
    schema: str,
    *inputs: Column,
) -> DataFrame:
    broadcast_tokenizer = get_or_create_broadcast(docs.sparkSession, tokenizer)

    def process_batch(*columns: pa.Array) -> list[tuple]:
        process_row = partial(
            row_fn, IncrementalTokenCounter(broadcast_tokenizer.value, leaf_chars)
        )
        return list(zip(*map(process_row, *(column.to_pylist() for column in columns))))

    return extend(
        docs, apply_batch_udf(docs.sparkSession, process_batch, schema, *inputs)
    )
