"""Byte-level BPE with a linear-time backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of its
own bytes. The encoder therefore never replays the merges. It takes the longest matching token, checks
that it is compatible with the previous token, and backtracks to shorter tokens if it is not.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.batches import sizes_to_offsets, apply_batch_udf, broadcast_value
from tallyhouse.llm.tables import extend, to_utf8_bytes

# Pre-tokenization regex for byte-level vocabularies. Tokens never cross pre-token boundaries.
_PRE_TOKEN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_FULL_UNICODE_PATTERN = regex.compile(
    _PRE_TOKEN_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}", S=r"\s")
)

ID_BYTES = 4

_MAX_CACHE_ENTRIES = 250_000
_MAX_COUNT_CACHE_ENTRIES = 1_000_000
_MAX_CACHE_KEY_LENGTH = 32


class _BoundedCache(dict):
    """Memoizes a function's results for short keys. The cache is cleared when it is full."""

    def __init__(self, compute: Callable, max_entries: int = _MAX_CACHE_ENTRIES):
        self._compute = compute
        self._entries = max_entries

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= self._entries:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Tokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    Internally, tokens are indexed by rank: the 256 bytes, then the merges in order. Bytes are stored as Latin-1 text.
    """

    def __init__(self, spec: Mapping):
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        ranks = {symbol: byte for byte, symbol in enumerate(_build_byte_symbols())}
        self._spellings = [chr(byte) for byte in range(256)]
        self._halves: list[tuple[int, int] | None] = [None] * 256
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge {merge!r} does not make a new token of two earlier ones"
                )
            ranks[left + right] = len(ranks)
            self._halves.append((ranks[left], ranks[right]))
            self._spellings.append(
                self._spellings[ranks[left]] + self._spellings[ranks[right]]
            )
        self._merges = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        self._ids = [vocabulary[token] for token in ranks]
        self.added_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

    def __getstate__(self) -> dict:
        """Exclude cached properties from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in vars(Tokenizer)
        }

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: str) -> bytes:
        """Encode text as token ids packed as little-endian 32-bit integers. Added tokens map directly to their ids."""
        parts = self._around_added_tokens(text)
        encode_pre_token = self._encoded_pre_tokens.__getitem__
        parts[::2] = [
            b"".join(map(encode_pre_token, self._pre_tokens(part)))
            for part in parts[::2]
        ]
        parts[1::2] = [
            struct.pack("<I", self.added_tokens[part]) for part in parts[1::2]
        ]
        return b"".join(parts)

    def count(self, text: str) -> int:
        """Return the number of token ids that :meth:`encode` would produce."""
        parts = self._around_added_tokens(text)
        count_tokens = self._counted_pre_tokens.__getitem__
        return len(parts) // 2 + sum(
            sum(map(count_tokens, self._pre_tokens(part))) for part in parts[::2]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self._offset_table) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self._offset_table.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    @cached_property
    def _offset_table(self) -> pa.BinaryArray:
        """The bytes of all tokens in one buffer, indexed by token id, with a trailing empty entry."""
        bytes_by_id = {
            token_id: token.encode("latin-1")
            for token_id, token in zip(self._ids, self._spellings)
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added_tokens.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        return regex.compile(
            f"({'|'.join(map(regex.escape, sorted(self.added_tokens, key=len, reverse=True)))})"
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """An Aho-Corasick automaton over all tokens reachable by merging. Matches yield ``(rank, length)``."""
        automaton = ahocorasick.Automaton()
        reachable = set()
        for rank, (token, pair) in enumerate(zip(self._spellings, self._halves)):
            if (
                not pair
                or reachable.issuperset(pair)
                and self._stay_apart(pair, until=rank)
            ):
                reachable.add(rank)
                automaton.add_word(token, (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _next_shorter(self) -> list[int | None]:
        """For each token, the rank of its longest proper prefix that is a reachable token, or None."""
        trie = self._automaton
        prefix_groups = (
            (token[:size] for size in range(len(token) - 1, 0, -1))
            for token in self._spellings
        )
        return [
            next((trie.get(prefix)[0] for prefix in group if prefix in trie), None)
            for group in prefix_groups
        ]

    @cached_property
    def _compatible_pairs(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)

    @cached_property
    def _encoded_pre_tokens(self) -> _BoundedCache:
        return _BoundedCache(self._backtrack)

    @cached_property
    def _counted_pre_tokens(self) -> _BoundedCache:
        return _BoundedCache(
            lambda pre_token: len(self._backtrack(pre_token)) // ID_BYTES,
            _MAX_COUNT_CACHE_ENTRIES,
        )

    @cached_property
    def _basic_plane_pattern(self) -> re.Pattern:
        """The pre-tokenization pattern for the faster ``re`` module, with Unicode classes expanded up to U+FFFF."""
        bmp_chars = "".join(map(chr, range(0x10000)))
        letters, digits, spaces = (
            "".join(
                f"{re.escape(run[0])}-{re.escape(run[-1])}"
                for run in regex.findall(f"{char_class}+", bmp_chars)
            )
            for char_class in (r"\p{L}", r"\p{N}", r"\s")
        )
        return re.compile(_PRE_TOKEN_TEMPLATE.format(L=letters, N=digits, S=spaces))

    def _pre_tokens(self, text: str) -> list[str]:
        in_basic_plane = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(
            text
        )
        return (
            self._basic_plane_pattern if in_basic_plane else _FULL_UNICODE_PATTERN
        ).findall(text)

    def _around_added_tokens(self, text: str) -> list[str]:
        """Split text into alternating plain-text segments and added tokens."""
        return (
            self._added_pattern.split(text)
            if any(token in text for token in self.added_tokens)
            else [text]
        )

    def _stay_apart(self, pair: tuple[int, int], until: float = math.inf) -> bool:
        """Return whether no merge with a rank below ``until`` crosses the boundary between two tokens.

        Undoes the tokens' own merges in reverse order. On equal ranks, the left merge was applied first.
        """
        left, right = pair
        while self._merges.get((left, right), math.inf) >= until:
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]
        return False

    def _backtrack(self, pre_token: str) -> bytes:
        data = pre_token.encode().decode("latin-1")
        longest_match = [0] * len(data)
        for last_index, (rank, size) in self._automaton.iter(data):
            longest_match[last_index + 1 - size] = rank

        # Only one sequence of compatible tokens reaches any position, so dead ends never need to be retried.
        token_strings = self._spellings
        is_compatible = self._compatible_pairs
        next_shorter = self._next_shorter
        tokens, dead_ends = [], set()
        start, token = 0, longest_match[0]
        while True:
            end = start + len(token_strings[token])
            if end not in dead_ends and (
                not tokens or is_compatible[tokens[-1], token]
            ):
                tokens.append(token)
                if end == len(data):
                    return struct.pack(
                        f"<{len(tokens)}I", *map(self._ids.__getitem__, tokens)
                    )
                start, token = end, longest_match[end]
            elif next_shorter[token] is not None:
                token = next_shorter[token]
            else:
                dead_ends.add(start)
                token = tokens.pop()
                start -= len(token_strings[token])


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each full text, without a shuffle. Null and empty texts produce an empty array."""
    tokenizer_bc = broadcast_value(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> list[pa.Array]:
        packed_ids = [
            tokenizer_bc.value.encode(data.decode(errors="replace"))
            for data in texts.to_pylist()
        ]
        offsets = sizes_to_offsets([len(ids) // ID_BYTES for ids in packed_ids])
        return [
            pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), "<i4")
            )
        ]

    return extend(
        docs,
        apply_batch_udf(
            docs.sparkSession, encode, "token_ids array<int>", to_utf8_bytes(text_col)
        ),
    )


def decode_token_ids(
    spark: SparkSession, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to an empty string."""
    tokenizer_bc = broadcast_value(spark, tokenizer)
    return apply_batch_udf(
        spark, lambda ids: [tokenizer_bc.value.decode(ids)], "text string", col(ids_col)
    )["text"]


def _build_byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol. Visible Latin-1 characters map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    return [
        symbol if symbol.isprintable() and symbol != " " else next(substitutes)
        for symbol in map(chr, range(256))
    ]


def _validate_byte_level_spec(spec: Mapping) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, dropout or word marks is supported"
        )
