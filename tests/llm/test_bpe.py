import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import Tokenizer, decode_token_ids, encode_texts
from tallyhouse.llm.queries import (
    BYTE_BPE_FILE,
    bpe_round_trip,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect, make_documents, read_sample_rows

FRAGMENTS = [
    *"ab s'1=.\n\t\xa0é東🙂",
    "'ll",
    "the",
    "ing",
    "  ",
    "<|endoftext|>",
    "<|end",
    "0000",
    "----",
]


def encode_to_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return np.frombuffer(tokenizer.encode(text), "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
)
def test_encode_matches_tokenizers_library(tokenizer, library_tokenizer, text):
    assert (
        encode_to_ids(tokenizer, text)
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "unit", ["a", "=", " ", "ab", "0", "東", "internationalisation"]
)
def test_encodes_very_long_pre_token(tokenizer, library_tokenizer, unit):
    assert (
        encode_to_ids(tokenizer, unit * 5001)
        == library_tokenizer.encode(unit * 5001).ids
    )


def test_token_unreachable_by_merges_is_not_emitted():
    spec = json.loads(
        Path(resolve_vocabulary_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )
    vocabulary = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    spec["model"] |= {
        "vocab": vocabulary | {"bc": 256, "ab": 257, "abc": 258},
        "merges": merges,
    }
    spec["added_tokens"] = []
    expected = tokenizers.Tokenizer.from_str(json.dumps(spec)).encode("abcabab").ids
    assert 258 not in expected and encode_to_ids(Tokenizer(spec), "abcabab") == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_tokenizers_library(tokenizer, library_tokenizer, ids):
    expected = library_tokenizer.decode(ids, skip_special_tokens=False)
    assert tokenizer.decode(
        pa.array([None, ids, [None, -1]], pa.list_(pa.int32()))
    ) == ["", expected, ""]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, tokenizer, small_batches):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, "long line " * 200_000),
    ]
    encoded_df = encode_texts(make_documents(spark, rows), tokenizer).withColumn(
        "decoded", decode_token_ids(spark, tokenizer)
    )
    assert [row["decoded"] for row in collect(encoded_df)] == [
        text or "" for _, text in rows
    ]
    assert collect(encode_texts(make_documents(spark, []), tokenizer)) == []


def test_report_matches_reference(spark, small_dir, library_tokenizer):
    expected = []
    for row in read_sample_rows(small_dir):
        ids = np.array(library_tokenizer.encode(row["text"]).ids, "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(bpe_round_trip(spark, small_dir).collect()) == sorted(expected)
