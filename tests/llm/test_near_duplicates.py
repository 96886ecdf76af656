import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.alignment import banded_edit_distance
from tallyhouse.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    hash_words,
)
from tallyhouse.llm.union_find import compute_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect,
    brute_force_components,
    make_documents,
    jaccard,
    make_random_text,
    replace_random_words,
    table,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def shingles(words: list[str]) -> set:
    return set(zip(*(words[start:] for start in range(5))))


def alike(left: tuple, right: tuple) -> bool:
    (left_words, left_shingles), (right_words, right_shingles) = left, right
    return jaccard(left_shingles, right_shingles) >= 0.8 and 5 * levenshtein(
        left_words, right_words
    ) <= max(len(left_words), len(right_words))


def count_matching_buckets(minhash: OrderMinHash, left: str, right: str) -> int:
    return int(
        (
            minhash.buckets(hash_words(left.encode()))
            == minhash.buckets(hash_words(right.encode()))
        ).sum()
    )


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_edit_distance_matches_levenshtein(left, right, max_distance):
    distance = levenshtein(left, right)
    assert banded_edit_distance(
        np.array(left, int), np.array(right, int), max_distance
    ) == (None if distance > max_distance else distance)


def test_sketches_collide_at_similarity_threshold_and_are_order_sensitive():
    texts = [make_random_text(184, seed) for seed in range(200)]
    assert all(
        count_matching_buckets(
            OrderMinHash(), text, replace_random_words(text, 4, text)
        )
        for text in texts
    )
    minhash = OrderMinHash(sketches=200)
    ordered_text = " ".join(texts[:8])
    assert count_matching_buckets(minhash, ordered_text, " ".join(texts[7::-1])) < 10
    assert (
        count_matching_buckets(
            minhash, ordered_text, replace_random_words(ordered_text, 6, 0)
        )
        > 150
    )
    assert count_matching_buckets(minhash, "a b c " * 10, "a b c " * 1000) < 40


def test_clusters_match_brute_force(spark, at_scale):
    original = make_random_text(100, "original")
    passage = make_random_text(75, "passage")
    texts = [replace_random_words(original, i % 4, i) for i in range(60)]
    texts += [f"{make_random_text(25, i)} {passage}" for i in range(40)]
    texts += [
        replace_random_words(texts[70], 1, "inside a crowd"),
        make_random_text(100, "chain"),
    ]
    for step in range(15):
        texts.append(replace_random_words(texts[-1], 2, step))
    texts += [
        f"{make_random_text(90, 'first')} {make_random_text(90, 'second')}",
        f"{make_random_text(90, 'second')} {make_random_text(90, 'first')}",
    ]
    random.Random(0).shuffle(texts)

    expected = brute_force_components(
        [(text.split(), shingles(text.split())) for text in texts], alike
    )
    result = collect_by_id(
        find_near_duplicates(
            make_documents(spark, enumerate(texts)), OrderMinHash(tile_members=6)
        )
    )
    assert [result[doc_id]["class_id"] for doc_id in range(len(texts))] == expected
    assert all(
        row["class_size"] == expected.count(row["class_id"]) for row in result.values()
    )


def test_keeps_one_row_per_cluster(spark):
    long_text = make_random_text(40_000, "long")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "X!"),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (20, "same id"),
    ]
    rows += [(31, long_text), (30, replace_random_words(long_text, 300, 0))]
    retained_ids = Counter(
        row["doc_id"]
        for row in collect(drop_near_duplicates(make_documents(spark, rows)))
    )
    assert retained_ids == Counter([0, 4, 5, 6, 7, None, 20, 20, 30])
    assert collect(find_near_duplicates(make_documents(spark, []))) == []


def test_union_find_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7777, 7777),
        (999, 500),
    ]
    roots = compute_roots(
        table(spark, {"left": pa.int64(), "right": pa.int64()}, edges)
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
