import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tallyhouse.llm.capture_index import index_captures, merge_sorted_runs
from tallyhouse.llm.queries import archive_round_trip
from tallyhouse.llm.urls import url_key
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import (
    collect,
    make_random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "fetched": pa.timestamp("us"),
}


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archives(spark, archive_dir, rows, **options):
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    write_archives(pages_df, str(archive_dir), captured_at=col("fetched"), **options)
    return read_archives(spark, str(archive_dir))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    order = list(merge_sorted_runs(keys, list(accumulate(map(len, runs), initial=0))))
    assert sorted(order) == list(range(len(keys))) and [
        keys[index] for index in order
    ] == sorted(keys)


def test_converts_urls_to_surt_keys(spark):
    expected = {
        "http://www.Example.org/a/?z=1&b#top": "org,example)/a?b&z=1",
        "https://user@m.example.org:443": "org,example,m)/",
        "example.org:8080/A": "org,example:8080)/a",
        None: ")/",
    }
    urls_df = table(spark, {"url": pa.string()}, [(url,) for url in expected])
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic URL and payload that attempt WARC header and record injection.
    injection_row = (
        7,
        "http://a.test/x y\r\nWARC-Type: revisit",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "same"),
        (5, "v", "same"),
        (None, "w", "same"),
        injection_row,
    ]
    rows += [
        (8, "twice", "twice"),
        (8, "twice", "twice"),
        (-9, "long", make_random_text(50_000, 0)),
    ]
    archive_dir = tmp_path / "the archives"
    records = resolve_revisits(
        round_trip_archives(spark, archive_dir, rows, archive_bytes=600)
    ).collect()

    revisit_targets = {1: 2, 3: 5, None: 5}
    assert Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in records
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            revisit_targets.get(page_id),
        )
        for page_id, _, html in rows
    )
    payloads = {
        page_id: None if page_id in revisit_targets else html.encode()
        for page_id, _, html in rows
    }
    for record in records:
        assert record.payload == payloads[record.page_id]
        gzip_member = (archive_dir / record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    records_df = round_trip_archives(
        spark, tmp_path / "archives", rows, min_revisit_bytes=4
    )
    assert [
        row.page_id for row in records_df.where("record_type = 'revisit'").collect()
    ] == [3]


def test_capture_index_is_sorted_across_shards(spark, tmp_path, small_batches):
    rng = random.Random(0)
    urls = [
        "http://www.hot.test/",
        "https://HOT.test#x",
        *(f"http://{name}.test/é" for name in "abcxyz"),
    ]
    timestamps = [
        datetime(2024, 3, 10, rng.randrange(3, 6), rng.randrange(60))
        for _ in range(400)
    ]
    rows = [
        (page_id, rng.choice(urls), str(page_id), timestamp)
        for page_id, timestamp in enumerate(timestamps)
    ]
    records_df = with_conflicting_columns(
        round_trip_archives(spark, tmp_path / "archives", rows, archive_bytes=20_000)
    )
    index = sorted(
        collect(index_captures(records_df, shard_captures=25)),
        key=lambda row: (row["shard"], row["position"]),
    )

    keys = [(row["url_key"], row["captured_at"]) for row in index]
    assert len(keys) == 400 and keys == sorted(keys)
    assert all(
        row["captured_at"] == timestamps[row["page_id"]].isoformat() + "Z"
        for row in index
    )
    hot_key_rows = [row for row in index if row["url_key"] == "test,hot)/"]
    assert [row["capture_number"] for row in hot_key_rows] == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert len({row["shard"] for row in hot_key_rows}) > 2


def test_truncated_archive_raises_error(spark, tmp_path):
    round_trip_archives(
        spark, tmp_path / "archives", [(1, "u", make_random_text(100, 0))]
    )
    (archive_path,) = (tmp_path / "archives").glob("*.warc.gz")
    # Deliberately truncate the archive.
    (tmp_path / "damaged.warc.gz").write_bytes(archive_path.read_bytes()[:200])
    with pytest.raises(PythonException, match="cut short"):
        read_archives(spark, str(tmp_path / "damaged.warc.gz")).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        resolve_revisits(
            index_captures(round_trip_archives(spark, tmp_path / "archives", []))
        ).collect()
        == []
    )


def test_report_matches_reference(spark, small_dir):
    pages = read_sample_rows(small_dir, "pages")
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    ]
    assert sorted(
        row[:3] for row in archive_round_trip(spark, small_dir).collect()
    ) == sorted(expected)
