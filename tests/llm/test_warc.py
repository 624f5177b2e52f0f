import base64
import gzip
import hashlib
import json
import random
from collections import Counter
from datetime import timedelta
from itertools import chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import sort_rows, read_rows, table
from tests.support import setting, utc
from tillflow.llm import queries
from tillflow.llm.capture_index import (
    with_capture_history,
    merge_index,
    merge_runs,
    url_key,
    write_index,
)
from tillflow.llm.warc import (
    parse_record,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGES_SCHEMA = "page_id bigint, url string, html string, at timestamp"
NOON = utc(2024, 5, 1, 12)
# Synthetic page content that mimics the end of one WARC record and the start of another.
FAKE_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path):
    pages = [
        (4, "http://a.example/x", FAKE_WARC_RECORD, NOON),
        (2, "http://b.example/a b\r\nWARC-Type: x", FAKE_WARC_RECORD, NOON),
        (2, "http://b.example/a b\r\nWARC-Type: x", FAKE_WARC_RECORD, NOON),
        (None, "http://c.example/ü", FAKE_WARC_RECORD, NOON),
        (7, None, None, None),
        (8, "", "", NOON),
        (9, "http://d.example/", "long " * 3_500_000, NOON),
    ]
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        write_archives(
            table(spark, PAGES_SCHEMA, pages, ["payload", "content", "first"]),
            tmp_path / "out",
            "at",
        )
    records_df = resolve_revisits(read_archives(spark, tmp_path / "out"))
    rows = records_df.withColumn("captured_at", F.unix_seconds("captured_at")).collect()
    noon_epoch = int(NOON.timestamp())
    assert Counter(
        (row.page_id, row.record_type, row.refers_to, row.url, row.captured_at)
        for row in rows
    ) == {
        (4, "revisit", 2, "http://a.example/x", noon_epoch): 1,
        (
            2,
            "response",
            None,
            "http://b.example/a%20b%0D%0AWARC-Type:%20x",
            noon_epoch,
        ): 2,
        (None, "revisit", 2, "http://c.example/ü", noon_epoch): 1,
        (7, "response", None, "about:blank", 0): 1,
        (8, "revisit", 7, "about:blank", noon_epoch): 1,
        (9, "response", None, "http://d.example/", noon_epoch): 1,
    }
    html_by_id = {page_id: html or "" for page_id, _, html, _ in pages}
    for row in rows:
        payload = html_by_id[row.page_id].encode()
        assert (row.payload, row.payload_bytes, row.payload_digest) == (
            payload,
            len(payload),
            digest(html_by_id[row.page_id]),
        )
        record_bytes = gzip.decompress(
            (tmp_path / "out" / row.archive).read_bytes()[row.offset :][: row.length]
        )
        assert record_bytes.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_small_payloads_are_not_deduplicated_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = [
        (i, "http://a.example/", html, NOON)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, pages).coalesce(1),
        tmp_path / "out",
        "at",
        min_revisit_bytes=3,
    )
    revisits_df = read_archives(spark, tmp_path / "out").filter(
        "record_type = 'revisit'"
    )
    assert [row.page_id for row in revisits_df.collect()] == [3]
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "short.warc.gz").write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="short.warc.gz is damaged"):
        read_archives(spark, tmp_path / "cut").collect()


def test_large_partition_is_split_into_size_limited_archives(spark, tmp_path):
    rng = random.Random(3)
    pages = [
        (i, "http://a.example/", rng.randbytes(rng.randrange(900)).hex(), NOON)
        for i in range(500)
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, pages).coalesce(1),
        tmp_path / "out",
        "at",
        archive_bytes=100_000,
    )
    sizes = [archive.stat().st_size for archive in (tmp_path / "out").glob("*.warc.gz")]
    assert len(sizes) > 3 and 50_000 < max(sizes) <= 100_000
    records = resolve_revisits(read_archives(spark, tmp_path / "out")).collect()
    assert sorted((row.page_id, row.payload.decode()) for row in records) == [
        page[::2] for page in pages
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_captures(spark, tmp_path).collect() == []


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://me@blog.example.org:80": "org,example,blog)/",
        "http://example.org:8080/#?x": "org,example:8080)/",
        "about:blank": "about:blank",
        None: "",
    }
    assert (
        dict(
            table(spark, "url string", zip(expected_keys))
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_index_is_globally_sorted_and_hot_key_history_spans_ranges(spark):
    rng = random.Random(4)
    urls = [
        None,
        *(f"http://h{i % 7}.example/{'p' * (i // 7)}" for i in range(30)),
        *["http://hot.example/"] * 15,
    ]
    timestamps = [
        None,
        utc(1960, 1, 1),
        *(NOON + timedelta(hours=i) for i in range(40)),
    ]
    captures = [(str(i), rng.choice(urls), rng.choice(timestamps)) for i in range(900)]
    captures += [captures[0]] * 100
    captures_df = table(
        spark,
        "record_id string, url string, captured_at timestamp",
        captures,
        ["key", "position"],
    )
    rows = (
        with_capture_history(merge_index(captures_df, range_rows=40))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1_000))
    assert Counter(row.record_id for row in rows) == Counter(
        capture[0] for capture in captures
    )
    sort_keys = [
        (row.url_key, row.captured_at is not None, row.captured_at or 0) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    running_counts = Counter()
    totals = Counter(row.url_key for row in rows)
    for row in rows:
        running_counts[row.url_key] += 1
        assert (row.capture_no, row.n_captures, row.key) == (
            running_counts[row.url_key],
            totals[row.url_key],
            "nonsense",
        )


def test_index_files_are_sorted_and_point_to_matching_records(spark, tmp_path):
    pages = [
        (i, f"http://h{i % 3}.example/", f"page {i % 4}", NOON - timedelta(days=i))
        for i in range(30)
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, [*pages, (30, None, None, None)]),
        tmp_path / "out",
        "at",
    )
    index_df = merge_index(read_archives(spark, tmp_path / "out", payloads=False))
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.session.timeZone", "+09:00"
    ):
        write_index(index_df, tmp_path / "index")
    files = sorted((tmp_path / "index").glob("part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert len(files) > 1 and len(lines) == 31 and lines == sorted(lines)
    assert lines[10].startswith("example,h0)/ 20240501120000 ")
    for entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
        gzip_member = (tmp_path / "out" / entry["filename"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        record = parse_record(gzip.decompress(gzip_member))
        assert (record["url"], record["payload_digest"]) == (
            entry["url"],
            entry["digest"],
        )


def test_sample_pages_round_trip_through_archives(spark, corpus):
    pages = read_rows(corpus, "pages")
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in pages
    ]
    assert sort_rows(
        row[:5] for row in queries.archived_captures(spark, corpus).collect()
    ) == sort_rows(expected)
