"""Test WARC round trips and capture index ordering. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.capture_index import capture_histories, merge_runs, url_key
from shelfcast.llm.warc import read_archives, write_archives
from shelfcast.llm.warc_format import read_records
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import with_columns_named

PAGE_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.test/\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    cases = [
        (1, "http://a.test/", large_html, 9),
        (None, "http://a.test/", large_html, 9),
        *[(9, "http://b.test/", large_html, None)] * 2,
        *((page_id, "http://c.test/", small_html, None) for page_id in (2, 3)),
        (-4, None, None, None),
        (5, "http://d.test/é", "\r\n\r\nWARC/1.1\r\n\0", None),
        (6, "http://e.test/", "long " * 4_000_000, None),
    ]
    pages = with_columns_named(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        "page",
        "payload",
        "digest",
    )
    write_archives(pages, f"{tmp_path}/out")
    expected = []
    for page_id, url, html, refers_to in cases:
        payload = (html or "").encode()
        record_fields = ("revisit", None) if refers_to else ("response", payload)
        expected.append(
            (
                page_id,
                url,
                refers_to,
                hashlib.sha1(payload).hexdigest(),
                len(payload),
                *record_fields,
            )
        )
    columns = [
        "page_id",
        "url",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "record_type",
        "payload",
    ]
    assert_rows_equal(
        read_archives(spark, f"{tmp_path}/out").select(*columns), expected
    )


def test_capture_histories_are_sorted_across_runs_and_merges(
    spark, tmp_path, many_ranges
):
    rng = random.Random(15)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    urls = (
        ["https://WWW.busy.test/"] * 200
        + [f"http://h{rng.randrange(90)}.test/a b" for _ in range(400)]
        + [None]
    )
    rows = [
        (page_id, url, str(page_id), start + timedelta(hours=rng.randrange(99)))
        for page_id, url in enumerate(urls)
    ]
    write_archives(
        create_local_dataframe(
            spark, rows, f"{PAGE_SCHEMA}, seen timestamp"
        ).repartition(5),
        f"{tmp_path}/out",
        "seen",
    )
    index = (
        capture_histories(spark, f"{tmp_path}/out", captures_per_merge=30)
        .orderBy("position")
        .collect()
    )

    assert (
        [row.position for row in index]
        == sorted(row.page_id for row in index)
        == list(range(len(rows)))
    )
    assert [row[:4] for row in index] == sorted(row[:4] for row in index)
    archives = {
        path: Path(path.removeprefix("file:")).read_bytes()
        for path in {row.archive for row in index}
    }
    assert len(archives) > 1
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\n")
        for content in archives.values()
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert (row.capture_number, row.timestamp) == (
            capture_counts[row.url_key],
            f"{rows[row.page_id][3]:%Y%m%d%H%M%S}",
        )
        record = gzip.decompress(
            archives[row.archive][row.offset : row.offset + row.length]
        )
        assert record.endswith(b"\r\n\r\n%d\r\n\r\n" % row.page_id)
    assert (capture_counts["test,busy)/"], capture_counts[""]) == (
        200,
        1,
    ) and capture_counts["test,h1)/a%20b"]


def test_large_partition_is_split_into_size_limited_archives(spark, tmp_path):
    pages = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id AS page_id", "'http://a.test/' AS url", "lpad(string(id), 999, 'x') AS html"
    )
    write_archives(pages, f"{tmp_path}/out", archive_bytes=1 << 20)
    archives = (
        read_archives(spark, f"{tmp_path}/out").groupBy("archive").sum("payload_bytes")
    )
    sizes = [size for _, size in archives.collect()]
    assert sum(sizes) == 9000 * 999 and max(sizes) <= 1 << 20


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(create_local_dataframe(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    for read in (read_archives, capture_histories):
        assert read(spark, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    "archive",
    [THIRD_PARTY_WARC, gzip.compress(THIRD_PARTY_WARC)],
    ids=["plain", "gzipped"],
)
def test_reads_third_party_archives_and_detects_corruption(archive):
    ((_, _, record),) = read_records(archive)
    assert (record.page_id, record.url, record.payload) == (
        None,
        "http://a.test/",
        b"body",
    )
    # Deliberately corrupted copies.
    for corrupted in (
        archive[:-5],
        archive + b"junk",
        archive[:-12] + bytes(9) + archive[-12:],
    ):
        with pytest.raises(ValueError):
            list(read_records(corrupted))


def test_url_keys():
    assert (
        url_key("HTTPS://me@www2.Example.com:443/A?b=2&a=1#top")
        == "com,example)/a?a=1&b=2"
    )
    assert [url_key(url) for url in ("http://a.b.test:8080", "no scheme", None)] == [
        "test,b,a:8080)/",
        "no scheme",
        "",
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)
