import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetvitals.llm.capture_index import url_key
from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.queries import archived_pages
from fleetvitals.llm.warc_records import parse_record
from fleetvitals.llm.web_archive import DEFAULT_URL, write_archive
from tests.comparison import assert_rows
from tests.llm.corpora import LONG_TEXT, PAGES_SCHEMA, with_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)

# Synthetic crawl with key skew: one URL accounts for a third of the captures.
CRAWLED_PAGES = [
    (
        n,
        "http://busy.example/" if n % 3 == 0 else f"https://s{n % 7}.example/p/{n}",
        f"<p>{n % 200}</p>",
    )
    for n in range(300)
]


def make_urls_df(spark, *urls: str):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def read_decompressed(directory: Path, pattern: str) -> bytes:
    return b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(directory.glob(pattern))
    )


def test_url_key_reverses_host_labels(spark):
    keys = {
        "https://user:x@WWW.Example.com:443/A?b#c": "com,example)/A?b",
        "http://a.b.example:8080": "example,b,a:8080)/",
        "example.org/x y": "org,example)/x%20y",
    }
    assert_rows(
        make_urls_df(spark, *keys).select("url", url_key(F.col("url"))), keys.items()
    )


def test_record_follows_warc_format_and_corruption_is_detected(spark, tmp_path):
    write_archive(
        spark.createDataFrame([(7, "http://a.example/", "abc")], PAGES_SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
    )
    record = read_decompressed(tmp_path, "*.warc.gz")
    header, block = record.split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert {
        b"WARC-Date: 2024-05-06T07:08:09Z",
        b"WARC-Target-URI: http://a.example/",
        b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        b"Content-Length: %d" % (len(block) - 4),
    } <= set(header.split(b"\r\n"))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nabc\r\n\r\n"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.compress(record.replace(b"\nabc", b"\nabd")))


def test_sample_records_match_reference_payload_deduplication(
    spark, sample_corpus, ask_corpus
):
    pages = list(
        map(
            tuple,
            read_corpus(spark, sample_corpus, "pages")
            .select("page_id", "url", "html")
            .collect(),
        )
    )
    pages += [
        (-1 - page_id, url, html)
        for page_id, url, html in [*CRAWLED_PAGES, (300, None, None), (301, "x", "")]
    ]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record,
            )
        )
    assert_rows(
        ask_corpus(archived_pages, pages=spark.createDataFrame(pages, PAGES_SCHEMA)),
        expected,
    )


def test_lookups_span_index_blocks_and_partitions(spark, tmp_path, as_if_large):
    pages_df = spark.createDataFrame(CRAWLED_PAGES, PAGES_SCHEMA)
    archive = write_archive(pages_df, str(tmp_path), CAPTURED_AT, lines_per_block=4)
    keys = [
        line.split()[0] for line in read_decompressed(tmp_path, "*.cdx.gz").splitlines()
    ]
    assert (
        keys == sorted(keys)
        and len(keys) == 300
        and len(list(tmp_path.glob("*.idx"))) == 8
    )
    assert (
        len(
            set(
                re.findall(
                    rb"WARC-Record-ID: (\S+)", read_decompressed(tmp_path, "*.warc.gz")
                )
            )
        )
        == 300
    )

    assert_rows(archive.pages(pages_df), CRAWLED_PAGES)
    assert_rows(
        archive.pages(
            make_urls_df(spark, "http://www.S5.example/p/299#top", "http://a.a/", "z.z")
        ),
        [CRAWLED_PAGES[299]],
    )
    prefix_matches_df = archive.fetch(
        archive.find(make_urls_df(spark, "https://s1.example/p/2"), by_prefix=True)
    )
    assert_rows(
        prefix_matches_df.select("page_id", "url"),
        [page[:2] for page in CRAWLED_PAGES if "s1.example/p/2" in page[1]],
    )


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    archive = write_archive(
        spark.createDataFrame(CRAWLED_PAGES, PAGES_SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
        lines_per_block=4,
    )
    cdx_path = min(tmp_path.glob("*.cdx.gz"))
    cdx_path.write_bytes(bytes(500) + cdx_path.read_bytes()[500:])
    assert archive.find(make_urls_df(spark, CRAWLED_PAGES[299][1])).count() == 1


def test_handles_edge_case_rows(spark, tmp_path):
    # The payload mimics WARC record framing, and the URL attempts header injection.
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    injection_url = "http://ü.example/a b\r\nWARC-Type: 😀"
    rows = [
        (None, "u:1", "x"),
        (5, "u:3", "x"),
        (5, "u:2", "x"),
        (5, "u:2", "x"),
        (None, None, warc_like_html),
    ]
    rows += [
        (2, "", ""),
        (0, injection_url, None),
        (9, "u:" + "l" * 100_000, LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    archive = write_archive(pages_df, str(tmp_path), CAPTURED_AT)
    assert_rows(
        archive.fetch(archive.find(pages_df)).select(
            "page_id", "url", "record_type", "refers_to", "payload"
        ),
        [
            (None, "u:1", "revisit", 5, None),
            (5, "u:3", "revisit", 5, None),
            (5, "u:2", "response", None, b"x"),
            (5, "u:2", "revisit", 5, None),
            (None, DEFAULT_URL, "response", None, warc_like_html.encode()),
            (2, DEFAULT_URL, "revisit", 0, None),
            (0, "http://ü.example/a%20b%0D%0AWARC-Type:%20😀", "response", None, b""),
            (9, rows[-1][1], "response", None, LONG_TEXT.encode()),
        ],
    )


def test_handles_empty_input(spark, tmp_path):
    archive = write_archive(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert archive.pages(make_urls_df(spark, "http://a.example/")).isEmpty()
