"""Round-trip tests for the WARC reader and writer. Pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from riskloom.llm.queries import archive_round_trip
from riskloom.llm.warc_reader import read_archives
from riskloom.llm.warc_writer import extract_page_id, write_archives
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns, write_tables


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


def make_pages(spark, pairs=(), url="http://site.example/"):
    rows = [{"page_id": page_id, "url": url, "html": html} for page_id, html in pairs]
    return with_conflicting_columns(
        small_table(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize("split_bytes", [7, 300, 1_000_000])
def test_embedded_records_are_read_as_payload(spark, tmp_path, split_bytes):
    blocks = [
        b"",
        record(b"inner") * 20,
        # This embedded record ends exactly where the next real record starts.
        record(b"joins the chain")[:-4],
        record(b"", length=10**15),
        b"WARC/1.1\r\n" * 30,
        b"\xff\x00\r\n\r\n",
    ] * 2
    (tmp_path / "odd name.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes).select(
        "offset", "payload"
    )
    assert [row.payload for row in sorted(records_df.collect())] == blocks


def test_nested_gzip_members_are_read_as_payload(spark, tmp_path):
    def make_gzip_member(block):
        # Disable compression so that nested members appear verbatim in the output.
        return gzip.compress(record(block), compresslevel=0)

    blocks = [
        b"",
        make_gzip_member(b"inner") * 9,
        b"\x1f\x8b\x08" * 9,
        bytes(100_000),
        b"last",
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(make_gzip_member, blocks)))
    records_df = read_archives(spark, str(tmp_path), split_bytes=500).select(
        "offset", "payload"
    )
    assert [row.payload for row in sorted(records_df.collect())] == blocks


@pytest.mark.parametrize(
    "damaged",
    [
        b"junk" + record(b"a"),
        record(b"a") + record(b"x" * 200)[:-30],
        record(b"a" * 200, length=150) + record(b"b"),
    ],
    ids=["junk first", "cut short", "wrong length"],
)
def test_corrupt_archive_raises(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(PySparkException, match="BrokenArchive"):
        read_archives(spark, str(tmp_path), split_bytes=100).collect()


def test_round_trip_preserves_pages_and_duplicates_reference_lowest_id(spark, folder):
    htmls = [None, "", "<p>é😀\r\n\r\n", record(b"inner").decode(), "x" * 9_000_000]
    pairs = [
        *enumerate(htmls),
        *[(i, "copy") for i in range(40, 4, -1)],
        (7, "copy"),
        (-1, ""),
    ]
    pairs += [(None, "copy")]
    expected = []
    for page_id, html in pairs:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, other_html in pairs
            if i is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    write_tables(folder, pages=make_pages(spark, pairs, url=None))
    assert_same_rows(archive_round_trip(spark, folder), expected)


@pytest.mark.parametrize("compress", [False, True])
def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, folder, compress
):
    pairs = [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")]
    pages_df = make_pages(spark, pairs, url="http://site.example/\r\nContent-Length: 1")
    write_archives(
        pages_df.coalesce(1),
        f"{folder}/archives",
        min_revisit_bytes=3,
        compress=compress,
    )
    records_df = read_archives(spark, f"{folder}/archives")
    payloads_df = records_df.select(
        extract_page_id(records_df.headers["warc-record-id"]), "payload"
    )
    assert_same_rows(payloads_df, [(1, b"ab"), (2, b"ab"), (3, b"abc"), (4, b"")])
    [archive] = Path(folder, "archives").glob("part-*")
    content = (
        gzip.decompress(archive.read_bytes()) if compress else archive.read_bytes()
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_gzip_archive_matches_uncompressed_with_one_member_per_record(spark, tmp_path):
    htmls = ["first", "x" * 2**24, record(b"inner").decode()]
    pages_df = make_pages(spark, enumerate(htmls)).coalesce(1)
    captured_at = datetime(2025, 5, 21)
    for name in ("plain", "gzip"):
        write_archives(
            pages_df,
            str(tmp_path / name),
            captured_at=captured_at,
            compress=name == "gzip",
        )
    [plain], [compressed] = (
        tmp_path.glob(f"{name}/part-*") for name in ("plain", "gzip")
    )
    assert gzip.decompress(compressed.read_bytes()) == plain.read_bytes()
    for archive in (plain, compressed):
        sizes_df = read_archives(spark, str(archive)).selectExpr("length(payload)")
        assert_same_rows(sizes_df, [(len(html),) for html in htmls])


def test_empty_input_returns_no_records(spark, folder):
    assert (
        archive_round_trip(
            spark, write_tables(folder, pages=make_pages(spark))
        ).collect()
        == []
    )
