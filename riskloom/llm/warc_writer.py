"""Write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication.

Records are built with column expressions and written by Spark's built-in writer, so any Hadoop
file system is supported and failed tasks leave no partial output. As the standard recommends, each
record is compressed as a separate gzip member to allow random access.
"""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName
from riskloom.workspace import scratch_table

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's conv() and RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_LEVEL = 3


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the payload's base32-encoded SHA-1 digest, the usual format in WARC files."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str) -> Column:
    return F.format_string("<urn:page:%s:%s>", page_id_col, "digest")


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page ID from a ``write_archives`` record ID, or return null for other formats."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    ]
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of an ``original`` page with a lower ID."""
    eligible = pages.where(F.octet_length("payload") >= min_bytes)
    digests = scratch_table(
        eligible.select("page_id", "digest").distinct(), "payload-digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = scratch_table(groups.where("copies > 1").drop("copies"), "originals")
    return scratch_table(
        digests.join(originals, "digest").where("page_id > original"), "revisits"
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip ``record`` and drop the trailing zero byte, which Spark restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. Larger members are followed by an empty member so that the last byte is still zero.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _write_gzip_members(records: DataFrame, output_dir: str) -> None:
    @F.arrow_udf("binary")
    def compress_records(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_without_last_byte(record.as_py()) for record in batch], pa.binary()
        )

    record_bytes = F.concat("record", F.lit(_CRLF * 2)).cast("binary")
    lines = records.select(compress_records(record_bytes).cast("string"))
    lines.write.text(output_dir, compression="none", lineSep="\0")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record, and the others become revisit records that refer to it. Duplicate rows
    produce duplicate records, and a page with a null ID is always a response.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs
    is escaped. Empty input produces an empty archive. Output files use Spark's default names
    regardless of ``compress``.
    """
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload")
    )
    pages = pages.withColumn("digest", payload_digest("payload"))
    pages = pages.join(
        _find_revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )

    is_revisit = F.col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("payload")))
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length("block"),
        },
    )
    record = F.concat(warc_header, "block").alias("record")
    records = pages.withColumn("block", block).select(record)
    if compress:
        _write_gzip_members(records, output_dir)
    else:
        records.write.text(output_dir, compression="none", lineSep=_CRLF * 2)
