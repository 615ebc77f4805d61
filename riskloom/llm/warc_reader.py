"""Read WARC archives in parallel byte ranges, without an index.

A task that starts mid-file cannot distinguish a record from a payload that embeds one, so tasks
only emit candidates: every offset with a plausible header, and the offset at which its successor
would start. The real records are the candidates reachable from the start of the file. If a file
starts with the gzip magic bytes, each record is a gzip member, and the candidates are the members
that contain a record.

The record chain is resolved by pointer jumping at two levels. Spark first jumps between splits to
find each split's entry offset, in a number of iterations logarithmic in the splits per file. Each
task then jumps through its own candidates from that offset and reads the reachable records.
"""

import gzip
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.numbers import floor_to
from riskloom.workspace import scratch_table, task_count

SPLIT_BYTES = 8 * 1024 * 1024
RECORD_SCHEMA = (
    "path string, offset bigint, headers map<string, string>, "
    "http_headers map<string, string>, payload binary"
)

_SPLIT_COLUMNS = "path string, length bigint, start bigint, end bigint"
_CANDIDATE_SCHEMA = f"{_SPLIT_COLUMNS}, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
_MAGIC = rb"WARC/1\.[01]\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_BLANK_LINE = b"\r\n\r\n"
_READ_AHEAD = 16 * 1024


class BrokenArchive(ValueError):
    """Raised when a file is not a contiguous sequence of valid records."""


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, file_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return filesystem.open_input_file(file_path)


def _build_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables that map each candidate's index to the one 1, 2, 4, ... hops ahead.

    Jumps stop at the chain's last candidate within the split.
    """
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump
        jump = jump[jump]


class _SplitBuffer:
    """A read buffer for one split, extended on demand for candidates that cross its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        file.seek(start)
        self._file, self.size = file, end - start
        self.data = file.read(self.size + _READ_AHEAD)

    def extend(self) -> bool:
        """Read more bytes into the buffer. Return False at end of file."""
        chunk = self._file.read(max(_READ_AHEAD, len(self.data) - self.size))
        self.data += chunk
        return bool(chunk)

    def starts_of(self, magic: bytes) -> list[int]:
        starts = (match.start() for match in re.finditer(magic, self.data))
        return [start for start in starts if start < self.size]


def _find_plain_candidates(buffer: _SplitBuffer) -> Iterator[tuple[int, int]]:
    """Yield candidate record start and end offsets for each header with a Content-Length."""
    header_end = 0
    for start in buffer.starts_of(_MAGIC):
        if header_end <= start:
            while (blank_line_pos := buffer.data.find(_BLANK_LINE, start)) < 0:
                if not buffer.extend():
                    return
            header_end = blank_line_pos + len(_BLANK_LINE)
        if length_match := _CONTENT_LENGTH.search(buffer.data, start, header_end):
            yield start, header_end + int(length_match[1]) + len(_BLANK_LINE)


def _find_gzip_candidates(buffer: _SplitBuffer) -> Iterator[tuple[int, int]]:
    """Yield start and end offsets of valid gzip members that are empty or start with WARC magic."""
    for start in buffer.starts_of(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(wbits=31)
        end = start
        prefix = b""
        with suppress(zlib.error):
            while not decompressor.eof and (end < len(buffer.data) or buffer.extend()):
                chunk = buffer.data[end : end + _READ_AHEAD]
                prefix, end = (prefix + decompressor.decompress(chunk))[:16], end + len(
                    chunk
                )
        if decompressor.eof and (not prefix or re.match(_MAGIC, prefix)):
            yield start, end - len(decompressor.unused_data)


def _find_split_candidates(split: dict) -> list[dict]:
    """Find a split's candidates. ``exits`` holds the offset where the chain from each one stops."""
    with _open_input_file(split["path"]) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        find_candidates = (
            _find_gzip_candidates if is_compressed else _find_plain_candidates
        )
        byte_ranges = list(
            find_candidates(_SplitBuffer(file, split["start"], split["end"]))
        )
    offsets, successors = (
        split["start"] + np.array(byte_ranges, np.int64).reshape(-1, 2).T
    )
    *_, tails = _build_jump_tables(offsets, successors)
    return [
        {
            **split,
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tails],
        }
    ]


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the start line, keyed by lowercase name, and the body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _read_reachable_records(split: dict) -> list[dict]:
    """Read the records that start in the split and are reachable from its ``entry`` offset."""
    path = split["path"]
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = offsets == split["entry"]
    for jump in _build_jump_tables(offsets, successors):
        reachable[jump[reachable]] = True
    chain_end = successors[reachable].max(initial=split["entry"])
    if not split["end"] <= chain_end <= split["length"]:
        raise BrokenArchive(f"{path} has no record boundary at byte {chain_end}")

    records = []
    with _open_input_file(path) as file:
        file.seek(split["entry"])
        stream = pa.BufferReader(file.read_buffer(chain_end - split["entry"]))
    for offset, successor in zip(
        offsets[reachable].tolist(), successors[reachable].tolist()
    ):
        raw_bytes = stream.read(successor - offset)
        record = (
            gzip.decompress(raw_bytes)
            if raw_bytes.startswith(_GZIP_MAGIC)
            else raw_bytes
        )
        if not record:
            continue
        headers, body = _parse_header(record)
        if not body.endswith(_BLANK_LINE):
            raise BrokenArchive(
                f"{path} has a record of the wrong length at byte {offset}"
            )
        block = body.removesuffix(_BLANK_LINE)
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = _parse_header(block) if is_http else (None, block)
        content = {"headers": headers, "http_headers": http_headers, "payload": payload}
        records.append({"path": path, "offset": offset, **content})
    return records


def _map_splits(
    splits: DataFrame,
    num_partitions: int,
    func: Callable[[dict], list[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(func(split.as_py()), arrow_schema)

    return splits.repartition(num_partitions).mapInArrow(process_partition, schema)


def _resolve_entry_offsets(candidates: DataFrame) -> DataFrame:
    """Return ``path`` and ``entry``, the offset of the first real record in each split with one."""
    entries = candidates.where("start = 0").select(
        "path", F.col("start").alias("entry")
    )
    edge = F.inline(F.arrays_zip("offsets", "exits")).alias("entry", "target")
    jumps = (
        candidates.select("path", "length", edge)
        .where("target < length")
        .drop("length")
    )
    # Apart from the start of the file, an entry offset must be an exit offset of an earlier split.
    candidate_entries = entries.union(jumps.select("path", "target")).distinct()
    jumps = jumps.join(candidate_entries, ["path", "entry"], "left_semi")
    for iteration in count():
        jumps = scratch_table(jumps, f"archive-jumps-{iteration}")
        if jumps.isEmpty():
            return entries
        new_entries = entries.join(jumps, ["path", "entry"]).select("path", "target")
        entries = scratch_table(
            entries.union(new_entries), f"archive-entries-{iteration}"
        )
        next_hops = jumps.toDF("path", "target", "next")
        jumps = jumps.join(next_hops, ["path", "target"]).selectExpr(
            "path", "entry", "next AS target"
        )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC archives at ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Header names are lowercased. ``payload`` is the raw body of an HTTP message, or the whole
    content block of any other record. Empty files and gzip members produce no records. A file that
    is truncated or contains non-record data raises ``BrokenArchive``, so nothing is silently
    skipped. Tasks read byte ranges through Arrow, which supports local files, HDFS, S3 and more.
    """
    listing = spark.read.format("binaryFile").load(path).where("length > 0")
    files = listing.select(F.col("_metadata.file_path").alias("path"), "length")
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(starts))
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    num_partitions = task_count(spark, splits.count(), 1)

    candidates = _map_splits(
        splits, num_partitions, _find_split_candidates, _CANDIDATE_SCHEMA
    )
    candidates = scratch_table(candidates, "archive-candidates")
    entries = _resolve_entry_offsets(candidates).withColumn(
        "start", floor_to("entry", split_bytes)
    )
    resolved_splits = candidates.join(entries, ["path", "start"])
    return _map_splits(
        resolved_splits, num_partitions, _read_reachable_records, RECORD_SCHEMA
    )
