"""Corpus-wide removal of duplicate passages using fixed-block anchors.

A window is ``min_words`` consecutive words of a document. A word is removed if it falls in a window
whose word sequence also occurs elsewhere in the corpus.

1. Split each document into non-overlapping blocks of half a window, so every window contains a
   full block. Index these anchors and probe the index with every n-gram of the same length.
2. Extend each hit left and right to the windows that contain it. An extension is confirmed if
   another hit extends to the same words. Hits are grouped by fingerprint, so a passage with a
   million copies costs a million entries and no pairwise comparisons.
3. Merge overlapping extensions into maximal repeats and remove them.

Documents are shuffled once, into shards of bounded size. In the first two steps, each shard sends
its distinct fingerprints, packed in arrays, to their hash buckets and receives one bit per
fingerprint. Messages shrink as the shard count grows, so every step processes them in bulk.
Extensions are distinguished by 62 hash bits in addition to those that select the bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    concat_ranges,
    run_offsets,
    run_starts,
    run_sums,
)
from riskloom.llm.batches import iter_text_slices, sanitize_utf8
from riskloom.llm.text import Characters, RollingHash, Words, window_starts

MIN_WORDS = 35
SHARD_BYTES = 6 * 1024 * 1024

_MESSAGE_SCHEMA = "shard bigint, bucket bigint, content binary"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>, "
    "text string"
)
# The two lowest bits of an entry are flags: indexed, and duplicated within its shard.
_INDEXED, _REPEATED, _FLAG_BITS = 1, 2, 2
_SECOND_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class _Lookup:
    """A shard's distinct fingerprints, sorted so that they do not depend on input row order."""

    positions: np.ndarray
    firsts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray, keys: np.ndarray) -> "_Lookup":
        order = np.argsort(keys)
        keys = keys[order]
        group_starts = run_starts(keys)
        return cls(positions[order], group_starts, keys[group_starts])

    def _counts(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.positions))

    def _buckets(self, bucket_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty bucket ids and their offsets in ``keys``, plus the end offset."""
        buckets = ((self.keys >> 32) * bucket_count >> 32).astype(np.int64)
        bucket_starts = run_starts(buckets)
        return buckets[bucket_starts], np.append(bucket_starts, len(buckets))

    def questions(
        self,
        shard_id: int,
        bucket_count: int,
        fingerprints: np.ndarray,
        is_indexed: np.ndarray | bool,
    ) -> pa.Table:
        """Build one lookup request per bucket, sending ``fingerprints`` in place of the keys."""
        flags = is_indexed * _INDEXED | (self._counts() > 1) * _REPEATED
        entries = fingerprints << _FLAG_BITS | flags.astype(fingerprints.dtype)
        buckets, bounds = self._buckets(bucket_count)
        return _build_message_table(
            np.full(len(buckets), shard_id), buckets, binary_array(bounds, entries)
        )

    def confirmed(self, responses: pa.Table, bucket_count: int) -> np.ndarray:
        """Return the positions whose fingerprints the bucket responses confirm as matches."""
        sizes = np.diff(self._buckets(bucket_count)[1])
        bits = _unpack(responses.sort_by("bucket")["content"], sizes)
        return self.positions[np.repeat(bits, self._counts())]


def _build_message_table(
    shards: np.ndarray, buckets: np.ndarray, contents: pa.Array
) -> pa.Table:
    return pa.table({"shard": shards, "bucket": buckets, "content": contents})


def _packed(bits: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each segment of ``bits`` into a byte string."""
    offsets = run_offsets((sizes + 7) // 8)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[concat_ranges(8 * offsets[:-1], sizes)] = bits
    return binary_array(offsets, np.packbits(padded))


def _unpack(contents: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Unpack the byte strings produced by :func:`_packed` into a boolean array."""
    if len(contents) != len(sizes):
        raise ValueError("the documents changed between two readings")
    offsets, packed = unpack_binary_array(contents, np.uint8)
    return np.unpackbits(packed).view(bool)[concat_ranges(8 * offsets[:-1], sizes)]


def _resolve_lookups(requests: DataFrame, entry_type: type) -> DataFrame:
    """Return one bit per entry, set if it is indexed by any shard and duplicated in the corpus."""

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        offsets, entries = unpack_binary_array(bucket["content"], entry_type)
        order = np.argsort(entries)
        entries = entries[order]
        starts = run_starts(entries >> _FLAG_BITS)
        flags = np.bitwise_or.reduceat(entries, starts)
        entry_counts = np.diff(starts, append=len(order))
        is_match = (flags & _INDEXED > 0) & (
            (flags & _REPEATED > 0) | (entry_counts > 1)
        )
        bits = np.empty(len(order), bool)
        bits[order] = np.repeat(is_match, entry_counts)
        return _build_message_table(
            bucket["shard"], bucket["bucket"], _packed(bits, np.diff(offsets))
        )

    return requests.groupBy("bucket").applyInArrow(resolve_bucket, _MESSAGE_SCHEMA)


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, start + width)``."""
    start_counts = np.bincount(starts.clip(0), minlength=size + width)
    return (
        np.cumsum(start_counts - np.bincount(starts + width, minlength=size + width))[
            :size
        ]
        > 0
    )


class _Shard:
    """A shard's tokenised documents and the shard-local logic for each of the three steps."""

    def __init__(self, rows: pa.Table, min_words: int, bucket_count: int):
        self._rows = rows
        self._number = rows["shard"][0].as_py()
        self._window = min_words
        self._block = (min_words + 1) // 2
        self._buckets = bucket_count
        slices = (
            Words.as_written(Characters(texts))
            for texts in iter_text_slices(rows["text"])
        )
        hashes, counts = zip(*[(words.hashes, words.counts) for words in slices])
        self._words = np.concatenate(hashes)
        self._counts = np.concatenate(counts)
        self._offsets = run_offsets(self._counts)

    def _lookup(self, starts: np.ndarray, width: int) -> _Lookup:
        return _Lookup.of(starts, RollingHash(self._words).of(starts, width))

    def _probes(self) -> _Lookup:
        return self._lookup(window_starts(self._offsets, self._block), self._block)

    def _extensions(self, hits: pa.Table) -> _Lookup:
        anchors = self._probes().confirmed(hits, self._buckets)
        max_offset = self._window - self._block
        contains_anchor = _coverage_mask(
            anchors - max_offset, max_offset + 1, len(self._words)
        )
        starts = window_starts(self._offsets, self._window)
        return self._lookup(starts[contains_anchor[starts]], self._window)

    def probe(self) -> pa.Table:
        """Build the anchor lookup requests.

        Truncated fingerprints are sufficient, since a false positive only wastes an extension.
        """
        probes = self._probes()
        is_block_start = concat_ranges(0, self._counts) % self._block == 0
        is_indexed = np.logical_or.reduceat(
            is_block_start[probes.positions], probes.firsts
        )
        fingerprints = probes.keys.astype(np.uint32)
        return probes.questions(self._number, self._buckets, fingerprints, is_indexed)

    def extend(self, hits: pa.Table) -> pa.Table:
        extensions = self._extensions(hits)
        starts = extensions.positions[extensions.firsts]
        fingerprints = RollingHash(self._words, _SECOND_HASH_BASE).of(
            starts, self._window
        )
        return extensions.questions(self._number, self._buckets, fingerprints, True)

    def cut(self, hits: pa.Table, matches: pa.Table) -> pa.Table:
        windows = self._extensions(hits).confirmed(matches, self._buckets)
        is_removed = _coverage_mask(windows, self._window, len(self._words))
        doc_indices = np.repeat(np.arange(len(self._counts)), self._counts)
        bounds = np.append(run_starts(doc_indices, is_removed), len(is_removed))
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        ends = bounds[1:][is_removed[bounds[:-1]]]
        doc_starts = self._offsets[doc_indices[starts]]
        repeats = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        repeats = list_array(np.searchsorted(starts, self._offsets), repeats)
        cleaned_texts = map(
            _remove_spans,
            self._rows["text"].cast(pa.binary()).to_pylist(),
            repeats.to_pylist(),
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_words": self._counts,
                "n_removed": run_sums(is_removed.astype(np.int64), self._offsets),
                "repeats": repeats,
                "text": pa.array(cleaned_texts, pa.string()),
            }
        )


def _remove_spans(text: bytes | None, repeats: list[dict]) -> bytes:
    words = (text or b"").split()
    starts = [0, *(repeat["end"] for repeat in repeats)]
    ends = [*(repeat["start"] for repeat in repeats), len(words)]
    return b" ".join(
        b" ".join(words[start:end]) for start, end in zip(starts, ends) if start < end
    )


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from every row.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as zero-based, half-open
    word ranges, and the remaining ``text`` with words joined by single spaces. Words are compared
    verbatim. All occurrences are removed, including those within a single document or in duplicate
    rows. Null or blank text has no words and is returned as an empty string.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", sanitize_utf8("text").alias("text"))
    total_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
            0
        ]
        or 0
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_count = max(shuffle_partitions, math.ceil(total_bytes / shard_bytes))
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shard_count))

    def probe_anchors(rows: pa.Table) -> pa.Table:
        return _Shard(rows, min_words, shard_count).probe()

    def extend_hits(rows: pa.Table, hits: pa.Table) -> pa.Table:
        return _Shard(rows, min_words, shard_count).extend(hits)

    def remove_matches(rows: pa.Table, responses: pa.Table) -> pa.Table:
        is_hit = responses["is_hit"].to_numpy()
        hits = responses.filter(is_hit)
        matches = responses.filter(~is_hit)
        return _Shard(rows, min_words, shard_count).cut(hits, matches)

    def group_by_shard():
        """Group documents by shard. Spark reuses this shuffle across all three steps."""
        return documents.withColumn("shard", shard_id).groupBy("shard")

    hits = _resolve_lookups(
        group_by_shard().applyInArrow(probe_anchors, _MESSAGE_SCHEMA), np.uint32
    )
    extensions = (
        group_by_shard()
        .cogroup(hits.groupBy("shard"))
        .applyInArrow(extend_hits, _MESSAGE_SCHEMA)
    )
    responses = hits.withColumn("is_hit", F.lit(True)).unionByName(
        _resolve_lookups(extensions, np.uint64).withColumn("is_hit", F.lit(False))
    )
    output_schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_RESULT_SCHEMA}"
    )
    return (
        group_by_shard()
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(remove_matches, output_schema)
    )
