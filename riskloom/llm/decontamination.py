"""Detect benchmark items that have leaked into training text, including lightly edited copies.

An item matches a passage within an edit budget of ``k`` word insertions, deletions or substitutions.
If it is split into ``k + 1`` segments, at least one appears unchanged in any matching passage (the
pigeonhole principle). Segments are therefore looked up exactly, and only the text around each hit is
verified with Myers' bit-parallel edit distance (JACM 1999). No match within the budget is missed.

Words are case-insensitive runs of letters and digits, so changes to whitespace, punctuation or
case do not count as edits.

A benchmark that fits in one block is broadcast, which avoids shuffling the documents. A larger one
stays distributed: its segments are joined to the texts' sliding windows, and each text is verified
only against its candidate items. Both strategies share the verification code and give the same result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.arrays import list_array, concat_ranges, run_offsets
from riskloom.llm.batches import Texts, map_texts, share, sanitize_utf8
from riskloom.llm.text import Characters, RollingHash, Words, window_starts
from riskloom.operators.groups import materialize_distinct_keys, aggregate_for_skew_join
from riskloom.workspace import scratch_table

BLOCK_BYTES = 32 * 1024 * 1024
LEAKS_TYPE = "array<struct<item_id: bigint, edits: int, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: an item of ``n`` words allows ``floor(n * error_rate)`` word edits.

    Items shorter than ``min_words`` words are skipped because they would match by chance.
    """

    error_rate: float = 0.2
    min_words: int = 8

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError("error_rate must be in [0, 1) and min_words at least 1")


def find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match of ``pattern`` in ``text``.

    Ties go to the earliest end. Each column of the distance matrix is encoded as two bit vectors
    that mark the rows where the vertical delta is +1 and -1.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best


def _merged(intervals: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    (start, end), *remaining = sorted(intervals)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


class _Segments:
    """Items split into ``k + 1`` segments, where ``k`` is the item's edit budget in ``budgets``.

    Each segment spans ``width`` words of ``item`` from offset ``place`` and has fingerprint ``key``.
    """

    def __init__(self, words: Words, tolerance: MatchTolerance):
        self.budgets = np.floor(
            np.round(words.counts * tolerance.error_rate, 9)
        ).astype(np.int64)
        self.counts = np.where(words.counts >= tolerance.min_words, self.budgets + 1, 0)
        self.item = np.repeat(np.arange(len(self.counts)), self.counts)
        num_words = words.counts[self.item]
        num_segments = self.counts[self.item]
        segment_idx = concat_ranges(0, self.counts)
        self.place = segment_idx * num_words // num_segments
        self.width = (segment_idx + 1) * num_words // num_segments - self.place
        self.key = RollingHash(words.hashes).of(
            words.offsets[self.item] + self.place, self.width
        )


class _SegmentIndex:
    """Sorted index of the segment fingerprints for one block of benchmark items."""

    def __init__(
        self, item_ids: Sequence[int], texts: Texts, tolerance: MatchTolerance
    ):
        words = Words.folded(Characters(texts))
        segments = _Segments(words, tolerance)
        self._item_ids = item_ids
        self._words = words.hashes
        self._offsets = words.offsets
        self._budgets = segments.budgets
        item_idx = segments.item
        keys = segments.key
        lookbehind = segments.place + self._budgets[item_idx]
        lookahead = words.counts[item_idx] - segments.place + self._budgets[item_idx]

        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = np.column_stack([item_idx, lookbehind, lookahead])[order]
        self._widths = np.unique(segments.width).tolist()
        # Nearly all windows miss, and this prefilter rejects them faster than a binary search.
        self._shift = 64 - (32 * len(keys) + 1).bit_length()
        self._may_hit = np.zeros(1 << (64 - self._shift), bool)
        self._may_hit[keys >> self._shift] = True

    def leaks(self, texts: Texts) -> list[list[tuple]]:
        """For each text, return the best match of every item found within its edit budget."""
        characters = Characters(texts)
        words = Words.folded(characters)
        matches = [[] for _ in texts]
        for (text_idx, item_idx), intervals in sorted(self._suspects(words).items()):
            if match := self._verify(item_idx, words.hashes, intervals):
                edits, start, end = match
                text_offset = characters.offsets[text_idx]
                span = (
                    words.starts[start] - text_offset,
                    words.ends[end - 1] - text_offset,
                )
                matches[text_idx].append((self._item_ids[item_idx], edits, *span))
        return matches

    def _suspects(self, words: Words) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the candidate word intervals around segment hits, keyed by text and item index."""
        candidates = defaultdict(list)
        rolling_hash = RollingHash(words.hashes)
        for width in self._widths:
            starts = window_starts(words.offsets, width)
            keys = rolling_hash.of(starts, width)
            may_match = self._may_hit[keys >> self._shift]
            first_hits = np.searchsorted(self._keys, keys[may_match])
            hit_counts = (
                np.searchsorted(self._keys, keys[may_match], "right") - first_hits
            )
            item_idx, lookbehind, lookahead = self._pieces[
                concat_ranges(first_hits, hit_counts)
            ].T
            hit_positions = np.repeat(starts[may_match], hit_counts)
            text_idx = np.searchsorted(words.offsets, hit_positions, "right") - 1
            low = np.maximum(hit_positions - lookbehind, words.offsets[text_idx])
            high = np.minimum(hit_positions + lookahead, words.offsets[text_idx + 1])
            for *pair, start, end in np.column_stack(
                [text_idx, item_idx, low, high]
            ).tolist():
                candidates[tuple(pair)].append((start, end))
        return candidates

    def _verify(
        self, item_idx: int, word_hashes: np.ndarray, intervals: list[tuple[int, int]]
    ) -> tuple[int, int, int] | None:
        """Return the best match as ``(edits, start, end)`` in words, or None if over the budget."""
        pattern = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        matches = []
        for low, high in _merged(intervals):
            edits, length = find_best_match_end(pattern, word_hashes[low:high].tolist())
            matches.append((edits, low, low + length))
        edits, low, end = min(matches)
        if edits > self._budgets[item_idx]:
            return None
        _, length = find_best_match_end(
            pattern[::-1], word_hashes[low:end].tolist()[::-1]
        )
        return edits, end - length, end


def _item_segments(tolerance: MatchTolerance) -> Column:
    """Return the fingerprint and width of each segment of the ``text`` column."""

    def split_segments(texts: Texts) -> pa.Array:
        segments = _Segments(Words.folded(Characters(texts)), tolerance)
        fields = pa.record_batch(
            {"key": segments.key.view(np.int64), "width": segments.width}
        )
        return list_array(run_offsets(segments.counts), fields.to_struct_array())

    return map_texts(
        "text", split_segments, "array<struct<key: bigint, width: bigint>>"
    )


def _window_fingerprints(widths: Sequence[int]) -> Column:
    """Return the distinct fingerprints of all word windows in ``text`` with the given ``widths``."""

    def hash_windows(texts: Texts) -> pa.Array:
        words = Words.folded(Characters(texts))
        remaining_words = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.hashes)
        )
        starts, width_idx = np.nonzero(remaining_words[:, None] >= widths)
        keys = RollingHash(words.hashes).of(
            starts, np.array(widths, np.int64)[width_idx]
        )
        return list_array(np.searchsorted(starts, words.offsets), keys.view(np.int64))

    return F.array_distinct(map_texts("text", hash_windows, "array<bigint>"))


def _verify_candidate_leaks(tolerance: MatchTolerance) -> Column:
    """Verify the candidates in ``suspects`` (``item_id``, ``text``) against the row's ``text``."""
    leaks_type = to_arrow_type(DataType.fromDDL(LEAKS_TYPE))

    @F.arrow_udf(LEAKS_TYPE)
    def verify_batch(texts: pa.Array, item_ids: pa.Array, items: pa.Array) -> pa.Array:
        matches = [
            _SegmentIndex(
                candidate_ids.as_py(), candidate_texts.as_py(), tolerance
            ).leaks([text.as_py()])[0]
            for text, candidate_ids, candidate_texts in zip(texts, item_ids, items)
        ]
        return pa.array(matches, leaks_type)

    return verify_batch.asNondeterministic()(
        "text", "suspects.item_id", "suspects.text"
    )


class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) prepared for contamination checks.

    Null or empty items are ignored and duplicates are dropped. An empty benchmark yields no leaks.
    The total size is computed up front so that no process holds much more than ``block_bytes``
    of items.
    """

    def __init__(
        self,
        items: DataFrame,
        tolerance: MatchTolerance = MatchTolerance(),
        block_bytes: int = BLOCK_BYTES,
    ):
        items = items.select("item_id", sanitize_utf8("text").alias("text")).where(
            "text != ''"
        )
        total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self._items = items.distinct()
        self._tolerance = tolerance
        self._block_count = math.ceil(total_bytes / block_bytes)
        self._index = None
        if total_bytes <= block_bytes:
            item_ids, texts = self._items.toArrow().to_pydict().values()
            self._index = share(
                items.sparkSession, _SegmentIndex(item_ids, texts, tolerance)
            )

    def screen(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return each document's ``columns`` as the struct ``row``, and the ``leaks`` in its full text.

        ``leaks`` lists the matched items sorted by ``item_id``, and is empty for null or empty text.
        Each entry has the edit distance (``edits``) of the best-matching passage, and that passage's
        ``start`` and ``end`` in code points. Ties go to the passage that ends first.
        """
        df = documents.select(F.struct(*columns).alias("row"), "text")
        if (index := self._index) is not None:
            leaks = map_texts(
                "text", lambda texts: index.value.leaks(texts), LEAKS_TYPE
            )
        else:
            df = df.withColumn("digest", F.unhex(F.sha1("text")))
            df = df.join(self._leaks_by_join(df), "digest", "left")
            leaks = F.coalesce("leaks", F.array())
        return df.select("row", F.sort_array(leaks).alias("leaks"))

    def _leaks_by_join(self, df: DataFrame) -> DataFrame:
        """Return ``digest`` and ``leaks`` for each contaminated text, deduplicated by digest."""
        texts_df = materialize_distinct_keys(
            df, "digest", sanitize_utf8("text").alias("text")
        )
        items_df = self._items.withColumn("item", F.xxhash64("item_id", "text"))
        items_df = scratch_table(items_df, "test-items")
        segments_df = items_df.select("item", F.inline(_item_segments(self._tolerance)))
        segments_df = scratch_table(segments_df, "test-pieces")
        widths = [
            width for (width,) in segments_df.select("width").distinct().collect()
        ]

        windows_df = texts_df.select(
            "digest", F.explode(_window_fingerprints(widths)).alias("key")
        )
        hits_df = materialize_distinct_keys(
            windows_df.join(segments_df, "key"), "digest", "item"
        ).join(items_df, "item")
        # Items that share a phrase all hit the same text, so group its candidates by block to bound row size.
        hits_df = hits_df.withColumn("block", F.pmod("item", F.lit(self._block_count)))
        items_agg = F.collect_list(F.struct("item_id", "text"))
        candidates_df = aggregate_for_skew_join(
            hits_df, "digest", "block", suspects=items_agg
        ).join(texts_df, "digest")
        leak = F.explode(_verify_candidate_leaks(self._tolerance)).alias("leak")
        grouped_leaks = candidates_df.select("digest", leak).groupBy("digest")
        return scratch_table(
            grouped_leaks.agg(F.collect_list("leak").alias("leaks")), "leaks"
        )


def find_leaks(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every row, including duplicates and rows with a null id."""
    return benchmark.screen(documents, "doc_id").select("row.*", "leaks")


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop the rows whose text contains a benchmark item, preserving all columns."""
    return benchmark.screen(documents, "*").where(F.size("leaks") == 0).select("row.*")
