"""Tests for array-based text processing against Python's built-in string methods."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.batches import SLICE_BYTES, map_texts, iter_text_slices
from riskloom.llm.spans import redact
from riskloom.llm.text import Characters, RollingHash, Words, window_starts

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x00\x1c\xa0😀", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_window_fingerprints_match_iff_words_match(texts):
    tokenized = [(text or "").encode().split() for text in texts]
    words = Words.as_written(Characters(texts))
    assert words.counts.tolist() == list(map(len, tokenized))

    windows = [pair for tokens in tokenized for pair in zip(tokens, tokens[1:])]
    fingerprints = (
        RollingHash(words.hashes).of(window_starts(words.offsets, 2), 2).tolist()
    )
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints, strict=True)))
    )


def test_slices_are_bounded_and_do_not_split_texts():
    texts = ["x" * 1000] * 600 + [None] * 10_000 + ["y" * 3 * SLICE_BYTES, "z"]
    slices = list(iter_text_slices(pa.array(texts)))
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in text_slice[:-1]) < SLICE_BYTES
        for text_slice in slices
    )
    assert max(map(len, slices)) <= 4096


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    assert (
        spark.range(1).select(map_texts(invalid_utf8, list, "string")).first()[0]
        == "a�b"
    )


def test_redaction_merges_overlapping_spans():
    spans = [("phone", 2, 6), ("card", 3, 8), ("ip", 4, 5), ("name", 8, 9)]
    assert redact("0123456789", spans) == "01[PHONE][NAME]9"
    assert redact(None, []) is None
