"""Tests for anchor-based substring deduplication against brute-force window counting."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from riskloom.llm.queries import repeated_passages
from riskloom.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_unique_words,
    write_tables,
)


def reference_repeat_removal(rows, width):
    tokenized = [(row["text"] or "").encode().split() for row in rows]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, words, doc_windows in zip(rows, tokenized, windows):
        removed = [False] * len(words)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        deduplicated_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        yield row["doc_id"], len(words), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], deduplicated_text


@pytest.mark.parametrize("width", [1, 8, 9])
def test_removes_random_repeats_with_small_vocabulary(spark, width):
    rng = Random(width)
    texts = [" ".join(rng.choices("abé", k=rng.randint(0, 80))) for _ in range(100)]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    result_df = remove_repeats(make_documents(spark, rows), width, shard_bytes=1_000)
    assert_same_rows(result_df, reference_repeat_removal(rows, width))


def test_handles_far_more_buckets_than_fingerprints_per_shard(spark):
    texts = [
        make_unique_words(i % 7, i)
        + make_unique_words(12, i % 9)
        + make_unique_words(i % 5, -i)
        for i in range(14)
    ]
    rows = [{"doc_id": i, "text": " ".join(text)} for i, text in enumerate(texts)]
    result_df = remove_repeats(make_documents(spark, rows), 8, shard_bytes=1)
    assert_same_rows(result_df, reference_repeat_removal(rows, 8))


def test_matches_reference_for_all_alignments_and_edge_cases(spark, folder):
    texts = []
    for shift in range(18):
        for length in (34, 35):
            passage = make_unique_words(length, (shift, length))
            texts += [
                make_unique_words(prefix_len, (prefix_len, passage)) + passage
                for prefix_len in (shift, 30)
            ]
    common = make_unique_words(60, "common")
    # The first text contains the anchors of the next two, but its overlap is shorter than a window.
    texts += [common[18:50], common, ["lead", *common], ["again"] * 36, ["once"] * 35]
    texts += [
        make_unique_words(40, i) + make_unique_words(50, "boilerplate")
        for i in range(200)
    ]
    texts += [
        make_unique_words(100_000, "long") + make_unique_words(40, "long"),
        [word.upper() for word in common],
    ]
    rows = [
        {"doc_id": i, "text": " \n"[i % 2].join(text)} for i, text in enumerate(texts)
    ]
    rows += make_edge_case_rows(" ".join(make_unique_words(40, "odd")))

    report_df = repeated_passages(
        spark, write_tables(folder, documents=make_documents(spark, rows))
    )
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest(), len(repeats))
        for *counts, repeats, deduplicated_text in reference_repeat_removal(rows, 35)
    ]
    assert_same_rows(report_df, expected)
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_handles_corpus_shorter_than_one_window(spark, texts):
    rows = [{"doc_id": 0, "text": text} for text in texts]
    assert_same_rows(
        remove_repeats(make_documents(spark, rows)), reference_repeat_removal(rows, 35)
    )
