"""Tests for hashed feature counts against a plain Python reference. The texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm.languages import _NGRAM_HASH_MULTIPLIER, letter_grams
from riskloom.llm.sparse import FEATURE_BITS, FEATURE_COUNT, SparseRows


def sparse_entries(matrix):
    return [list(zip(*matrix.row(row_index))) for row_index in range(len(matrix))]


@pytest.mark.parametrize("rows", [[1, 1, 2, 5, 5, 5], [5, 1, 2, 5, 1, 5], []])
@pytest.mark.parametrize(
    "lists", [[[7] * 6], [[7, 0, 7, 7, 9, 7], [FEATURE_COUNT - 1, *[7] * 5]]]
)
def test_features_are_counted_per_row(rows, lists):
    features = np.array(lists, np.uint64)[:, : len(rows)]
    counts = Counter(pair for feature_ids in lists for pair in zip(rows, feature_ids))
    expected = [
        sorted(
            (feature, count)
            for (row, feature), count in counts.items()
            if row == row_index
        )
        for row_index in range(7)
    ]
    assert (
        sparse_entries(SparseRows.counted(7, np.array(rows, int), features)) == expected
    )


def test_features_are_sorted_one_row_at_a_time():
    sort_sizes = []

    class SortSpyArray(np.ndarray):
        __array_priority__ = 1

        def sort(self):
            sort_sizes.append(self.size)
            super().sort()

    features = np.arange(3_000, dtype=np.uint32).reshape(3, -1).view(SortSpyArray)
    SparseRows.counted(10, np.arange(1_000) // 100, features)
    assert max(sort_sizes) == 300


def reference_ngrams(text):
    counts, contexts = Counter(), [0, _NGRAM_HASH_MULTIPLIER, _NGRAM_HASH_MULTIPLIER]
    for prev_char, char in zip(f" {text}", f"{text} "):
        if prev_char.isalpha() or char.isalpha():
            code_point = ord(char.casefold()[0]) if char.isalpha() else 0
            ngram_hashes = [
                ((context ^ context >> 15) + code_point + order)
                * _NGRAM_HASH_MULTIPLIER
                % 2**32
                for order, context in enumerate(contexts)
            ]
            counts.update(
                ngram_hash >> (32 - FEATURE_BITS) for ngram_hash in ngram_hashes
            )
            contexts = [0, *ngram_hashes[:-1]]
    total = np.float32(counts.total())
    return [
        (feature, np.sqrt(count / total)) for feature, count in sorted(counts.items())
    ]


def test_letter_ngrams_match_reference_for_edge_cases_and_repeated_texts():
    texts = [
        None,
        "a",
        "a",
        "",
        "12 + 3",
        "Straße, İSTANBUL! 😀",
        "全く別の言語",
        "ab " * 500,
        None,
    ]
    assert sparse_entries(letter_grams(texts)) == [
        reference_ngrams(text or "") for text in texts
    ]
    assert sparse_entries(letter_grams([])) == []
