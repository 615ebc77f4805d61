"""Tests for BagMinHash and near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.bag_minhash import ShingleBags, compute_signatures
from riskloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from riskloom.llm.queries import near_duplicates as near_duplicate_query
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_unique_words,
    write_tables,
)


def reference_duplicate_clusters(texts):
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in texts
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            5 * (bags[left] & bags[right]).total()
            >= 4 * (bags[left] | bags[right]).total()
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


def apply_random_edits(words, num_edits, rng):
    result = list(words)
    for position in rng.sample(range(len(result)), num_edits):
        result[position] = str(rng.random())
    return result


def make_overlapping_texts():
    rng = Random(4)
    base = make_unique_words(150, "base")
    drift = make_unique_words(400, "drift")
    texts = [apply_random_edits(base, rng.randint(1, 4), rng) for _ in range(60)]
    texts += [drift[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        make_unique_words(60, "footer") + make_unique_words(rng.randint(3, 25), i)
        for i in range(40)
    ]
    # One pair exactly at the similarity threshold, and one just below it.
    texts += [
        make_unique_words(104, "at"),
        make_unique_words(84, "at"),
        make_unique_words(105, "below"),
        make_unique_words(84, "below"),
    ]
    # Identical shingle sets with similar and dissimilar counts.
    texts += [make_unique_words(5, "loop") * repeats for repeats in (10, 11, 30)]
    texts += [["short"], ["short"], ["short", "too"]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1, "b": 1}, {"b": 1, "c": 1}),
        ({"a": 100, "b": 7, "c": 1}, {"a": 37, "b": 20, "d": 1}),
        ({"a": 5000}, {"a": 4000}),
        ({"a": 3}, {"a": 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    left_sig, right_sig = compute_signatures(
        ShingleBags([" ".join(bag.elements()) for bag in (one, other)], 1), 4096
    )
    similarity = (one & other).total() / (one | other).total()
    assert np.mean(left_sig == right_sig) == pytest.approx(similarity, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = ["a", "x y " * 300, None, " ".join(make_unique_words(500, 1))]
    unbatched = [compute_signatures(ShingleBags([text], 5), 64)[0] for text in texts]
    assert np.array_equal(compute_signatures(ShingleBags(texts, 5), 64), unbatched)


def test_clusters_match_all_pairs_reference(spark, folder):
    texts = make_overlapping_texts()
    docs_df = make_documents(spark, map(" ".join, texts))
    expected = [
        (i, label, i == label)
        for i, label in enumerate(reference_duplicate_clusters(texts))
    ]
    assert_same_rows(
        near_duplicate_query(spark, write_tables(folder, documents=docs_df)), expected
    )


def test_clusters_are_complete_without_pivot_pairs(spark, monkeypatch):
    pairs_with_pivots = near_duplicates._pairs_with_pivots
    monkeypatch.setattr(
        near_duplicates, "_pairs_with_pivots", lambda df: pairs_with_pivots(df).limit(0)
    )
    texts = make_overlapping_texts()
    clusters_df = cluster_near_duplicates(make_documents(spark, map(" ".join, texts)))
    assert_same_rows(clusters_df, enumerate(reference_duplicate_clusters(texts)))


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    rng = Random(5)
    base = make_unique_words(200, "base")
    footer = make_unique_words(60, "footer")
    texts = [apply_random_edits(base, 1, rng) for _ in range(1000)]
    texts += [make_unique_words(20, i) + footer for i in range(1000)]
    clusters_df = cluster_near_duplicates(make_documents(spark, map(" ".join, texts)))
    assert_same_rows(clusters_df, [(i, i * (i >= 1000)) for i in range(2000)])
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    long_doc = make_unique_words(60_000, "long")
    docs_df = make_documents(
        spark,
        [
            " ".join(long_doc),
            " ".join(long_doc[99:]),
            "odd",
            *make_edge_case_rows("odd"),
            "",
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        docs_df.where("doc_id IS NULL OR doc_id NOT IN (1, 2)").distinct(),
    )
    assert "Window" not in get_physical_plan(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark)).collect() == []
