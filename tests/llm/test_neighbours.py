"""Tests for collision-counting nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from riskloom.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    find_nearest_neighbours,
)
from riskloom.llm.queries import read_corpus_table, embedding_neighbours
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors(spark, pairs=()):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return with_conflicting_columns(
        small_table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def recall(neighbours, matrix):
    """Return mean recall@5 with every 50th row as a query; also check scores and rank order."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    recalls = []
    for query_id in range(0, len(matrix), 50):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row.query_id == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        recalls.append(len(set(ids) & set(np.argsort(-cosines)[:5])) / 5)
    return np.mean(recalls)


def test_recall_on_the_sample_embeddings(spark, data_dir):
    rows = read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert recall(embedding_neighbours(spark, data_dir).collect(), matrix) >= 0.9


def test_recall_over_several_shards_and_blocks(spark):
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(3000, 32)) * rng.uniform(0.1, 10, (3000, 1))
    vectors_df = make_vectors(spark, enumerate(matrix))
    settings = SearchSettings(shard_vectors=1000, block_queries=25)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 5, settings
    )
    assert recall(neighbours_df.collect(), matrix) >= 0.95


def test_few_candidates_are_scored_when_neighbours_are_close(monkeypatch):
    rng, scored = np.random.default_rng(8), []
    matrix = rng.normal(np.repeat(rng.normal(size=(200, 64)), 10, axis=0), 0.3)
    index = CollisionIndex(np.arange(2000), matrix, SearchSettings())
    original_cosines = index._cosines
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda *args: scored.extend(args[0]) or original_cosines(*args),
    )
    ids, _ = index.nearest(0, matrix[0], 5)
    assert set(ids) < set(range(1, 10)) and len(scored) < 100


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = make_vectors(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 2"), vectors_df, 4, SearchSettings(shard_vectors=70)
    )
    assert_same_rows(
        neighbours_df, [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0), (2, 4, 4, 1.0)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1, 0]),
        (1, [-1e-300, 0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [1]),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors_df = make_vectors(spark, [*valid, (None, [1, 0]), *enumerate(invalid, 4)])
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id NOT IN (1, 2)"), vectors_df, 5
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, math.sqrt(0.5)), (0, 2, 1, -1.0)])


def test_empty_tables(spark):
    single_row_df = make_vectors(spark, [(1, [1.0])])
    empty_df = make_vectors(spark)
    assert find_nearest_neighbours(single_row_df, empty_df, 5).collect() == []
    assert find_nearest_neighbours(empty_df, single_row_df, 5).collect() == []
