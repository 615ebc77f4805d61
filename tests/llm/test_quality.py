"""Tests for the ordinal quality model on held-out ratings. The rated texts are synthetic."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from riskloom.llm.quality import (
    OrdinalModel,
    QualityGrader,
    grade_documents,
    text_features,
)
from riskloom.llm.queries import read_corpus_table, is_held_out, quality_grades
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_documents, make_edge_case_rows, make_prose

GRADES = (1, 2, 4, 5)


def make_graded_text(grade, seed):
    """Generate text with one more distinct toxic word for each step down in grade."""
    toxic_words = Random(seed).sample(
        ["zork", "blix", "quaff"], 3 - GRADES.index(grade)
    )
    return " ".join([make_prose("en", 30, seed), *toxic_words])


def make_ratings(spark, pairs=()):
    rows = [{"doc_id": doc_id, "grade": grade} for doc_id, grade in pairs]
    return small_table(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def grader(spark):
    ratings = list(enumerate(GRADES * 200))
    docs_df = make_documents(
        spark, [make_graded_text(grade, doc_id) for doc_id, grade in ratings]
    )
    invalid_ratings = [(None, 1), (0, None), (10_000, 9)]
    return QualityGrader.fit(
        docs_df,
        make_ratings(spark, ratings + ratings[:9] + invalid_ratings),
        sample_size=500,
    )


def test_loss_gradients_match_finite_differences():
    matrix = text_features(["a b", "b c", "c", "a", "a c"])
    ranks = np.array([0, 1, 2, 3, 1])
    weights = np.zeros(2**18)
    weights[matrix.features] = np.random.default_rng(0).normal(
        0, 0.3, len(matrix.features)
    )
    model = OrdinalModel(np.array(GRADES), weights, np.array([-1.0, 0.2, 1.5]))

    def loss(shift):
        tail_probs = replace(model, thresholds=model.thresholds + shift).tails(matrix)
        return -np.log(-np.diff(tail_probs)[range(5), ranks])

    score_grads, threshold_grads = model.loss_slopes(matrix, ranks)
    assert score_grads == pytest.approx((loss(-1e-6) - loss(0)) / 1e-6, abs=1e-4)
    numerical_grads = [
        (loss(shift) - loss(0)).sum() / 1e-6 for shift in 1e-6 * np.eye(3)
    ]
    assert threshold_grads == pytest.approx(numerical_grads, abs=1e-4)


def test_predicted_grades_match_held_out_ratings(spark, grader):
    true_grades = GRADES * 25
    docs_df = make_documents(
        spark,
        [make_graded_text(grade, f"new {i}") for i, grade in enumerate(true_grades)],
    )
    graded_df = grade_documents(docs_df, grader, min_grade=3)
    graded = sorted(graded_df.collect())
    assert grader.model.grades.tolist() == list(GRADES)
    assert np.all(np.diff(grader.model.thresholds) > 0)
    assert (
        np.abs([row.expected_grade for row in graded] - np.array(true_grades)).mean()
        < 0.3
    )
    assert [row.keep for row in graded] == [grade >= 3 for grade in true_grades]
    assert "Exchange" not in get_physical_plan(graded_df)


def test_grades_edge_case_rows_and_does_not_truncate_long_texts(spark, grader):
    clean_text = make_prose("en", 30, "long") + " "
    docs_df = make_documents(
        spark,
        [
            clean_text * 5_000,
            clean_text * 5_000 + "zork blix",
            *make_edge_case_rows(clean_text),
        ],
    )
    graded = grade_documents(docs_df, grader, min_grade=5).collect()
    by_id = {row.doc_id: row[1:] for row in graded}
    assert len(graded) == 8 and all(0 <= row.tail_probability <= 1 for row in graded)
    assert by_id[0][-1] and not by_id[1][-1]
    assert by_id[-1] == by_id[-2] == by_id[-3] and by_id[-4] == by_id[None]


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, None, True)), ([(0, 2)], (2.0, 0.0, False))]
)
def test_fit_with_zero_or_one_rating(spark, rated, expected):
    docs_df = make_documents(spark, [None])
    grader = QualityGrader.fit(docs_df, make_ratings(spark, rated))
    assert_same_rows(grade_documents(docs_df, grader, min_grade=3), [(0, *expected)])
    assert grade_documents(make_documents(spark), grader, min_grade=3).collect() == []


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels").where(is_held_out())
    rows = quality_grades(spark, data_dir).join(labels_df, "doc_id").collect()
    assert np.mean([row.keep for row in rows if row.quality and not row.toxic]) > 0.95
    assert np.mean([row.keep for row in rows if not row.quality]) < 0.05
