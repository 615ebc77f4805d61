"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document. Ordered thresholds convert
the score to tail probabilities, ``P(grade >= g) = sigmoid(score - threshold[g])``, which are
therefore always monotonic in the grade. Grading is a narrow transformation.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName
from riskloom.llm.arrays import combine, concat_ranges
from riskloom.llm.batches import Texts, map_texts, share
from riskloom.llm.samples import collect_training_sample
from riskloom.llm.sparse import FEATURE_COUNT, SparseRows, sigmoid
from riskloom.llm.text import Characters, Words, run_hashes

SAMPLE_SIZE = 20_000

# The lowest feature indices encode token shapes; the rest encode vocabulary.
_FORM_FEATURES = 4_096
_FORM_WEIGHT = 8.0
_LONG_TOKEN_LENGTH = 16
_STEM_LENGTH = 5

_BATCH_SIZE = 128
_TRAINING_STEPS = 1_000
_LEARNING_RATE = 2.0
_L1_PENALTY = 0.0002


def _character_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def text_features(texts: Texts) -> SparseRows:
    """Extract hashed word and stem features and relative token shape frequencies for each text.

    Word features are binary, so a single insult has the same weight regardless of text length.
    A token's shape consists of its first and last character classes, whether it is long, and
    whether it repeats the previous token.
    """
    characters = Characters(texts)
    tokens = Words.as_written(characters)
    words = Words.folded(characters)
    char_classes = characters.mapped(_character_class, np.int32)
    text_ids = tokens.owners()
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[1:] = (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    is_long = tokens.ends - tokens.starts > _LONG_TOKEN_LENGTH
    shapes = combine(
        char_classes[tokens.starts],
        char_classes[tokens.ends - 1],
        2 * is_long + is_repeat,
    )

    has_stem = words.ends - words.starts > _STEM_LENGTH
    lengths = np.full(has_stem.sum(), _STEM_LENGTH)
    stems = run_hashes(
        characters.lower_case()[concat_ranges(words.starts[has_stem], lengths)], lengths
    )
    term_hashes = np.concatenate([words.hashes, stems])
    term_features = _FORM_FEATURES + term_hashes % (FEATURE_COUNT - _FORM_FEATURES)
    rows = SparseRows.counted(
        len(texts),
        np.concatenate([text_ids, words.owners(), words.owners()[has_stem]]),
        np.concatenate([shapes % _FORM_FEATURES, term_features]),
    )
    frequencies = rows.values / np.repeat(tokens.counts, rows.sizes())
    values = np.where(rows.features < _FORM_FEATURES, _FORM_WEIGHT * frequencies, 1.0)
    return replace(rows, values=values.astype(np.float32))


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with ascending grades and thresholds.

    ``thresholds[i]`` separates ``grades[i]`` from ``grades[i + 1]``.
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows, ratings: np.ndarray) -> "OrdinalModel":
        """Maximise the L1-regularised likelihood using dual averaging with adaptive step sizes.

        The thresholds are parameterised as the first threshold plus log gaps, which keeps them
        ordered.
        """
        grades, ranks = np.unique(ratings, return_inverse=True)
        weights = _DualAveraging(FEATURE_COUNT, _L1_PENALTY)
        threshold_params = _DualAveraging(len(grades) - 1)
        rng = np.random.default_rng(0)

        def build_model() -> OrdinalModel:
            increments = np.concatenate(
                [threshold_params.values[:1], np.exp(threshold_params.values[1:])]
            )
            return cls(grades, weights.values, np.cumsum(increments))

        for _ in range(_TRAINING_STEPS):
            batch_indices = rng.integers(len(rows), size=_BATCH_SIZE)
            batch = rows.take(batch_indices)
            score_grad, threshold_grad = build_model().loss_slopes(
                batch, ranks[batch_indices]
            )
            param_grad = np.cumsum(threshold_grad[::-1])[::-1]
            param_grad[1:] *= np.exp(threshold_params.values[1:])
            weights.step(batch.weighted_sum(score_grad) / _BATCH_SIZE)
            threshold_params.step(param_grad / _BATCH_SIZE)
        return build_model()

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and grade, plus a trailing column of zeros."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return sigmoid(rows.dot(self.weights)[:, None] - bounds)

    def loss_slopes(
        self, rows: SparseRows, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients with respect to row scores and thresholds."""
        tails = self.tails(rows)
        row_indices = np.arange(len(rows))
        p_at_least = tails[row_indices, ranks]
        p_above = tails[row_indices, ranks + 1]
        gaps = np.diff(self.thresholds, prepend=-np.inf, append=np.inf)
        gap_term = 1 / np.expm1(gaps[ranks])
        bound_grad = np.bincount(ranks, 1 - p_at_least + gap_term, tails.shape[1])
        bound_grad -= np.bincount(ranks + 1, p_above + gap_term, tails.shape[1])
        return p_at_least + p_above - 1, bound_grad[1:-1]


class _DualAveraging:
    """AdaGrad optimiser with L1 regularisation (Duchi, Hazan and Singer, JMLR 2011)."""

    def __init__(self, size: int, penalty: float = 0.0):
        self.values, self._sums, self._squares = np.zeros((3, size), np.float32)
        self._penalty, self._steps = penalty, 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient.astype(np.float32)
        self._steps += 1
        self._sums += gradient
        self._squares += gradient**2
        l1_threshold = self._penalty * self._steps
        thresholded_sums = self._sums - self._sums.clip(-l1_threshold, l1_threshold)
        self.values = (
            -_LEARNING_RATE * thresholded_sums / (0.1 + np.sqrt(self._squares))
        )


class QualityGrader:
    """Wraps a fitted model shared with the executors. ``model`` is ``None`` without ratings."""

    def __init__(self, spark: SparkSession, model: OrdinalModel | None):
        self.model = model
        self._shared = share(spark, model)

    @classmethod
    def fit(
        cls, documents: DataFrame, ratings: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> "QualityGrader":
        """Train on at most ``sample_size`` rows of ``ratings`` (``doc_id``, integer ``grade``).

        Ratings that contain a null or match no document are ignored. Multiple ratings of the
        same document are not deduplicated.
        """
        ratings = ratings.select("doc_id", F.col("grade").alias("label")).dropna()
        fraction = sample_size / max(ratings.count(), 1)
        # Sample both sides on the join key so that only the sampled texts are shuffled.
        is_sampled = (
            F.xxhash64(F.col("doc_id").cast("string")) / 2.0**64 + 0.5 <= fraction
        )
        texts = documents.select("doc_id", "text").where(is_sampled)
        labelled_texts = texts.join(ratings.where(is_sampled), "doc_id")
        rows, grades = collect_training_sample(
            labelled_texts, 1.0, sample_size, text_features
        )
        return cls(
            documents.sparkSession,
            OrdinalModel.fit(rows, grades) if len(rows) else None,
        )

    def grade_of(self, text: ColumnOrName, min_grade: int) -> Column:
        """Return a struct column of ``expected_grade`` and ``tail_probability``, which is
        ``P(grade >= min_grade)``.

        The full text is scored, and null text is treated as empty. Both fields are null if there
        were no ratings to train on.
        """
        shared_model = self._shared

        def grade_batch(texts: Texts) -> list[tuple]:
            if (model := shared_model.value) is None:
                return [(None, None)] * len(texts)
            tails = model.tails(text_features(texts))
            expected_grades = ((tails[:, :-1] - tails[:, 1:]) * model.grades).sum(
                axis=1
            )
            return list(
                zip(expected_grades, tails[:, np.searchsorted(model.grades, min_grade)])
            )

        return map_texts(
            text,
            grade_batch,
            "struct<expected_grade: double, tail_probability: double>",
        )


def grade_documents(
    documents: DataFrame,
    grader: QualityGrader,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for every row.

    ``keep`` is true if ``P(grade >= min_grade)`` is null or at least ``min_probability``.
    Duplicate rows get identical results.
    """
    graded = documents.select(
        "doc_id", grader.grade_of("text", min_grade).alias("graded")
    )
    should_keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return graded.select("doc_id", "graded.*").withColumn("keep", should_keep)
