"""Two-stage language identification: first the family, then the language within it.

A one-vs-rest linear SVM per family selects the family. One-vs-one classifiers within that family
then vote on the language, so closely related languages are separated by weights trained on just
that pair. All classifiers use hashed character n-grams of the full text.
Prediction is a narrow transformation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain, combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName
from riskloom.llm.arrays import run_offsets, run_sums
from riskloom.llm.batches import Texts, map_texts, share
from riskloom.llm.samples import collect_training_sample
from riskloom.llm.sparse import FEATURE_COUNT, SparseRows, to_feature_indices, sigmoid
from riskloom.llm.text import Characters

UNDETERMINED = "und"
SAMPLE_SIZE = 4_000
# Each classifier takes 1 MB, so this caps the size of the broadcast model.
MAX_CLASSIFIERS = 400

# Closely related languages by ISO 639-1 code. Any other language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
_SVM_COST = 10.0
_SVM_EPOCHS = 8
# Mixed-language text is scored in passages of this many characters. Passages that span a language
# switch are ambiguous, so only a fraction of the passages need a confident prediction.
_PASSAGE_LENGTH = 200
_MIN_CONFIDENT_FRACTION = 2 / 3


def letter_grams(texts: Texts) -> SparseRows:
    """Extract hashed lowercase character n-grams, collapsing runs of non-letters to one separator.

    A text with no letters produces an empty row.
    """
    characters = Characters(texts)
    is_letter = characters.mapped(str.isalpha)
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    symbols = (characters.lower_case() * is_letter).take(positions).astype(np.uint32)
    offsets = np.searchsorted(positions, characters.offsets)
    text_starts = offsets[offsets < len(positions)]

    features = np.empty((_MAX_NGRAM_LENGTH, len(positions)), np.uint32)
    hashes = symbols * _NGRAM_HASH_MULTIPLIER
    features[0] = to_feature_indices(hashes)
    for order in range(1, _MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = _NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        hashes += symbols + order
        hashes *= _NGRAM_HASH_MULTIPLIER
        features[order] = to_feature_indices(hashes)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    return SparseRows.counted(len(texts), row_indices, features).root_shares()


def _fit_svm(rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights that give the log odds of label +1 vs. -1, ignoring rows with label 0.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., ICML 2008).
    """
    train_indices = np.flatnonzero(labels)
    weights = np.zeros(FEATURE_COUNT, np.float32)
    duals = np.zeros(len(rows))
    diag_term = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for i in rng.permutation(train_indices):
            features, values = rows.row(i)
            margin = labels[i] * (weights.take(features) @ values)
            step = max((1 - margin - diag_term * duals[i]) / (1 + diag_term), -duals[i])
            if step:
                duals[i] += step
                weights[features] += np.float32(step * labels[i]) * values
    return weights * np.float32(
        _fit_platt_scale((labels * rows.dot(weights))[train_indices])
    )


def _fit_platt_scale(margins: np.ndarray) -> float:
    """Fit the factor that converts margins to log odds (Platt scaling with smoothed targets)."""
    target = (len(margins) + 1) / (len(margins) + 2)
    scale = 0.0
    for _ in range(30):
        probs = sigmoid(scale * margins)
        scale += (target - probs) @ margins / (probs * (1 - probs) @ margins**2 + 1e-9)
    return scale


@dataclass(frozen=True)
class _FamilyClassifier:
    name: str
    languages: Sequence[str]
    against_others: np.ndarray
    duels: Mapping[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, name: str, languages: Sequence[str], rows: SparseRows, labels: np.ndarray
    ):
        one_hot = [(labels == language).astype(float) for language in languages]
        pairwise_weights = {
            (i, j): _fit_svm(rows, one_hot[i] - one_hot[j])
            for i, j in combinations(range(len(languages)), 2)
        }
        return cls(
            name, languages, _fit_svm(rows, 2 * sum(one_hot) - 1), pairwise_weights
        )

    def vote(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language index by one-vs-one vote, and its lowest pairwise probability."""
        votes = np.zeros((len(self.languages), len(rows)))
        min_probs = np.ones_like(votes)
        for pair, weights in self.duels.items():
            log_odds = rows.dot(weights)
            for lang_idx, probs in zip(pair, (sigmoid(log_odds), sigmoid(-log_odds))):
                votes[lang_idx] += probs > 0.5
                min_probs[lang_idx] = np.minimum(min_probs[lang_idx], probs)
        predictions = np.argmax(votes + min_probs, axis=0)
        return predictions, min_probs[predictions, np.arange(len(rows))]


def _predict(families: Sequence[_FamilyClassifier], texts: Texts) -> list[tuple]:
    predictions = [(None, UNDETERMINED, 0.0)] * len(texts)
    if not families:
        return predictions
    rows = letter_grams(texts)
    family_probs = (
        np.array([sigmoid(rows.dot(family.against_others)) for family in families])
        + 1e-12
    )
    family_probs /= family_probs.sum(axis=0)
    best_family = np.where(rows.sizes() > 0, family_probs.argmax(axis=0), -1)
    for family_idx in np.unique(best_family[best_family >= 0]):
        family, row_indices = families[family_idx], np.flatnonzero(
            best_family == family_idx
        )
        for row_idx, lang_idx, lang_prob in zip(
            row_indices, *family.vote(rows.take(row_indices))
        ):
            score = family_probs[family_idx, row_idx] * lang_prob
            predictions[row_idx] = (family.name, family.languages[lang_idx], score)
    return predictions


def _predict_scores(families: Sequence[_FamilyClassifier], texts: Texts) -> np.ndarray:
    return np.array([score for *_, score in _predict(families, texts)])


def _is_identified(
    families: Sequence[_FamilyClassifier], texts: Texts, min_score: float
) -> np.ndarray:
    scores = _predict_scores(families, texts)
    is_confident = scores > min_score
    uncertain_indices = np.flatnonzero((scores > 0) & ~is_confident)
    if len(uncertain_indices):
        split_texts = [
            list(map("".join, batched(texts[i], _PASSAGE_LENGTH)))
            for i in uncertain_indices
        ]
        passages = list(chain(*split_texts))
        offsets = run_offsets(list(map(len, split_texts)))
        scores, lengths = _predict_scores(families, passages), np.array(
            list(map(len, passages))
        )
        confident_chars, scored_chars = (
            run_sums(lengths * (scores > cutoff), offsets) for cutoff in (min_score, 0)
        )
        is_confident[uncertain_indices] = (
            confident_chars >= _MIN_CONFIDENT_FRACTION * scored_chars
        )
    return is_confident


class LanguageIdentifier:
    """Fitted language classifiers, broadcast to the executors."""

    def __init__(self, spark: SparkSession, families: Sequence[_FamilyClassifier]):
        self._families = share(spark, families)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns of at most ``sample_size`` documents.

        The sample is balanced across languages. Documents with a null language or no letters are
        ignored. Raises ``ValueError`` if more than ``MAX_CLASSIFIERS`` classifiers are needed.
        """
        labelled_df = documents.select("doc_id", "text", F.col("lang").alias("label"))
        labelled_df = labelled_df.dropna(subset="label")
        label_counts = labelled_df.groupBy("label").count().take(MAX_CLASSIFIERS + 1)
        if not label_counts:
            return cls(documents.sparkSession, [])
        family_sizes = map(
            len,
            _group_by_family([label for label, _ in label_counts], families).values(),
        )
        if sum(1 + size * (size - 1) // 2 for size in family_sizes) > MAX_CLASSIFIERS:
            raise ValueError(
                f"these languages need more than {MAX_CLASSIFIERS} machines"
            )

        label_rates = [
            (label, sample_size / len(label_counts) / count)
            for label, count in label_counts
        ]
        sampling_rate = F.create_map(*map(F.lit, chain(*label_rates)))[F.col("label")]
        rows, labels = collect_training_sample(
            labelled_df, sampling_rate, sample_size, letter_grams
        )
        nonempty_indices = np.flatnonzero(rows.sizes())
        rows, labels = rows.take(nonempty_indices), labels[nonempty_indices]
        sampled_families = _group_by_family(np.unique(labels).tolist(), families)
        classifiers = [
            _FamilyClassifier.fit(*family, rows, labels)
            for family in sampled_families.items()
        ]
        return cls(documents.sparkSession, classifiers)

    def language_of(self, text: ColumnOrName) -> Column:
        """Predict a struct of ``family``, ``lang`` and their joint confidence ``score`` (0 to 1).

        The language is ``und``, with score 0, if the text is null or has no letters, or if the
        model has no classifiers. Exact ties go to the language that sorts first.
        """
        families = self._families
        result_type = "struct<family: string, lang: string, score: double>"
        return map_texts(
            text, lambda texts: _predict(families.value, texts), result_type
        )

    def is_identified(self, text: ColumnOrName, min_score: float) -> Column:
        """Check whether ``text`` scores above ``min_score`` overall, or in two thirds of its passages.

        A text with long quotes in a second known language scores low overall even though each part
        scores high. False if the text is null or has no letters, or if the model has no classifiers.
        """
        families = self._families
        return map_texts(
            text,
            lambda texts: _is_identified(families.value, texts, min_score),
            "boolean",
        )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list]:
    language_to_family = {
        language: name for name, members in families.items() for language in members
    }
    groups = {}
    for language in sorted(languages):
        groups.setdefault(language_to_family.get(language, language), []).append(
            language
        )
    return groups


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang`` and ``score`` for every row, including duplicates."""
    predictions_df = documents.select(
        "doc_id", identifier.language_of("text").alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def keep_identified(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows confidently identified as one or more known languages, preserving all columns."""
    return documents.where(identifier.is_identified("text", min_score))
