"""Detect and redact personal data (PII).

Regex patterns match e-mail addresses, IP addresses, card numbers and international phone numbers.
A skip-chain conditional random field (CRF) detects what they miss: names, and numbers that use
other formats or fail a checksum. Its skip edges propagate labels between matching tokens in a
document, so "Dr. Quenby" helps identify a later "Quenby". Tagging is a narrow transformation.
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, cycle, islice
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName
from riskloom.llm.batches import Texts, map_texts, share
from riskloom.llm.mention_examples import HARMLESS, generate_synthetic_example
from riskloom.llm.mentions import Mentions
from riskloom.llm.samples import collect_sample
from riskloom.llm.skip_chain import SkipChainField, TokenGraph
from riskloom.llm.spans import SPANS_TYPE, Span, sort_spans, redact

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = (HARMLESS, "name", "email_like", "card_like", "phone_like", "id_number")
SAMPLE_SIZE = 2_048
PASSAGE_LENGTH = 500

# IP addresses are fully covered by their regex, so they need no CRF label of their own.
_PATTERN_LABELS = {
    "email": "email_like",
    "ip": HARMLESS,
    "card": "card_like",
    "phone": "phone_like",
}
_LABEL_IDS = {
    kind: LABELS.index(_PATTERN_LABELS.get(kind, kind))
    for kind in PATTERN_KINDS + LABELS
}
_BATCH_SIZE = 64

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= len(_DIGIT.findall(found)) <= 15


_NUMBER_PATTERNS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation.

    E-mail addresses are scanned outwards from the at sign to keep runtime linear on long words.
    """
    scan_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_start = domain.start() + 1
        if start < domain.start():
            scan_start = domain.end()
            yield "email", start, domain.end()
    if first_digit := _DIGIT.search(text):
        for kind, pattern, is_valid in _NUMBER_PATTERNS:
            for match in pattern.finditer(text, max(first_digit.start() - 1, 0)):
                if is_valid(match[0]):
                    yield kind, *match.span()


def _allowed_label_mask(labels: np.ndarray) -> np.ndarray:
    return (labels < 0) | (labels == np.arange(len(LABELS))[:, None])


def _build_training_batch(
    examples: Sequence[tuple[str, list[Span]]],
) -> tuple[TokenGraph, np.ndarray]:
    """Build a graph and label mask. Outside known spans, words are harmless and numbers unlabelled."""
    mentions = Mentions([text for text, _ in examples])
    spans = [
        [*find_pattern_spans(text), *synthetic_spans]
        for text, synthetic_spans in examples
    ]
    labels = mentions.labels(spans, _LABEL_IDS)
    labels[(labels < 0) & mentions.is_word()] = _LABEL_IDS[HARMLESS]
    return mentions.graph(), _allowed_label_mask(labels)


def fit_crf(
    passages: Sequence[str], example_count: int = SAMPLE_SIZE
) -> SkipChainField:
    """Train the CRF on synthetic mentions inserted into ``passages``, reusing them as needed."""
    rng = Random(0)
    base_passages = islice(cycle(passages or [""]), example_count)
    examples = (generate_synthetic_example(passage, rng) for passage in base_passages)
    return SkipChainField.fit(
        list(map(_build_training_batch, batched(examples, _BATCH_SIZE)))
    )


def tag_texts(crf: SkipChainField, texts: Texts) -> list[list[Span]]:
    """Return each text's pattern matches, plus the CRF predictions conditioned on them."""
    pattern_spans = [list(find_pattern_spans(text or "")) for text in texts]
    mentions = Mentions(texts)
    known_labels = mentions.labels(pattern_spans, _LABEL_IDS)
    marginals, _ = crf.marginals(mentions.graph(), _allowed_label_mask(known_labels))
    crf_spans = mentions.spans(
        np.where(known_labels < 0, marginals.argmax(axis=0), 0), LABELS
    )
    kinds = PATTERN_KINDS + LABELS
    return [
        sort_spans(matched + predicted, kinds)
        for matched, predicted in zip(pattern_spans, crf_spans)
    ]


def _extract_passages(texts: Texts) -> list[str]:
    starts = (
        zlib.crc32(text.encode()) % max(len(text) - PASSAGE_LENGTH, 1) for text in texts
    )
    return [text[start : start + PASSAGE_LENGTH] for text, start in zip(texts, starts)]


class PersonalDataTagger:
    """Tag and redact personal data using a fitted CRF shared with the executors."""

    def __init__(self, spark: SparkSession, crf: SkipChainField):
        self._field = share(spark, crf)

    @classmethod
    def fit(
        cls, documents: DataFrame, sample_size: int = SAMPLE_SIZE
    ) -> "PersonalDataTagger":
        """Train on one ``PASSAGE_LENGTH`` passage from each of at most ``sample_size`` documents.

        No annotations are required. If there are no documents, synthetic words are used instead.
        """
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        fraction = sample_size / max(texts.count(), 1)
        sample = collect_sample(
            texts, fraction, sample_size, map_texts("text", _extract_passages, "string")
        )
        return cls(documents.sparkSession, fit_crf(sample[0].to_pylist(), sample_size))

    def spans_in(self, text: ColumnOrName) -> Column:
        """Return all PII spans in ``text``, sorted by start offset. Null or empty text has none.

        Spans of the ``PATTERN_KINDS`` never depend on the model, and may overlap each other.
        """
        shared_crf = self._field
        return map_texts(
            text, lambda texts: tag_texts(shared_crf.value, texts), SPANS_TYPE
        )

    def redacted(self, text: ColumnOrName) -> Column:
        """Replace each PII span in ``text`` with a placeholder like ``[EMAIL]``, preserving nulls."""
        shared_crf = self._field

        def redact_batch(texts: Texts) -> list[str | None]:
            return list(map(redact, texts, tag_texts(shared_crf.value, texts)))

        return map_texts(text, redact_batch, "string")


def find_personal_data(documents: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids."""
    return documents.select("doc_id", tagger.spans_in("text").alias("spans"))
