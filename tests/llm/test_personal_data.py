"""Tests for the PII tagger's patterns and CRF. All names, numbers and addresses are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from riskloom.llm.mention_examples import generate_synthetic_example
from riskloom.llm.personal_data import (
    PersonalDataTagger,
    find_personal_data,
    fit_crf,
    tag_texts,
)
from riskloom.llm.queries import personal_data_report
from riskloom.llm.skip_chain import SkipChainField, TokenGraph
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    write_tables,
)


def digits_of(found):
    return [int(char) for char in found if char.isdigit()]


def is_card(found):
    digits = digits_of(found)[::-1]
    luhn_digits = "".join(
        str(digit * (1 + position % 2)) for position, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(digits_of(found)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..+-() é😀٣\n",
    *"a b.c 1. .2 0255 256 7.7. 4111 11111111 +49 555-0100".split(),
]


def reference_spans(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [entry for *_, entry in spans]


def make_passage(seed):
    return " ".join(make_prose("en", 9, (seed, i)).capitalize() + "." for i in range(8))


@pytest.fixture(scope="module")
def field():
    return fit_crf([make_passage(i) for i in range(500)])


def find_tagged_values(crf, text):
    return [(kind, text[start:end]) for kind, start, end in tag_texts(crf, [text])[0]]


def test_pattern_spans_match_regex_reference_and_are_always_reported(spark, folder):
    rng = Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(1500)]
    texts += [
        "Word and " * 50_000 + "a@b.example",
        "a@b.c@d.e f@g.h_i@j.k",
        "1.2.3.4.5.6.7.8",
    ]
    rows = [
        {"doc_id": i, "text": text} for i, text in enumerate(texts)
    ] + make_edge_case_rows(texts[0])
    report_df = personal_data_report(
        spark, write_tables(folder, documents=make_documents(spark, rows))
    )

    spans = {row["doc_id"]: reference_spans(row["text"]) for row in rows}
    expected = [
        (
            row["doc_id"],
            *[
                sum(entry.startswith(kind) for entry in spans[row["doc_id"]])
                for kind in PATTERNS
            ],
            hashlib.sha256(",".join(spans[row["doc_id"]]).encode()).hexdigest(),
        )
        for row in rows
    ]
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3, 4))
    actual = report_df.collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(set(spans[row.doc_id]) <= set(row.spans.split(",")) for row in actual)
    assert "Exchange" not in get_physical_plan(report_df)


def test_very_long_word_is_tagged_in_linear_time(field):
    assert [
        kind for kind, _ in find_tagged_values(field, "a" * 500_000 + " x@y.example")
    ] == ["email"]


def test_skip_edge_propagates_name_label_to_distant_mention_without_cue(field):
    text_without_cue = f"{make_passage(-1)} Then we saw Quenby in Paris again."
    assert find_tagged_values(field, text_without_cue) == []
    assert (
        find_tagged_values(field, f"We met Dr. Quenby today. {text_without_cue}")
        == [("name", "Quenby")] * 2
    )


def test_repetition_neither_suppresses_nor_creates_name_labels(field):
    assert (
        len(
            find_tagged_values(
                field, "Dear Anna Quenby, hello. " + "We saw Quenby again. " * 40
            )
        )
        == 41
    )
    assert find_tagged_values(field, "Quenby " * 300) == []


def test_phone_label_propagates_across_number_formats(field):
    assert find_tagged_values(field, "It costs 5550134 in all.") == []
    expected = [("phone_like", "555-0134"), ("phone_like", "5550134")]
    assert (
        find_tagged_values(field, "Please call 555-0134 today, that is 5550134 in all.")
        == expected
    )


def test_precision_and_recall_on_held_out_mentions(field):
    rng = Random(99)
    texts, true_spans = zip(
        *[generate_synthetic_example(make_passage(-i), rng) for i in range(1, 200)]
    )
    true_names, predicted_names = (
        {
            (i, span)
            for i, doc_spans in enumerate(spans)
            for span in doc_spans
            if span[0] == "name"
        }
        for spans in (true_spans, tag_texts(field, texts))
    )
    assert len(true_names & predicted_names) > 0.9 * max(
        len(true_names), len(predicted_names)
    )
    assert tag_texts(field, [make_passage(-i) for i in range(1, 200)]) == [[]] * 199


def test_tags_are_independent_of_batching(field):
    texts = [
        "I wrote to Dr.",
        "Quenby left",
        None,
        "Dr. Quenby",
        "call",
        "555-0134",
        "",
    ]
    assert tag_texts(field, texts) == [tag_texts(field, [text])[0] for text in texts]


def test_beliefs_approximate_exact_marginals_on_cyclic_graph():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(5, 3))
    potentials = rng.normal(0, 0.5, (2, 3, 3))
    chain_edges = (np.array([0, 2]), np.array([1, 3]))
    skip_edges = (np.array([0, 1]), np.array([2, 3]))
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_groups = zip(potentials, (chain_edges, skip_edges))
        edge_scores = [
            potential[labels[src], labels[dst]].sum()
            for potential, (src, dst) in edge_groups
        ]
        exact[labels, range(4)] += np.exp(
            weights[range(4), labels].sum() + sum(edge_scores)
        )
    graph = TokenGraph(np.arange(4)[None], chain_edges, skip_edges)
    beliefs, _ = SkipChainField(np.arange(4), weights, potentials).marginals(
        graph, True
    )
    assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=0.01)


def test_redaction_preserves_non_pii_text(spark, field):
    docs_df = make_documents(
        spark, ["é Dr. Quenby: q@mail.example, 4111111111111112", "plain", "", None]
    )
    redacted_df = docs_df.select(PersonalDataTagger(spark, field).redacted("text"))
    assert_same_rows(
        redacted_df, zip(["é Dr. [NAME]: [EMAIL], [CARD_LIKE]", "plain", "", None])
    )


def test_empty_input_returns_no_rows(spark):
    tagger = PersonalDataTagger.fit(make_documents(spark), sample_size=64)
    assert find_personal_data(make_documents(spark), tagger).collect() == []
