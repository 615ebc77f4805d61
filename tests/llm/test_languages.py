"""Test language identification on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.languages import (
    LanguageIdentifier,
    identify_languages,
    keep_identified,
    letter_grams,
)
from riskloom.llm.queries import read_corpus_table, document_languages
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    make_prose,
    write_tables,
)

LANGUAGES = ["en"] * 400 + ["de", "fr", "es"] * 40
ROWS = [
    {"lang": lang, "text": make_prose(lang, 25, i)} for i, lang in enumerate(LANGUAGES)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def identifier(spark):
    unlisted_rows = [{"lang": "unlisted", "text": "αβγ δεζ " * i} for i in range(1, 30)]
    invalid_rows = [{"lang": None, "text": "word"}, {"lang": "blank", "text": None}]
    return LanguageIdentifier.fit(
        make_documents(spark, ROWS + unlisted_rows + invalid_rows), sample_size=200
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    held_out = (
        document_languages(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    rows = [
        row | {"lang": "wrong"} if is_held_out(i) else row for i, row in enumerate(ROWS)
    ]
    result_df = document_languages(
        spark, write_tables(folder, documents=make_documents(spark, rows))
    )
    expected = [(i, is_held_out(i), lang) for i, lang in enumerate(LANGUAGES)]
    assert_same_rows(result_df.select("doc_id", "held_out", "lang_pred"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_predicts_language_and_family(spark, identifier):
    texts = [*(make_prose(lang, 30, "new").upper() for lang in SYLLABLES), "δεζ αβγ"]
    predictions = sorted(
        identify_languages(make_documents(spark, texts), identifier).collect()
    )
    families = ["germanic", "germanic", "romance", "romance", "unlisted"]
    assert [row[1:3] for row in predictions] == list(
        zip(families, [*SYLLABLES, "unlisted"])
    )
    assert all(0.65 < row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, identifier):
    long_text = make_prose("fr", 2_000, 0) + " " + make_prose("de", 100_000, 0)
    docs_df = make_documents(
        spark, [long_text, "12 + 3 😀", *make_edge_case_rows(make_prose("es", 30, 0))]
    )
    result_df = identify_languages(docs_df, identifier)
    expected = [
        (0, "de"),
        *[(doc_id, "und") for doc_id in (1, -1, -2, -3)],
        (-4, "es"),
        (-4, "es"),
    ]
    assert_same_rows(result_df.select("doc_id", "lang"), [*expected, (None, "es")])
    assert {row.score for row in result_df.collect() if row.lang == "und"} == {0.0}
    assert_same_rows(
        keep_identified(docs_df, identifier), docs_df.where("length(text) > 20")
    )


def test_keeps_bilingual_texts_and_drops_unknown_languages(spark, identifier):
    bilingual = [
        f"{make_prose(first_lang, word_count, 1)}\n{make_prose(second_lang, 400 - word_count, 2)}"
        for first_lang, second_lang in combinations(SYLLABLES, 2)
        for word_count in range(140, 261, 20)
    ]
    docs_df = make_documents(
        spark, [*bilingual, "это совсем другой язык " * 50, "全く別の言語" * 99]
    )
    assert (
        sum(
            row.score <= 0.65
            for row in identify_languages(docs_df, identifier).collect()
        )
        > 8
    )
    assert_same_rows(
        keep_identified(docs_df, identifier),
        docs_df.where(f"doc_id < {len(bilingual)}"),
    )


def test_features_do_not_depend_on_other_texts():
    texts = ["ab", None, "...", "c", "Dé f!"]
    batch_features = letter_grams(texts)
    for i, text in enumerate(texts):
        assert np.array_equal(batch_features.row(i), letter_grams([text]).row(0))


@pytest.mark.parametrize(
    ("taught", "lang"), [([], "und"), ([{"lang": "en"}], "und"), (ROWS[:1] * 2, "en")]
)
def test_fits_on_empty_or_minimal_training_data(spark, taught, lang):
    identifier = LanguageIdentifier.fit(make_documents(spark, taught))
    assert (
        identify_languages(make_documents(spark, ["word"]), identifier).first().lang
        == lang
    )
    assert identify_languages(make_documents(spark), identifier).collect() == []
