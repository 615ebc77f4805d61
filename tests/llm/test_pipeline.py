"""End-to-end corpus pipeline tests. Texts, benchmark items and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.sources.tables import small_table
from riskloom.workspace import scratch_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    make_prose,
    write_tables,
)

BENCHMARK_ITEM = make_prose("en", 30, "item")
CLEAN_ROWS = [
    {"lang": lang, "source": f"source {i % 3}", "text": make_prose(lang, 150, i)}
    for i, lang in enumerate(list(SYLLABLES) * 15)
]


@pytest.fixture
def run(spark, folder, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's output by name."""
    stage_outputs = {}

    def scratch_table_spy(df, name):
        stage_outputs[name] = scratch_table(df, name)
        return stage_outputs[name]

    def run_pipeline(docs_df):
        benchmark_df = small_table(
            spark,
            "item_id bigint, text string",
            [{"item_id": 1, "text": BENCHMARK_ITEM}],
        )
        corpus_pipeline.run(
            spark, write_tables(folder, documents=docs_df, benchmark=benchmark_df)
        )
        return stage_outputs

    monkeypatch.setattr(corpus_pipeline, "scratch_table", scratch_table_spy)
    return run_pipeline


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, run):
    injected_docs = {
        100: "1234 5678",
        101: CLEAN_ROWS[0]["text"],
        102: CLEAN_ROWS[1]["text"] + " more",
        103: f"{make_prose('en', 99, 'leak')} {BENCHMARK_ITEM}",
        104: f"{make_prose('en', 99, 'mail')} someone@mail.example",
        105: make_prose("de", 50_000, "long"),
    }
    injected_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
    ]
    docs_df = make_documents(
        spark,
        CLEAN_ROWS + injected_docs + make_edge_case_rows(make_prose("fr", 50, "odd")),
    )
    *stages, blocks_df = run(docs_df).values()

    assert all(stage_df.columns == docs_df.columns for stage_df in stages)
    remaining_ids = Counter(row.doc_id for row in docs_df.collect())
    for stage_df, dropped_ids in zip(
        stages, [(100, -1, -2, -3), (101, 102, -4), (103,), ()], strict=True
    ):
        remaining_ids -= Counter(dropped_ids)
        assert Counter(row.doc_id for row in stage_df.collect()) == remaining_ids

    redacted_by_id = {row.doc_id: row for row in stages[-1].collect()}
    assert redacted_by_id[104].text.endswith(" [EMAIL]")
    assert redacted_by_id[104].n_chars == len(redacted_by_id[104].text)
    assert all(
        redacted_by_id[i].text == row["text"] for i, row in enumerate(CLEAN_ROWS)
    )
    mixed_words = [word for row in blocks_df.collect() for word in row.text.split()]
    corpus_words = [
        word for row in redacted_by_id.values() for word in row.text.split()
    ]
    assert set(mixed_words) == set(corpus_words) and len(mixed_words) == pytest.approx(
        1.5 * len(corpus_words), abs=2
    )


def test_all_stages_handle_empty_corpus(spark, run):
    assert [stage_df.count() for stage_df in run(make_documents(spark)).values()] == [
        0
    ] * 5
