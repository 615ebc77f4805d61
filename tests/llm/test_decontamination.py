"""Test pigeonhole matching against a reference edit distance, using synthetic items and edits."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    Benchmark,
    MatchTolerance,
    find_best_match_end,
    drop_contaminated,
    find_leaks,
)
from riskloom.llm.queries import benchmark_leaks
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
    make_unique_words,
    write_tables,
)

BENCHMARK_ITEM = "Which river runs past the old mill of Quenby in late spring?"


def reference_edit_distances(pattern, text):
    """Return the minimum edit distance to a substring of ``text`` ending at each position."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def items(spark, pairs=()):
    rows = [{"item_id": item_id, "text": text} for item_id, text in pairs]
    return with_conflicting_columns(
        small_table(spark, "item_id bigint, text string", rows)
    )


def apply_random_edits(tokens, edit_count, rng):
    result = list(tokens)
    for _ in range(edit_count):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[], ["x"], ["x", result[index]]])
    return result


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=80))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("block_bytes", [1_000_000, 1_000])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(2)
    vocabulary = make_unique_words(6, "vocabulary")
    patterns = [
        rng.choices(vocabulary, k=length) for length in (8, 9, 10, 14, 15, 23, 40, 90)
    ]
    texts = [
        rng.choices(vocabulary, k=rng.choice([0, 30]))
        + apply_random_edits(pattern, rng.randint(0, len(pattern) // 5 + 2), rng)
        + rng.choices(vocabulary, k=rng.choice([0, 30]))
        for pattern in patterns * 8
    ]
    benchmark = Benchmark(
        items(spark, enumerate(map(" ".join, patterns))), block_bytes=block_bytes
    )
    leaks_by_doc = dict(
        find_leaks(make_documents(spark, map(" ".join, texts)), benchmark).collect()
    )

    assert 10 < sum(map(bool, leaks_by_doc.values())) < len(texts)
    for doc_id, text in enumerate(texts):
        distances = [
            min(reference_edit_distances(pattern, text)) for pattern in patterns
        ]
        expected = [
            (i, dist)
            for i, dist in enumerate(distances)
            if dist <= len(patterns[i]) // 5
        ]
        assert [leak[:2] for leak in leaks_by_doc[doc_id]] == expected
        for leak in leaks_by_doc[doc_id]:
            passage = " ".join(text)[leak.start : leak.end].split()
            assert (
                reference_edit_distances(patterns[leak.item_id], passage)[-1]
                == leak.edits
            )


def test_handles_edge_case_documents_and_items(spark, folder):
    noisy_text = "!! ".join(BENCHMARK_ITEM.upper().split())
    halves = BENCHMARK_ITEM[:30], BENCHMARK_ITEM[30:]
    docs_df = make_documents(
        spark,
        [
            "pad " * 200_000 + BENCHMARK_ITEM,
            noisy_text,
            *halves,
            *make_edge_case_rows(BENCHMARK_ITEM),
        ],
    )
    items_df = items(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (1, None),
            (2, ""),
            (3, "pad pad"),
        ],
    )
    report_df = benchmark_leaks(
        spark, write_tables(folder, documents=docs_df, benchmark=items_df)
    )
    match_end = len(BENCHMARK_ITEM) - 1
    assert_same_rows(
        report_df,
        [
            (0, True, 2, 7, 0, 800_000, 800_000 + match_end),
            (1, True, 2, 7, 0, 0, len(noisy_text) - 1),
            *[(doc_id, True, 2, 7, 0, 0, match_end) for doc_id in (-4, -4, None)],
            *[
                (doc_id, False, 0, None, None, None, None)
                for doc_id in (2, 3, -1, -2, -3)
            ],
        ],
    )
    assert "Exchange" not in get_physical_plan(report_df)


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents(spark, [BENCHMARK_ITEM, "something else", None])
    clean_df = drop_contaminated(
        docs_df, Benchmark(items(spark, [(None, BENCHMARK_ITEM)]))
    )
    assert_same_rows(clean_df, docs_df.where("doc_id > 0"))


def test_large_benchmark_falls_back_to_join_with_same_results(
    spark, configure, monkeypatch
):
    prefix = "which of the following is"
    questions = [" ".join([prefix, *make_unique_words(10, i)]) for i in range(60)]
    edge_case_items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "pad pad"),
    ]
    items_df = items(spark, [*enumerate(questions, 100), *edge_case_items])
    texts = [
        prefix,
        " ".join(questions),
        "pad " * 50_000 + BENCHMARK_ITEM,
        *[questions[0]] * 30,
    ]
    docs_df = make_documents(spark, texts + make_edge_case_rows(BENCHMARK_ITEM))
    expected = find_leaks(docs_df, Benchmark(items_df)).collect()

    monkeypatch.delattr(decontamination, "share")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark = Benchmark(items_df, block_bytes=1_000)
    assert_same_rows(find_leaks(docs_df, benchmark), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark), docs_df.where("doc_id BETWEEN -3 AND 0")
    )


def test_join_finds_no_leaks_when_all_items_are_too_short(spark):
    benchmark = Benchmark(items(spark, [(1, "too short")]), block_bytes=1)
    assert_same_rows(
        find_leaks(make_documents(spark, ["too short"]), benchmark), [(0, [])]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [BENCHMARK_ITEM]), Benchmark(items(spark))
        ).count()
        == 1
    )
    assert (
        find_leaks(
            make_documents(spark), Benchmark(items(spark, [(1, BENCHMARK_ITEM)]))
        ).collect()
        == []
    )


def test_rejects_error_rate_of_one():
    with pytest.raises(ValueError, match="error_rate"):
        MatchTolerance(error_rate=1.0)
