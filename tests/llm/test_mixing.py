"""Tests for corpus mixing against targets computed in plain Python."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import (
    CorpusMix,
    MixSettings,
    assign_cyclic_weights,
    permute_index,
)
from riskloom.llm.queries import source_mix
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, write_tables

SMALL_BLOCKS = MixSettings(block_words=8, shard_blocks=100)


def reference_mixture_targets(sizes, weights):
    targets, capped = {}, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        for source, size in sizes.items():
            targets[source] = (
                2.0 * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
        over_cap = {
            source for source, size in sizes.items() if targets[source] > 2 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


def numbered_rows():
    """Build document rows in which each word encodes its document ID and position."""
    rng = Random(6)
    sizes = [(source, rng.randint(1, 60)) for source in "aaaabbc" * 30]
    return [
        {
            "source": source,
            "text": "\n".join(f"{doc_id}/{position}" for position in range(size)),
        }
        for doc_id, (source, size) in enumerate(sizes)
    ]


def make_weights(spark, **weights):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return small_table(spark, "source string, weight double", rows)


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(
        make_documents(spark, numbered_rows()),
        make_weights(spark, a=1, b=1, c=1),
        SMALL_BLOCKS,
    )


def test_permute_index_is_a_keyed_permutation_for_any_size(spark):
    indices_df = spark.range(1, 40).withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_cols = [
        permute_index(F.col("index"), F.col("id"), F.lit(key)) for key in (1, 2)
    ]
    rows = indices_df.select("id", "index", *permuted_cols).collect()
    assert {(row[0], row[2]) for row in rows} == {row[:2] for row in rows}
    assert sum(len(set(row[1:])) == 3 for row in rows) > 0.75 * len(rows)


def test_every_source_meets_its_capped_target(spark, folder):
    lengths = {"B": 300, "a": 900, "b": 100_000, "é": 40, "😀": 0, "￿": 5_000}
    rows = [
        {"source": source, "text": "w\xa0x\t" * size}
        for source, size in lengths.items()
    ] * 2
    write_tables(
        folder,
        documents=make_documents(spark, rows + make_edge_case_rows("three odd words")),
    )
    usage = source_mix(spark, folder).collect()

    sizes = {source: 2 * lengths[source] for source in sorted(lengths)} | {None: 6}
    targets = reference_mixture_targets(sizes, dict(zip(sizes, [5, 2, 1] * 3)))
    assert Counter(row.doc_id for row in usage) == Counter([*range(-4, 12), None])
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row["size"] for row in source_rows) == sizes[source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert all(
            row[2:4] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert all(0 <= row.taken <= 2 * row["size"] for row in source_rows)


def test_block_text_matches_spans(mix):
    expected = {}
    for span in mix.spans().orderBy("position").collect():
        positions = range(span.first_word, span.first_word + span.n_words)
        block = expected.setdefault((span.shard, span.slot), [])
        block += [f"{span.doc_id}/{position}" for position in positions]
    blocks = mix.blocks().collect()
    assert {(row.shard, row.slot): row.text.split(" ") for row in blocks} == expected
    assert sorted(expected) == [divmod(i, 100) for i in range(len(blocks))]
    assert max(Counter(row.source for row in blocks if row.n_words != 8).values()) <= 2

    words_per_doc = Counter(
        int(word.split("/")[0]) for words in expected.values() for word in words
    )
    assert_same_rows(
        mix.usage().where("taken > 0").select("doc_id", "taken"), words_per_doc.items()
    )


def test_shards_are_shuffled_and_blocks_are_unique_within_an_epoch(mix):
    blocks = sorted(mix.blocks().collect())
    source_fraction = sum(row.source == "a" for row in blocks) / len(blocks)
    counts = Counter(
        row.shard for row in blocks[: len(blocks) // 100 * 100] if row.source == "a"
    )
    assert len(set(counts.values())) > 3
    assert all(abs(count - 100 * source_fraction) < 20 for count in counts.values())

    texts = [row.text for row in blocks if row.source == "b"]
    first_epoch = texts[: len(texts) // 2]
    second_epoch = texts[len(texts) // 2 :]
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == sorted(set(texts))


def test_mix_is_invariant_to_partitioning_and_duplicate_rows(spark, mix):
    docs_df = make_documents(spark, numbered_rows()).repartition(5)
    rerun = CorpusMix(
        docs_df.union(docs_df.limit(9)),
        make_weights(spark, a=1, b=1, c=1),
        SMALL_BLOCKS,
    )
    assert_same_rows(rerun.blocks(), mix.blocks())


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs_df = make_documents(
        spark, [{"source": source, "text": "one two"} for source in "abc"]
    )
    usage_df = CorpusMix(docs_df, make_weights(spark, a=1, b=0)).usage()
    assert_same_rows(usage_df.select("source", "taken"), [("a", 4), ("b", 0), ("c", 0)])


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs_df = make_documents(spark, texts)
    empty_mix = CorpusMix(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert empty_mix.blocks().collect() == []
    assert_same_rows(empty_mix.usage(), [(0, 0, 0, 0.0, 0, None)] * len(texts))
