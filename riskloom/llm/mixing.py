"""Mix corpus sources according to target weights, using only DataFrame functions.

1. Each source's documents are concatenated and packed into blocks of a fixed number of words.
2. Each source gets one ticket (a slot allocation) per block needed to reach its target, and the
   tickets are randomly assigned to the slots of the output shards. The source counts of a shard
   are therefore multinomial, conditioned on every source meeting its target across all shards.
3. A source's slots, in shard order, are mapped to its blocks through a pseudorandom permutation
   that changes every epoch, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks by index.

These steps use only sizes and offsets; the text is joined in last. Running totals are computed
over range partitions, so a source that dominates the corpus does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import double_array
from riskloom.functions.numbers import ceil_div
from riskloom.llm.text import WORD_PATTERN
from riskloom.operators.groups import null_safe_join
from riskloom.operators.ordering import (
    number_rows,
    sum_before,
    sum_of_group,
    with_running_totals,
)
from riskloom.workspace import scratch_table, task_count

_SHUFFLE_ROUNDS = 48
# A source's tickets are exploded in runs of this size, which are distributed across tasks.
_TICKETS_PER_RUN = 256
_SLOTS_PER_TASK = 10_000


@dataclass(frozen=True)
class MixSettings:
    """Mix ``size_ratio`` times the corpus word count, with at most ``max_epochs`` per source."""

    size_ratio: float = 1.5
    max_epochs: int = 2
    block_words: int = 1_024
    shard_blocks: int = 1_024
    seed: int = 0


def _div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def permute_index(index: Column, size: Column, *key: Column | str) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). It supports any size and
    needs no lookup table, so each row's position is computed independently.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        should_swap = F.xxhash64(round_key, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    repeated_key = F.array_repeat(F.xxhash64(*key), _SHUFFLE_ROUNDS)
    round_keys = F.transform(
        repeated_key, lambda hashed_key, i: F.xxhash64(hashed_key, i)
    )
    return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling through ``weights`` in name order, nulls last."""
    sources = documents.select("source").distinct()
    ranked, _ = number_rows(sources, [F.asc_nulls_last("source")], "rank", start=0)
    return ranked.select(
        "source", double_array(weights)[F.col("rank") % len(weights)].alias("weight")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "document"
    )


class CorpusMix:
    """A mix of ``documents`` (``doc_id``, ``source``, ``text``) with per-source ``weights``.

    Source targets are proportional to weight and capped at ``max_epochs`` times the source size;
    any excess is redistributed. Each source contributes exactly its target, rounded to a whole
    word. Only the last block of an epoch and the last block sampled can be partial.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    or blank text has size 0. Rows are deduplicated on all three columns. The mix is deterministic
    for a given input and settings, regardless of partitioning. Empty input yields an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._recipe = settings
        size = F.size(_words()).cast("bigint").alias("size")
        sizes = documents.select(_document_key(), "source", size).distinct()
        self._sizes = scratch_table(sizes, "document-sizes")
        self._sources = scratch_table(self._targets(weights), "source-targets")
        # Small rows explode into many slots, so Spark would underestimate the work from their size.
        slot_count = self._sources.agg(F.sum("tickets")).first()[0] or 0
        self._tasks = task_count(documents.sparkSession, slot_count, _SLOTS_PER_TASK)
        self._spans = scratch_table(
            self._join(self._draws(), self._packed()), "mix-spans"
        )

    def spans(self) -> DataFrame:
        """Return the mix as document spans: ``n_words`` words of ``doc_id`` from ``first_word``,
        placed at ``position`` in the block at ``slot`` of ``shard``. All indices are zero-based.
        """
        return self._spans.withColumn("doc_id", F.col("document.doc_id")).drop(
            "document"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_words = self._spans.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        documents = self._sizes.join(sampled_words, "document", "left").fillna(
            {"taken": 0}
        )
        return null_safe_join(documents, self._sources, ["source"], "inner").select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return each slot's single-spaced ``text``, along with its source and document ids."""
        span = F.struct("shard", "slot", "position", "first_word", "n_words")
        doc_spans = self._spans.groupBy("document").agg(
            F.collect_list(span).alias("spans")
        )
        texts = self._documents.select(_document_key(), "source", "text").join(
            doc_spans, "document"
        )

        def add_span_text(span: Column) -> Column:
            words = F.slice(
                "words", (span.first_word + 1).cast("int"), span.n_words.cast("int")
            )
            return span.withField("text", F.array_join(words, " "))

        segments = texts.withColumn("words", F.explode(F.array(_words()))).select(
            "document.doc_id", "source", F.inline(F.transform("spans", add_span_text))
        )
        segment = F.struct("position", "doc_id", "n_words", "text")
        blocks = segments.groupBy("shard", "slot", "source").agg(
            F.sort_array(F.collect_set(segment)).alias("pieces")
        )
        return blocks.select(
            "shard",
            "slot",
            "source",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.expr("aggregate(pieces.n_words, 0L, (total, n) -> total + n)").alias(
                "n_words"
            ),
            F.array_join("pieces.text", " ").alias("text"),
        )

    def _targets(self, weights: DataFrame) -> DataFrame:
        """Compute each source's size, target word count and the ticket range needed to reach it."""
        settings = self._recipe
        sizes = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weights = (
            weights.where("weight > 0")
            .groupBy("source")
            .agg(F.max("weight").alias("weight"))
        )
        sources = null_safe_join(sizes, weights, ["source"], "left").fillna(
            {"weight": 0}
        )
        sources = sources.withColumn("cap", F.col("source_size") * settings.max_epochs)

        # Water-filling: sort sources by cap / weight. For each one, compute the words per unit of
        # weight assuming all preceding sources are capped. The fill level is the maximum of these.
        running_totals = with_running_totals(
            sources,
            [],
            [F.try_divide("cap", "weight").asc_nulls_last(), "source"],
            capped=sum_before("cap"),
            capped_weight=sum_before("weight"),
            all_weight=sum_of_group("weight"),
            all_words=sum_of_group("source_size"),
        )
        remaining_words = F.col("all_words") * settings.size_ratio - F.col("capped")
        fill_level = running_totals.agg(
            F.max(F.try_divide(remaining_words, F.expr("all_weight - capped_weight")))
        )
        target = F.least("cap", F.col("weight") * (fill_level.first()[0] or 0.0))

        quota = F.round(target).cast("bigint")
        size = F.greatest("source_size", F.lit(1))
        epoch_blocks = ceil_div(size, settings.block_words)
        ticket_count = _div(quota, size) * epoch_blocks + ceil_div(
            quota % size, settings.block_words
        )
        sources = running_totals.select(
            "source", "source_size", "cap", "weight"
        ).withColumns(
            {
                "target": target,
                "quota": quota,
                "epoch_blocks": epoch_blocks,
                "tickets": ticket_count,
            }
        )
        return with_running_totals(
            sources,
            [],
            ["source"],
            first_ticket=sum_before("tickets"),
            all_tickets=sum_of_group("tickets"),
        )

    def _packed(self) -> DataFrame:
        """Pack each source's documents into blocks and return the document spans of each block."""
        block_size = self._recipe.block_words
        doc_offsets = with_running_totals(
            self._sizes.where("size > 0"),
            ["source"],
            [F.xxhash64(F.lit(self._recipe.seed), "document"), "document"],
            start=sum_before("size"),
        )
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_ids = F.sequence(_div(start, block_size), _div(end - 1, block_size))
        block_start = F.col("block") * block_size
        span_start = F.greatest(start, block_start)
        return doc_offsets.withColumn("block", F.explode(block_ids)).select(
            "source",
            "block",
            "document",
            (span_start - block_start).alias("position"),
            (span_start - start).alias("first_word"),
            (F.least(end, block_start + block_size) - span_start).alias("n_words"),
        )

    def _shard_counts(self) -> DataFrame:
        """Return the ``slots`` assigned to each source in each shard, and their ``count``."""
        settings = self._recipe
        last_ticket = F.col("tickets") - 1
        runs = self._sources.where("tickets > 0").withColumn(
            "run", F.explode(F.sequence(F.lit(0), last_ticket, F.lit(_TICKETS_PER_RUN)))
        )
        run_tickets = F.sequence(
            "run", F.least(F.col("run") + (_TICKETS_PER_RUN - 1), last_ticket)
        )
        runs = runs.repartition(self._tasks, "source", "run")
        tickets = runs.withColumn("ticket", F.explode(run_tickets))
        global_slot = permute_index(
            F.expr("first_ticket + ticket"), F.col("all_tickets"), F.lit(settings.seed)
        )
        return (
            tickets.select("source", global_slot.alias("place"))
            .groupBy(
                "source", _div(F.col("place"), settings.shard_blocks).alias("shard")
            )
            .agg(
                F.count("*").alias("count"),
                F.sort_array(
                    F.collect_list(F.col("place") % settings.shard_blocks)
                ).alias("slots"),
            )
        )

    def _draws(self) -> DataFrame:
        """Return the block sampled for each slot and its source's remaining word quota."""
        block_size = self._recipe.block_words
        counts = with_running_totals(
            self._shard_counts(), ["source"], ["shard"], earlier=sum_before("count")
        )
        counts = null_safe_join(counts, self._sources, ["source"], "inner")
        slots = counts.repartition(self._tasks, "source", "shard").select(
            "*", F.posexplode("slots").alias("rank", "slot")
        )
        sample_index = F.col("earlier") + F.col("rank")
        epoch = _div(sample_index, F.col("epoch_blocks"))
        epoch_offset = sample_index % F.col("epoch_blocks")
        # The partial block stays last in each epoch, so the index determines the words sampled so far.
        full_blocks = _div(F.col("source_size"), block_size)
        shuffled_index = permute_index(
            epoch_offset, full_blocks, F.lit(self._recipe.seed), "source", epoch
        )
        return slots.select(
            "shard",
            "slot",
            "source",
            F.when(epoch_offset < full_blocks, shuffled_index)
            .otherwise(epoch_offset)
            .alias("block"),
            (
                F.col("quota")
                - epoch * F.col("source_size")
                - epoch_offset * block_size
            ).alias("owed"),
        )

    @staticmethod
    def _join(sampled_blocks: DataFrame, packed_spans: DataFrame) -> DataFrame:
        spans = null_safe_join(
            sampled_blocks, packed_spans, ["source", "block"], "inner"
        ).where("position < owed")
        return spans.withColumn(
            "n_words", F.expr("least(n_words, owed - position)")
        ).drop("owed")
