"""Cluster near-duplicate documents by weighted Jaccard similarity of word shingles.

1. Documents with identical shingle bags are deduplicated into one node.
2. BagMinHash signatures are split into LSH bands, and nodes that match on a band share a bucket.
3. Each node in a bucket is compared with the bucket's pivot (its most central node) by exact bag
   overlap, so a cluster of a million near-duplicates costs about a million comparisons.
4. Buckets whose nodes are all connected need no further work. Nodes in the remaining buckets go
   through an exact similarity join with prefix filtering, which only looks for edges between
   different components. This avoids both capping buckets and expanding them into all pairs.

Each cluster (``class_id``) is a connected component of the verified edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import combine, list_array, run_offsets, run_sums, splitmix64
from riskloom.llm.bag_minhash import ShingleBags, compute_signatures
from riskloom.llm.batches import Texts, map_texts
from riskloom.operators.components import label_connected_components
from riskloom.operators.groups import (
    first_per_key,
    materialize_distinct_keys,
    aggregate_for_skew_join,
)
from riskloom.workspace import scratch_table

# Relax the bounds so that floating-point rounding cannot drop a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``:
    by default 3 in a million at the threshold, and less than 1 in a trillion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5


def _minhash_sketch(settings: SimilaritySettings) -> Column:
    """Compute a text's 128-bit ``bag`` fingerprint and LSH ``buckets`` (empty if it has no words)."""

    def compute_sketches(texts: Texts) -> pa.Array:
        bags = ShingleBags(texts, settings.shingle_words)
        offsets, elements = bags.elements()
        fingerprints = np.column_stack(
            [run_sums(elements, offsets), run_sums(splitmix64(elements), offsets)]
        )
        signatures = compute_signatures(bags, settings.bands * settings.band_rows)[
            bags.sizes > 0
        ]
        bands = signatures.reshape(-1, settings.band_rows)
        bucket_keys = combine(np.arange(len(bands)) % settings.bands, *bands.T).view(
            np.int64
        )
        buckets = list_array(
            run_offsets((bags.sizes > 0) * settings.bands), bucket_keys
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(bytes, fingerprints)), buckets], ["bag", "buckets"]
        )

    return map_texts(
        "text", compute_sketches, "struct<bag: binary, buckets: array<bigint>>"
    )


def _bag_elements(settings: SimilaritySettings) -> Column:
    def hash_shingles(texts: Texts) -> pa.Array:
        offsets, hashes = ShingleBags(texts, settings.shingle_words).elements()
        return list_array(offsets, hashes.view(np.int64))

    return map_texts("text", hash_shingles, "array<bigint>")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``population``) for multi-node buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        members, "bucket", population=F.count("*")
    ).where("population > 1")
    return scratch_table(members.join(shared_buckets, "bucket"), "shared-buckets")


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its bucket's pivot (``other``), the member with the most collisions."""
    collision_counts = aggregate_for_skew_join(
        members, "node", mates=F.sum(F.col("population") - 1)
    )
    pivot_node = F.max(F.struct("mates", "node"))["node"]
    pivots = aggregate_for_skew_join(
        members.join(collision_counts, "node"), "bucket", other=pivot_node
    )
    return members.join(pivots, "bucket").where("node != other")


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return member-to-hub edges for the (``node``, ``other``) pairs that meet ``threshold``."""
    bag_pairs = materialize_distinct_keys(pairs, "node", "other").join(bags, "node")
    bag_pairs = bag_pairs.join(bags.toDF("other", "other_elements"), "other")
    overlap = F.size(F.array_intersect("elements", "other_elements"))
    min_overlap = (F.size("elements") + F.size("other_elements")) * (
        threshold / (1 + threshold)
    )
    matches = scratch_table(
        bag_pairs.where(overlap >= min_overlap).select("node", "other"), "similar-pairs"
    )
    return matches.union(matches.select("other", "other").distinct()).toDF(
        "member", "hub"
    )


def _find_unresolved_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for the members of buckets that span multiple components."""
    members = members.join(labels.withColumnRenamed("member", "node"), "node", "left")
    members = members.withColumn("label", F.coalesce("label", "node"))
    buckets = aggregate_for_skew_join(
        members, "bucket", is_mixed=F.min("label") != F.max("label")
    )
    return materialize_distinct_keys(
        members.join(buckets.where("is_mixed"), "bucket"), "node", "label"
    )


def _build_prefixes(bags: DataFrame, threshold: float) -> DataFrame:
    """Return each bag's rarest elements; any similar bag with another label must share one.

    If ``element`` is the rarest one two bags share, their overlap is at most the length of the
    suffix starting at it. This gives ``largest_partner``, an upper bound on the other bag's size.
    """
    size = F.size("elements").alias("size")
    elements = bags.select("node", "label", size, "elements").select(
        "node", "label", "size", F.explode("elements").alias("element")
    )
    frequencies = aggregate_for_skew_join(
        elements,
        "element",
        holders=F.count("*"),
        is_contested=F.min("label") != F.max("label"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "element")
    suffix_length = F.row_number().over(frequency_window)
    size_bounds = elements.join(frequencies.where("is_contested"), "element").select(
        *elements.columns,
        (suffix_length * ((1 + threshold) / threshold) - F.col("size")).alias(
            "largest_partner"
        ),
    )
    return size_bounds.where(F.col("largest_partner") >= F.col("size") * threshold)


def _find_candidate_pairs(bags: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs with different labels, where ``other`` is no larger than ``node``.

    Applies the prefix and positional filters of PPJoin (Xiao et al., WWW 2008). Nodes are first
    joined to per-label summaries, so nodes with the same label are never paired with each other.
    """
    probes = scratch_table(_build_prefixes(bags, threshold), "prefixes")
    inverted_index = probes.where("largest_partner >= size").toDF(
        "other", "other_label", "other_size", "element", "other_largest"
    )
    summaries = aggregate_for_skew_join(
        inverted_index,
        "element",
        "other_label",
        other_size=F.min("other_size"),
        other_largest=F.max("other_largest"),
    )
    size_filter = "other_size <= least(size, largest_partner) AND size <= other_largest"
    candidates = (
        probes.join(summaries, "element")
        .where("label != other_label")
        .where(size_filter)
    )
    pairs = candidates.drop("other_size", "other_largest").join(
        inverted_index, ["element", "other_label"]
    )
    return pairs.where(size_filter)


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (the smallest id in its cluster) for every row.

    Words are compared without normalization. A null or blank text forms a singleton cluster.
    Rows that share an id count as one document, and rows with a null id get a null ``class_id``.
    """
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    sketches = documents.select("doc_id", _minhash_sketch(settings).alias("sketch"))
    sketches = scratch_table(sketches.select("doc_id", "sketch.*"), "sketches")
    valid_sketches = sketches.where("doc_id IS NOT NULL AND size(buckets) > 0")
    distinct_bags = valid_sketches.groupBy("bag", "buckets").agg(
        F.min("doc_id").alias("node")
    )
    members = _find_shared_buckets(distinct_bags)

    texts = documents.select(F.col("doc_id").alias("node"), "text")
    texts = texts.join(materialize_distinct_keys(members, "node"), "node", "left_semi")
    bags = scratch_table(
        texts.select("node", _bag_elements(settings).alias("elements")), "bags"
    )

    pivot_edges = _verified(_pairs_with_pivots(members), bags, threshold)
    labels = scratch_table(label_connected_components(pivot_edges), "first-components")
    unresolved_bags = bags.join(_find_unresolved_nodes(members, labels), "node")
    prefix_edges = _verified(
        _find_candidate_pairs(unresolved_bags, threshold), bags, threshold
    )
    labels = label_connected_components(
        prefix_edges.unionByName(labels.withColumnRenamed("label", "hub"))
    )
    labels = scratch_table(labels.withColumnRenamed("member", "node"), "classes")

    nodes = aggregate_for_skew_join(valid_sketches, "bag", node=F.min("doc_id"))
    clusters = labels.join(
        aggregate_for_skew_join(labels, "label", least=F.min("node")), "label"
    )
    cluster_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("least", "node", "doc_id")
    )
    assignments = sketches.join(nodes, "bag", "left").join(clusters, "node", "left")
    return assignments.select("doc_id", cluster_id.alias("class_id"))


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each cluster.

    If several rows share that id, one is kept. Rows with a null id are all kept. Only rows with
    such duplicate ids are grouped; the rest just go through a join, where Spark can split hot keys.
    """
    clusters = cluster_near_duplicates(documents, settings).where("doc_id IS NOT NULL")
    id_flags = clusters.groupBy("doc_id").agg(
        F.expr("any(doc_id != class_id) AS is_copy"),
        F.expr("count(*) > 1 AS is_shared"),
    )
    duplicate_ids = scratch_table(id_flags.where("is_copy OR is_shared"), "surplus-ids")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    shared_id_rows = rows.join(
        materialize_distinct_keys(duplicate_ids.where("NOT is_copy"), "doc_id"),
        "doc_id",
        "left_semi",
    )
    deduplicated = first_per_key(shared_id_rows, ["doc_id"], F.xxhash64("row.text"))
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
