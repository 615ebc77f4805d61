"""Connected components of a bipartite member-hub graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.groups import aggregate_for_skew_join
from riskloom.workspace import scratch_table


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``member`` that shares a hub, with the ``label`` of its connected component.

    ``edges`` must have non-null ``member`` and ``hub`` columns. Member pairs are never generated,
    so the row count is linear in a hub's degree.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration labels
    every member with its first neighbour in a new random order, then merges members with the same
    label. This removes a constant fraction of members per iteration, so even a long chain converges
    in a logarithmic number of iterations. Hubs with only one remaining member are dropped.
    """
    edges = edges.select("member", "hub")
    label_mappings = []
    for iteration in count():
        priority = F.struct(
            F.xxhash64(F.lit(iteration), "member").alias("draw"), "member"
        )
        hubs = aggregate_for_skew_join(
            edges, "hub", first=F.min(priority), last=F.max(priority)
        )
        shared_edges = edges.join(hubs.where("first != last").drop("last"), "hub")
        representatives = aggregate_for_skew_join(
            shared_edges, "member", label=F.min("first")["member"]
        )
        relabelled = scratch_table(
            shared_edges.join(representatives, "member").drop("first"), "components"
        )
        label_mappings.append(relabelled.select("member", "label").distinct())
        if relabelled.isEmpty():
            break
        edges = relabelled.select(F.col("label").alias("member"), "hub").distinct()

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(labels.toDF("label", "final"), "label", "left").select(
            "member", F.coalesce("final", "label").alias("label")
        )
    return labels
