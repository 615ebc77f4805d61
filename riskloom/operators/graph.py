"""Algorithms on the bipartite graph of customers and the devices they have paid from.

Values are propagated along edges without generating customer pairs, so the row count is linear
in a device's degree. Every iteration is materialized to shared storage.
"""

from contextlib import closing
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import ceil_div
from riskloom.operators.components import label_connected_components
from riskloom.operators.entities import with_customer_flag
from riskloom.operators.features import is_fraud
from riskloom.operators.groups import (
    Merge,
    materialize_distinct_keys,
    aggregate_for_skew_join,
    union_all,
    with_key_totals,
)
from riskloom.sources.outputs import BATCH_NO, BatchTable
from riskloom.workspace import scratch_path, scratch_table, task_count

# A node with more edges than this is split into shards of about this size.
EDGES_PER_SHARD = 25_000

_OPPOSITE_NODE_TYPE = {"customer": "device", "device": "customer"}


def _links(transactions: DataFrame) -> DataFrame:
    edges = transactions.select("customer_id", "device_id").dropna().distinct()
    return scratch_table(edges, "links")


def _fraud_customers(transactions: DataFrame) -> DataFrame:
    return transactions.where(is_fraud()).select("customer_id").dropna()


def find_device_rings(transactions: DataFrame) -> DataFrame:
    """Assign each customer with a device to a ring: their connected component in the graph."""
    edges = _links(transactions)
    labels = label_connected_components(edges.toDF("member", "hub")).toDF(
        "customer_id", "label"
    )
    # Count each device once, under its lowest customer ID; all its customers are in the same ring.
    device_representatives = edges.groupBy("device_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    customers = (
        union_all(edges.select("customer_id"), device_representatives)
        .groupBy("customer_id")
        .agg(F.count("device_id").alias("devices"))
        .join(labels, "customer_id", "left")
        .withColumn("label", F.coalesce("label", "customer_id"))
    )
    customers = with_customer_flag(
        customers, _fraud_customers(transactions), "has_fraud"
    )
    customers = scratch_table(customers, "ring-members")
    ring_sizes = customers.groupBy("label").agg(
        F.min("customer_id").alias("ring_id"),
        F.count("*").alias("ring_customers"),
        F.sum("devices").alias("ring_devices"),
        F.count_if("has_fraud").alias("ring_fraud_customers"),
    )
    members = customers.select("customer_id", "label")
    return members.join(scratch_table(ring_sizes, "ring-sizes"), "label").drop("label")


class _BipartiteGraph:
    """Graph for iterative message passing. Nodes have a ``node_id`` and a degree (``link_count``).

    Edges are cached partitioned by each endpoint, so an iteration shuffles only the messages.
    A high-degree node's edges are sharded, and its message is replicated to every shard.
    """

    def __init__(self, transactions: DataFrame, links_per_shard: int):
        self._links_per_shard = links_per_shard
        edges = _links(transactions)
        edge_count = edges.count()
        for src, dst in _OPPOSITE_NODE_TYPE.items():
            degree = {f"{src}_links": (F.sum, F.lit(1))}
            edges = with_key_totals(edges, f"{src}_id", f"{dst}_id", **degree)
        self._links = scratch_table(edges, "counted-links")

        num_partitions = task_count(edges.sparkSession, edge_count, links_per_shard)
        self._by_sender = {}
        for src, dst in _OPPOSITE_NODE_TYPE.items():
            partition_key = f"{src}_id", "shard"
            shard = F.pmod(F.xxhash64(f"{dst}_id"), self._shards(f"{src}_links"))
            partitioned = self._links.withColumn("shard", shard).repartition(
                num_partitions, *partition_key
            )
            self._by_sender[src] = partitioned.sortWithinPartitions(
                *partition_key
            ).persist()

    def close(self) -> None:
        for edges in self._by_sender.values():
            edges.unpersist()

    def nodes(self, node_type: str, among: DataFrame | None = None) -> DataFrame:
        """Return nodes of ``node_type`` that have an edge, optionally limited to IDs in ``among``."""
        nodes = self._links.select(self._end(node_type)).distinct()
        if among is None:
            return nodes
        node_ids = among.select(F.col(f"{node_type}_id").alias("node_id")).distinct()
        return nodes.join(node_ids, "node_id", "left_semi")

    def send(
        self, senders: DataFrame, node_type: str, value: str, agg_func: Merge
    ) -> DataFrame:
        """Send ``value`` to the senders' neighbours and aggregate the messages per recipient."""
        sharded_senders = senders.select(
            F.col("node_id").alias(f"{node_type}_id"),
            F.explode(F.sequence(F.lit(0), self._shards("link_count") - 1)).alias(
                "shard"
            ),
            value,
        )
        return (
            self._by_sender[node_type]
            .join(sharded_senders, [f"{node_type}_id", "shard"])
            .groupBy(self._end(_OPPOSITE_NODE_TYPE[node_type]))
            .agg(agg_func(value).alias(value))
        )

    def _shards(self, degree_col: str) -> Column:
        return ceil_div(degree_col, self._links_per_shard)

    @staticmethod
    def _end(node_type: str) -> list[Column]:
        return [
            F.col(f"{node_type}_id").alias("node_id"),
            F.col(f"{node_type}_links").alias("link_count"),
        ]


def compute_fraud_distances(transactions: DataFrame) -> DataFrame:
    """Compute each customer's shared-device hop count to the nearest confirmed fraud customer.

    Runs a multi-source breadth-first search with one iteration per hop. It starts from the edges
    of shared devices, and each iteration keeps only the edges of previously unvisited customers.
    Customers are tagged with their nearest ``source`` when reached.
    """
    spark = transactions.sparkSession
    sources = materialize_distinct_keys(_fraud_customers(transactions), "customer_id")
    sources = sources.withColumn("source", F.col("customer_id"))
    edges = _links(transactions)
    shared_devices = aggregate_for_skew_join(
        edges, "device_id", users=F.count("*")
    ).where("users > 1")
    edges = edges.join(shared_devices, "device_id").join(sources, "customer_id", "left")

    hop_table = BatchTable(
        spark,
        scratch_path(spark, "hops"),
        "customer_id string, device_id string, source string",
    )
    source_agg = {"source": F.min("source")}
    for hops in count():
        hop_table.write_once(hops, edges)
        edges = hop_table.read([hops])
        frontier = edges.where("source IS NOT NULL")
        if frontier.isEmpty():
            break
        unvisited = edges.where("source IS NULL").drop("source")
        neighbours = unvisited.join(
            aggregate_for_skew_join(frontier, "device_id", **source_agg), "device_id"
        )
        visited = aggregate_for_skew_join(neighbours, "customer_id", **source_agg)
        edges = unvisited.join(visited, "customer_id", "left")

    visited = (
        hop_table.read_range(1, hops)
        .where("source IS NOT NULL")
        .drop("device_id")
        .distinct()
    )
    return union_all(sources.withColumn(BATCH_NO, F.lit(0)), visited).selectExpr(
        "customer_id", f"int({BATCH_NO}) AS hops", "source AS nearest_source"
    )


def propagate_risk(
    transactions: DataFrame,
    alerts: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Run personalised PageRank for a fixed number of steps, seeded from customers with alerts.

    The result is a weighted sum of the random walk's distribution after each step. The walk
    alternates between customers and devices, so each step traverses every edge once.
    """

    def with_risk(nodes: DataFrame, node_type: str, risk: Column) -> DataFrame:
        return nodes.withColumns({"node_type": F.lit(node_type), "risk": risk})

    with closing(_BipartiteGraph(transactions, links_per_shard)) as graph:
        contributions = [
            with_risk(graph.nodes(node_type), node_type, F.lit(0.0))
            for node_type in _OPPOSITE_NODE_TYPE
        ]
        seeds = scratch_table(graph.nodes("customer", among=alerts), "seeds")
        walk, node_type = (
            seeds.withColumn("mass", F.lit(1 / max(seeds.count(), 1))),
            "customer",
        )
        for step in range(steps):
            contributions.append(
                with_risk(
                    walk, node_type, F.col("mass") * ((1 - damping) * damping**step)
                )
            )
            messages = walk.withColumn("mass", F.col("mass") / F.col("link_count"))
            walk = scratch_table(graph.send(messages, node_type, "mass", F.sum), "walk")
            node_type = _OPPOSITE_NODE_TYPE[node_type]
    contributions.append(with_risk(walk, node_type, F.col("mass") * damping**steps))
    nodes = union_all(*contributions).groupBy("node_type", "node_id", "link_count")
    return nodes.agg(F.sum("risk").alias("risk"))
