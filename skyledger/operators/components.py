"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.salting import salted_join
from skyledger.schemas import BIGINT, build_schema
from skyledger.session import materialize, scratch_tables

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration partitions the edges evenly, contracts each partition to its local components
    and links local components that share a node. Only their roots enter the next iteration. No task
    holds much more than `edges_per_task` edges, regardless of component size or node degree.
    Intermediate results are written to shared storage and deleted once the labels are materialized.
    """
    with scratch_tables(edges.sparkSession) as write_scratch:
        parent_mappings = []
        edges = write_scratch(edges.select("a", "b"))
        while True:
            num_tasks = math.ceil(edges.count() / (edges_per_task or EDGES_PER_TASK))
            if num_tasks <= 1:
                break
            members = _local_components(edges.repartitionByRange(num_tasks, "a", "b"))
            # Each node has at most one row per task here, so window partitions stay small.
            parent = F.min_by("root", "rank").over(Window.partitionBy("node"))
            members = write_scratch(
                members.select("node", "root", parent.alias("parent")).distinct()
            )
            parent_mappings.append(
                members.where("root = parent").select("node", "parent")
            )
            shared_nodes = members.where("root != parent")
            edges = shared_nodes.selectExpr("parent as a", "root as b").distinct()

        labels = _local_components(edges.coalesce(1)).selectExpr(
            "node", "root as component"
        )
        for parents in reversed(parent_mappings):
            labels = parents.join(
                labels.withColumnRenamed("node", "parent"), "parent", "left"
            )
            labels = labels.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        return materialize(labels)


def with_component(
    rows: DataFrame, edges: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Add the `component` of each row's `node`; an isolated node is its own component.

    If `node` may be heavily skewed, pass a row ID column as `salt_by` to salt the join.
    """
    labels = connected_components(edges)
    if salt_by:
        labeled_df = salted_join(rows, labels, ["node"], salt_by)
    else:
        labeled_df = rows.join(labels, "node", "left")
    return labeled_df.withColumn("component", F.coalesce("component", "node"))


def _local_components(edges: DataFrame) -> DataFrame:
    """Return each `node`, the `root` of its partition-local component and that root's `rank`.

    Ranks are hashes: a pseudo-random order makes even long chains converge in a few iterations.
    """

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        endpoints, nodes = pd.factorize(pd.concat(edge_batches).to_numpy().ravel())
        ranks = pd.util.hash_array(nodes, categorize=False).view(np.int64)
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        local_edges = np.argsort(rank_order)[endpoints].reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(local_edges):
            np.minimum.at(root, local_edges.max(axis=1), local_edges.min(axis=1))
            while not np.array_equal(root[root], root):
                root = root[root]
            local_edges = root[local_edges]
            local_edges = local_edges[local_edges[:, 0] != local_edges[:, 1]]
        yield pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})

    node_type = edges.schema["a"].dataType
    return edges.mapInPandas(
        label_partition, build_schema(node=node_type, root=node_type, rank=BIGINT)
    )
