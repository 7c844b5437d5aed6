"""Candidate pruning for skewed groups of similar texts, without pairwise comparison.

Thousands of pages from one template can share a MinHash bucket even if none are near duplicates.
A shingle unique to one text cannot be in any intersection, so counting unshared shingles gives an
upper bound on each text's similarity to all the others in linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_chunks
from skyledger.llm.minhash import MinHash
from skyledger.operators.salting import broadcast_or_salted_join
from skyledger.session import Materializer


def prune_skewed_groups(
    groups: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    max_probes: int,
    materialize: Materializer,
) -> DataFrame:
    """Prune groups with over `max_probes` probes, keeping every possible near-duplicate pair.

    `groups` is a materialized DataFrame of `group`, `node`, `n_shingles` and `probe`, which flags
    the nodes to compare with the rest of their group. `texts` has each `node` and its `text`. A
    node is dropped if it cannot reach the threshold even against a set of the group's minimum size.
    The smaller node of a matching pair can also reach it against a set of its own size. Nodes that
    pass this stricter check replace the group's probes if there are fewer of them.
    """
    group_stats = groups.groupBy("group").agg(
        F.count_if("probe").alias("probes"), F.min("n_shingles").alias("smallest")
    )
    group_stats = materialize(
        group_stats.where(F.col("probes") > max_probes).drop("probes")
    )
    if group_stats.isEmpty():
        return groups
    joined = broadcast_or_salted_join(groups, group_stats, ["group"], "node")
    skewed = joined.where("smallest is not null")
    unskewed = joined.where("smallest is null")
    texts = texts.select("node", "text").join(
        materialize(skewed.select("node").distinct()), "node"
    )

    def can_reach_threshold(size_col: str) -> Column:
        shared = F.col("n_shingles") - F.zeroifnull("private")
        union = F.col("n_shingles") + F.greatest(size_col, shared) - shared
        return minhash.reaches_threshold(shared, union)

    candidates = materialize(
        skewed.join(_count_unshared_shingles(texts, minhash), "node", "left")
        .where(can_reach_threshold("smallest"))
        .withColumn("strong", can_reach_threshold("n_shingles"))
    )
    reduces_probes = (F.count_if("strong") < F.count_if("probe")).alias("fewer")
    probe_choices = materialize(candidates.groupBy("group").agg(reduces_probes))
    pruned = broadcast_or_salted_join(candidates, probe_choices, ["group"], "node")
    pruned = pruned.withColumn("probe", F.expr("if(fewer, strong, probe)"))
    return materialize(
        unskewed.select(groups.columns).union(pruned.select(groups.columns))
    )


def _count_unshared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the shingles unique to each `node` in `texts` as `private`, omitting zero counts."""
    return (
        map_chunks(
            texts,
            partial(_count_nodes_per_shingle, minhash),
            "shingle long, node long, holders long",
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _count_nodes_per_shingle(
    minhash: MinHash, pieces: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the distinct shingles per chunk, each with its first node and its node count."""
    for chunk in pieces:
        sets = minhash.shingle_sets(chunk["text"])
        shingles, first_idx, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        yield shingles.view(np.int64), chunk["node"].take(
            sets.owners[first_idx]
        ), counts
