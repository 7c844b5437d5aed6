"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes whose signatures
match on a band share a *bucket* and are compared in two passes:

1. Compare each node with the *hub*, the most central node of its bucket. This takes linear time and
   connects most of a near-duplicate cluster, regardless of its size.
2. Compare the nodes outside the hub's component with all other nodes in their bucket, so no edge
   that could merge two components is missed. When there are many such nodes, `prune_skewed_groups`
   first filters out those with too much unique text.

Both passes partition their comparisons into *tiles* of bounded size. Each tile first prunes its
pairs using only signatures. Texts are fetched and compared exactly only for the remaining pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate, map_chunks, sanitize_text
from skyledger.llm.crowds import prune_skewed_groups
from skyledger.llm.minhash import MinHash
from skyledger.llm.ragged import Ragged, sizes_to_offsets
from skyledger.llm.rows import ROW_KEY, join_on_row_key, text_hash, anti_join_on_row_key
from skyledger.operators import merge
from skyledger.operators.components import connected_components
from skyledger.operators.salting import broadcast_or_salted_join
from skyledger.session import Materializer, materialize, scratch_tables, spread

# A tile compares two blocks of nodes. These are soft limits per block; the first reached applies.
BLOCK_NODES = 128
BLOCK_SHINGLES = 1 << 18

_SIGNATURES_PER_CHUNK = 1024
_TEXTS_PER_CHUNK = 64
_ANY_BAND = -1


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each document to a connected component of the near-duplicate graph.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component), `kept` (true for the document with that id) and `text_hash`. Null texts and texts
    with no words are never matched. Null ids sort last, ties on the smallest id are broken by
    `text_hash`, and rows that tie on both get identical results. Other input columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(_compute_signatures(docs, minhash))
        nodes = store(_nodes(signatures))
        members = store(_build_bucket_members(nodes, minhash, store))
        details = store(_fetch_candidate_details(docs, nodes, members, store))

        def find_edges(groups: DataFrame) -> DataFrame:
            return store(_links(_tiles(groups, store), details, minhash))

        edges = find_edges(store(_build_hub_groups(members)))
        unresolved = store(
            _build_unresolved_groups(members, connected_components(edges))
        )
        edges = edges.union(
            find_edges(
                prune_skewed_groups(unresolved, details, minhash, BLOCK_NODES, store)
            )
        )
        return materialize(
            _assign_components(signatures, nodes, connected_components(edges), store)
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    Exact duplicates of the retained row are also removed.
    """
    groups = find_near_duplicate_groups(docs, minhash)
    key_counts = groups.groupBy(*ROW_KEY, "kept").count()
    affected_keys = materialize(key_counts.where("not kept or count > 1"))
    unique_docs = anti_join_on_row_key(docs, affected_keys)
    repeated_keys = affected_keys.where("kept").select(*ROW_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = join_on_row_key(docs, repeated_keys, "left_semi").select(
        "doc_id", text_hash(), F.struct("*").alias("row")
    )
    return unique_docs.union(
        repeated_rows.dropDuplicates(list(ROW_KEY)).select("row.*")
    )


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the size, 128-bit `digest` and `signature` of each document's shingle set."""
    schema = "n_shingles long, digest binary, signature binary"
    texts = docs.select("doc_id", text_hash(), "text")
    return annotate(texts, partial(_minhash_batch, minhash), schema).drop("text")


def _minhash_batch(minhash: MinHash, texts: pa.Array) -> tuple:
    sets = minhash.shingle_sets(texts)
    digests = list(map(xxhash.xxh3_128_digest, sets))
    return sets.sizes, digests, list(map(bytes, minhash.signatures(sets)))


def _nodes(signatures: DataFrame) -> DataFrame:
    """Keep the first document for each non-empty shingle set and assign it a node id.

    Duplicates are dropped map-side, before the shuffle.
    """
    window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash"
    )
    ranked = signatures.where("n_shingles > 0").withColumn(
        "rank", F.row_number().over(window)
    )
    return (
        ranked.where("rank = 1")
        .drop("rank")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_bucket_members(
    nodes: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return one row per (`bucket`, `node`) in multi-node buckets, with the `band` and `hub`.

    The hub is the member with the largest total bucket size. In a cluster of edited copies this is
    the original, which matches the most members and is the hub in every band.
    """
    band_width = minhash.band_rows
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_width + 1, band_width)
    )
    entries = banded.select(bucket.alias("bucket"), "band", "node", "n_shingles")
    bucket_counts = store(entries.groupBy("bucket").count().where("count > 1"))
    members = _join_bucket_counts(entries, bucket_counts)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = store(members.withColumn("company", total_bucket_size).drop("count"))
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return broadcast_or_salted_join(
        members.drop("company"), store(hubs), ["bucket"], "node"
    )


def _join_bucket_counts(entries: DataFrame, shared: DataFrame) -> DataFrame:
    """Join `entries`, the job's largest table, to its bucket counts with at most one shuffle.

    The number of buckets that can exceed a given fraction of the entries is bounded. Broadcasting
    those buckets keeps hot keys out of the shuffle.
    """
    broadcast_limit = merge.MAX_BROADCAST_KEYS // 2
    n_buckets, n_entries = shared.agg(F.count("*"), F.sum("count")).first()
    if n_buckets <= broadcast_limit:
        return entries.join(F.broadcast(shared), "bucket")
    hot_buckets = F.broadcast(
        shared.where(F.col("count") * broadcast_limit > n_entries)
    )
    cold_entries = entries.join(hot_buckets, "bucket", "left_anti").join(
        shared.hint("merge"), "bucket"
    )
    return entries.join(hot_buckets, "bucket").union(cold_entries)


def _fetch_candidate_details(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Return the `signature` and `text` of each node that shares a bucket with another node."""
    candidates = store(
        nodes.join(members.select("node").distinct(), "node").drop("digest")
    )
    texts = join_on_row_key(
        docs.select("doc_id", "text"), candidates.select(*ROW_KEY, "node"), "inner"
    )
    texts = texts.select("node", sanitize_text()).dropDuplicates(["node"])
    return texts.join(candidates.select("node", "signature").hint("merge"), "node")


def _build_hub_groups(members: DataFrame) -> DataFrame:
    """Build the first-pass groups: one `group` per hub, with the hub as its only `probe`."""
    hub_members = members.select("hub", "node", "n_shingles").distinct()
    return hub_members.selectExpr(
        "hub as group",
        f"{_ANY_BAND} as band",
        "node",
        "n_shingles",
        "node as component",
        "node = hub as probe",
    )


def _build_unresolved_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one second-pass `group` per bucket. Probes are nodes outside the hub's component."""
    non_hubs = broadcast_or_salted_join(
        members.where("node != hub"), labels, ["node"], "bucket"
    )
    non_hubs = broadcast_or_salted_join(
        non_hubs, labels.toDF("hub", "hub_component"), ["hub"], "node"
    )
    return non_hubs.selectExpr(
        "bucket as group",
        "band",
        "node",
        "n_shingles",
        "coalesce(component, node) as component",
        "coalesce(component, node) != coalesce(hub_component, hub) as probe",
    )


def _tiles(groups: DataFrame, store: Materializer) -> DataFrame:
    """Replicate nodes across tiles so that each probe is paired with every member of its group.

    Probes are hashed into a group's first blocks and other members into the rest. A tile pairs a
    probe block with itself or a later block, so a group without probes produces no tiles.
    """
    block_fraction = F.least(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1))
    block_fraction = F.greatest(block_fraction, F.lit(1 / BLOCK_NODES))
    block_counts = groups.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), block_fraction).otherwise(0))).alias(
            "probing"
        ),
        F.ceil(F.sum(F.when(F.col("probe"), 0).otherwise(block_fraction))).alias(
            "resting"
        ),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    block_counts = store(block_counts.where("mixed and probing > 0").drop("mixed"))
    block_expr = "if(probe, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), resting))"
    return (
        broadcast_or_salted_join(groups, block_counts, ["group"], "node", "inner")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, probing + if(probe, resting, 0) - 1))")
        )
        .selectExpr(
            "struct(group, least(block, other), greatest(block, other)) as tile",
            "tinyint(sign(block - other)) as side",
            *("band", "node", "n_shingles", "component"),
        )
    )


def _links(tiles: DataFrame, details: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect the near-duplicate pairs in `tiles`."""

    def collect_by_tile(rows: DataFrame, detail_col: str) -> DataFrame:
        rows = rows.join(details.select("node", detail_col).hint("merge"), "node")
        member = F.struct(*(name for name in rows.columns if name != "tile"))
        return (
            spread(rows, "tile")
            .groupBy("tile")
            .agg(F.collect_list(member).alias("members"))
        )

    tile_type = tiles.schema["tile"].dataType.simpleString()
    candidates = map_chunks(
        collect_by_tile(tiles, "signature"),
        partial(_filter_candidate_pairs, minhash),
        f"tile {tile_type}, node long, component long, partners array<long>",
        _SIGNATURES_PER_CHUNK,
    )
    texts = collect_by_tile(candidates, "text")
    return map_chunks(
        texts,
        partial(_verify_candidate_pairs, minhash),
        "a long, b long",
        _TEXTS_PER_CHUNK,
    )


def _filter_candidate_pairs(
    minhash: MinHash, pieces: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Prune pairs by signature and yield the nodes of the remaining pairs.

    One node of each pair lists the other in `partners`. Nodes can share many buckets, so a
    second-pass pair is emitted only for its first shared band.
    """
    for batch in pieces:
        members, tiles = _flatten_tiles(batch)
        node, component, size, side, band = (
            members.field(name).to_numpy()
            for name in ("node", "component", "n_shingles", "side", "band")
        )
        signatures = Ragged.from_binary(members.field("signature")).values
        signatures = signatures.reshape(-1, minhash.length)
        pairs = np.concatenate(
            [_pairs(tiles[tile], side) for tile in range(len(tiles))]
        )
        pairs = pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]
        pairs = pairs[
            minhash.reaches_threshold(size[pairs].min(axis=1), size[pairs].max(axis=1))
        ]
        pairs = minhash.prune(signatures, pairs)
        band = band[pairs[:, 0]]
        pairs = pairs[
            (band == _ANY_BAND) | (band == minhash.first_shared_band(signatures, pairs))
        ]
        rows = np.unique(pairs)
        offsets = sizes_to_offsets(np.bincount(pairs[:, 0], minlength=len(node))[rows])
        partners = Ragged(node[pairs[:, 1]], offsets).to_lists()
        yield batch["tile"].take(tiles.owners[rows]), node[rows], component[
            rows
        ], partners


def _pairs(rows: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Return a tile's row pairs: across its two blocks, or within the block if it has only one."""
    left_rows = rows[side[rows] <= 0]
    right_rows = rows[side[rows] >= 0]
    left_idx, right_idx = np.nonzero(
        (left_rows[:, None] < right_rows) | (side[right_rows] > 0)
    )
    return np.column_stack((left_rows[left_idx], right_rows[right_idx]))


def _verify_candidate_pairs(
    minhash: MinHash, pieces: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    for batch in pieces:
        members, _ = _flatten_tiles(batch)
        nodes, components, partners = (
            members.field(name).to_pylist()
            for name in ("node", "component", "partners")
        )
        sets = minhash.shingle_sets(members.field("text"))
        node_to_row = {node: row for row, node in enumerate(nodes)}
        components, edges = np.array(components), []
        for row, node in enumerate(nodes):
            for partner in partners[row]:
                partner_row = node_to_row[partner]
                is_disconnected = components[row] != components[partner_row]
                if is_disconnected and minhash.are_similar(
                    sets[row], sets[partner_row]
                ):
                    components[components == components[partner_row]] = components[row]
                    edges.append((node, partner))
        yield np.array(edges, np.int64).reshape(-1, 2).T


def _flatten_tiles(batch: pa.RecordBatch) -> tuple[pa.StructArray, Ragged]:
    """Return the flattened members of a batch of tiles and the row indices of each tile."""
    members = batch["members"].flatten()
    sizes = batch["members"].value_lengths().to_numpy()
    return members, Ragged(np.arange(len(members)), sizes_to_offsets(sizes))


def _assign_components(
    signatures: DataFrame, nodes: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Map each document to the canonical (first-ranked) document of its node's component."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    nodes = nodes.select("node", "digest", sort_key.alias("rank")).join(
        labels, "node", "left"
    )
    nodes = store(nodes.withColumn("component", F.coalesce("component", "node")))
    canonical = nodes.groupBy("component").agg(F.min("rank").alias("first"))
    canonical = canonical.selectExpr(
        "component", "first.doc_id as first_id", "first.text_hash as first"
    )
    nodes = broadcast_or_salted_join(nodes, store(canonical), ["component"], "node")
    canonical_by_digest = store(nodes.select("digest", "first_id", "first"))
    return broadcast_or_salted_join(
        signatures.drop("signature"), canonical_by_digest, ["digest"], "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, first_id) as component_id",
        "n_shingles = 0 or (doc_id <=> first_id and text_hash = first) as kept",
        "text_hash",
    )
