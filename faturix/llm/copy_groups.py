"""Cluster near-duplicates, using MinHash LSH to find candidates and full shingle sets to verify them.

Candidate pairs are never materialized, so even a heavily skewed bucket takes roughly linear time.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share a band key form a bucket. Its leader is the node with the largest total bucket size,
   which for edited copies is the original. Buckets with the same leader form a *candidate group*. Every
   candidate pair falls within a group, and each node belongs to few groups.
3. Each group is hash-partitioned into bounded-size blocks, with the leader replicated to all of them. A task
   verifies the edges within a block and returns only a spanning forest. This fully resolves single-block
   groups and connects most of any large duplicate cluster.
4. In a multi-block group, nodes outside the largest component may still have undiscovered edges. Those
   with too little shingle overlap to match are pruned. The rest are compared with every member, block by
   block, so that no edge is missed; only this step is superlinear.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    offsets_to_row_indices,
    struct_array,
)
from faturix.llm.columns import sanitize_text
from faturix.llm.minhash import MinHash
from faturix.llm.workers import map_texts, iter_slices
from faturix.operators.components import connected_components
from faturix.operators.joins import prefilter_by_keys, skew_aware_join
from faturix.runtime.scratch import materialize, materialize_result
from faturix.runtime.session import session_settings

# Approximate number of members per block; blocks of long texts hold fewer.
MAX_BLOCK_SIZE = 128
_SHINGLES_PER_MEMBER = 4096
_BLOCKS_PER_SHUFFLE_GROUP = 256

_SHINGLE_COUNT_COLUMNS = ["shingle", "n", "number", "size"]

# Each step is materialized, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _compute_sketches(scheme: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = scheme.shingle_sets(texts)
    bands = scheme.bands(scheme.minima(shingles, offsets))
    digests = [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        bands=list_array(bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1]),
    )


def _compute_shingles_and_signatures(scheme: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = scheme.shingle_sets(texts)
    signatures = scheme.signatures(scheme.minima(shingles, offsets))
    return struct_array(
        shingles=binary_array(shingles, offsets), signature=binary_array(signatures)
    )


def _find_spanning_edges(scheme: MinHash, block: pa.Table) -> pa.Table:
    """Return spanning edges that merge the block's components wherever their members are verified near-duplicates."""
    data, byte_offsets = flatten_bytes(block["shingles"].combine_chunks())
    unique_shingles, codes = np.unique(data.view(np.uint64), return_inverse=True)
    offsets = byte_offsets // unique_shingles.itemsize
    shingle_sets = np.split(codes, offsets[1:-1])
    sizes = np.diff(offsets)
    signatures = flatten_bytes(block["signature"].combine_chunks())[0].reshape(
        len(block), -1
    )

    initial_labels = block["component"].to_numpy()
    labels = initial_labels.copy()
    shingle_mask = np.zeros(len(unique_shingles), np.int64)
    for member in range(len(block) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        candidates = candidates[
            scheme.may_reach_threshold(signatures[member], signatures[candidates])
        ]
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[member]] = 1
        hits = shingle_mask[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        shingle_mask[shingle_sets[member]] = 0
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
        matches = candidates[
            scheme.reaches_threshold(
                overlap, sizes[member] + sizes[candidates] - overlap
            )
        ]
        labels_to_merge = labels[np.append(matches, member)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabeled = initial_labels != labels
    return pa.table({"a": initial_labels[is_relabeled], "b": labels[is_relabeled]})


def _count_shingles(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per slice, with the row id and set size of one text containing it."""
    for batch in batches:
        row_ids = batch["number"].to_numpy()
        for texts in iter_slices(batch["text"]):
            all_shingles, offsets = scheme.shingle_sets(texts)
            shingles, first_indices, counts = np.unique(
                all_shingles.view(np.int64), return_index=True, return_counts=True
            )
            row_indices = offsets_to_row_indices(offsets)[first_indices]
            yield pa.record_batch(
                [shingles, counts, row_ids[row_indices], np.diff(offsets)[row_indices]],
                _SHINGLE_COUNT_COLUMNS,
            )
            row_ids = row_ids[len(texts) :]


def _build_candidate_groups(nodes: DataFrame, block_members: int) -> DataFrame:
    """Return ``leader``, ``node`` and ``share`` (fraction of block capacity) for each candidate group member."""
    postings = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = materialize(postings.groupBy("band").count().where("count > 1"))
    collisions = skew_aware_join(
        materialize(prefilter_by_keys(postings, buckets, "band")), buckets, ["band"]
    )
    collisions = materialize(
        collisions.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )

    leaders = collisions.groupBy("band").agg(
        F.expr("min_by(node, struct(-centrality, node)) AS leader")
    )
    block_share = (1 + F.col("n_shingles") / _SHINGLES_PER_MEMBER) / block_members
    return (
        skew_aware_join(collisions, leaders, ["band"])
        .groupBy("leader", "node")
        .agg(F.max(block_share).alias("share"))
    )


def _confirm(assignments: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare nodes that share a ``leader`` and any of their ``blocks``, and return the connected components."""

    def find_edges(block: pa.Table) -> pa.Table:
        return _find_spanning_edges(scheme, block)

    features = map_texts(
        partial(_compute_shingles_and_signatures, scheme),
        "text",
        "shingles binary, signature binary",
    )
    # Hash each text once for all its groups. Its blocks are split across tasks only if the fan-out is very high.
    blocks_by_node = (
        assignments.select("*", F.posexplode("blocks").alias("place", "block"))
        .groupBy(
            "node",
            "component",
            F.expr(f"place DIV {_BLOCKS_PER_SHUFFLE_GROUP} AS part"),
        )
        .agg(F.collect_list(F.struct("leader", "block")).alias("addresses"))
    )
    blocks = (
        skew_aware_join(materialize(blocks_by_node), texts, ["node"])
        .select("component", "addresses", features.alias("evidence"))
        .select(
            "component",
            "evidence.shingles",
            "evidence.signature",
            F.inline("addresses"),
        )
    )
    return connected_components(
        blocks.groupBy("leader", "block").applyInArrow(find_edges, "a long, b long")
    )


def _hash_block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), count)


def _assign_first_pass_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each member to one block, and replicate the leader to every block in its group."""
    with_block_counts = skew_aware_join(
        members, large_groups, ["leader"], "left"
    ).fillna({"n_blocks": 1})
    all_blocks = F.expr("sequence(0L, n_blocks - 1)")
    blocks = F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
        F.array(_hash_block_id("n_blocks"))
    )
    return with_block_counts.select(
        "leader", "node", F.col("node").alias("component"), blocks.alias("blocks")
    )


def _filter_by_shingle_overlap(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Drop ``texts`` that share too few shingles with the others to reach the similarity threshold with any of them."""
    texts_with_ids = materialize(
        texts.withColumn("number", F.monotonically_increasing_id())
    )
    partial_counts = texts_with_ids.mapInArrow(
        partial(_count_shingles, scheme),
        ", ".join(f"{name} long" for name in _SHINGLE_COUNT_COLUMNS),
    )
    shingle_counts = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("n"), F.max("number"), F.max("size"))
        .toDF(*_SHINGLE_COUNT_COLUMNS)
    )
    singleton_counts = shingle_counts.where("n = 1").groupBy("number", "size").count()
    below_threshold = singleton_counts.where(
        ~scheme.reaches_threshold(F.col("size") - F.col("count"), F.col("size"))
    )
    return texts_with_ids.join(below_threshold, "number", "left_anti")


def _assign_second_pass_blocks(members: DataFrame) -> DataFrame:
    """Assign block pairs so each node outside its group's largest component is compared with every other member."""
    components = members.groupBy("leader", "component").agg(
        F.sum("share").alias("share")
    )
    groups = components.groupBy("leader").agg(
        F.max_by("component", "share").alias("core"),
        F.ceil(F.max("share")).alias("core_blocks"),
        F.ceil(F.sum("share") - F.max("share")).alias("stray_blocks"),
    )
    candidates = skew_aware_join(
        members, materialize(groups.where("stray_blocks > 0")), ["leader"]
    )
    in_core = F.col("component") == F.col("core")
    block_id = F.when(
        in_core, F.col("stray_blocks") + _hash_block_id("core_blocks")
    ).otherwise(_hash_block_id("stray_blocks"))
    other_block_ids = F.sequence(
        F.lit(0),
        F.col("stray_blocks") + F.when(in_core, 0).otherwise(F.col("core_blocks")) - 1,
    )
    pair_ids = F.transform(
        other_block_ids,
        lambda other: F.shiftleft(F.least(block_id, other), 32)
        + F.greatest(block_id, other),
    )
    return candidates.select("leader", "node", "component", pair_ids.alias("blocks"))


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``df`` with the component it was merged into, if any."""
    mapping = components.select(
        F.col("node").alias("component"), F.col("component").alias("larger")
    )
    joined = skew_aware_join(df, mapping, ["component"], "left")
    return materialize(
        joined.withColumn("component", F.coalesce("larger", "component")).drop("larger")
    )


def _cluster_duplicates(
    docs: DataFrame, scheme: MinHash, block_members: int
) -> DataFrame:
    sketch = map_texts(
        partial(_compute_sketches, scheme),
        "text",
        "n_shingles long, digest binary, bands array<long>",
    )
    sketches = materialize(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    by_digest = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = by_digest.agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")
    )
    nodes = materialize(nodes.where("node IS NOT NULL"))

    members = materialize(_build_candidate_groups(nodes, block_members))
    non_blank_docs = docs.where(F.col("text").rlike(r"\S")).withColumnRenamed(
        "doc_id", "node"
    )
    texts = materialize(prefilter_by_keys(non_blank_docs, members, "node").distinct())

    groups = members.groupBy("leader").agg(F.ceil(F.sum("share")).alias("n_blocks"))
    large_groups = materialize(groups.where("n_blocks > 1"))
    components = _confirm(
        _assign_first_pass_blocks(members, large_groups), texts, scheme
    )
    labeled_nodes = _relabel_components(
        nodes.select("digest", "node", F.col("node").alias("component")), components
    )

    if not large_groups.isEmpty():
        candidates = skew_aware_join(members, large_groups, ["leader"], "left_semi")
        candidate_texts = materialize(
            _filter_by_shingle_overlap(
                prefilter_by_keys(texts, candidates, "node"), scheme
            )
        )
        candidates = candidates.join(candidate_texts, "node", "left_semi").join(
            components, "node", "left"
        )
        candidates = materialize(
            candidates.withColumn("component", F.coalesce("component", "node"))
        )
        labeled_nodes = _relabel_components(
            labeled_nodes,
            _confirm(_assign_second_pass_blocks(candidates), candidate_texts, scheme),
        )

    min_ids = labeled_nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    with_min_ids = skew_aware_join(
        labeled_nodes,
        materialize(min_ids.where("smallest <> component")),
        ["component"],
        "left",
    )
    component_by_digest = materialize(
        with_min_ids.select(
            "digest", F.coalesce("smallest", "component").alias("component_id")
        )
    )
    labeled_docs = skew_aware_join(
        sketches.drop("bands"), component_by_digest, ["digest"], "left"
    )
    return labeled_docs.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def cluster_duplicates(
    docs: DataFrame, scheme: MinHash, block_members: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its duplicate cluster) for each row.

    Null, empty and blank texts never match. Duplicate rows are kept, and empty input yields no rows.
    A row with a null id creates no edges; it gets the component of a document with the same shingle set,
    or null if there is none. Different texts that share an id may be connected through that id.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(
            spark, "copies", lambda: _cluster_duplicates(docs, scheme, block_members)
        )
