"""Near-duplicate removal with b-bit MinHash (Li and König, 2010).

LSH banding of the full MinHash values generates candidate pairs. Each pair's similarity is estimated by popcount
on packed signatures of only the lowest bits, and pairs that pass are verified on the full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.llm.copy_groups import MAX_BLOCK_SIZE, cluster_duplicates
from faturix.llm.minhash import MinHash
from faturix.operators.joins import skew_aware_join
from faturix.operators.ranking import top_k_per_group
from faturix.runtime.scratch import materialize


@dataclass(frozen=True)
class BBitMinHash(MinHash):
    """MinHash whose signatures keep the lowest ``bits`` of each MinHash value, packed into 64-bit words."""

    permutations: int = 256
    bits: int = 4

    def __post_init__(self):
        super().__post_init__()
        if self.permutations % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                f"{self} needs a multiple of 64 permutations and 1 to 32 bits"
            )

    @property
    def chance_agreement(self) -> float:
        return 2.0**-self.bits

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack each set's MinHash values into a row of bytes, one bit plane at a time, lowest bit first."""
        return np.hstack(
            [
                np.packbits((minhashes & np.uint32(1 << bit)) != 0, axis=1)
                for bit in range(self.bits)
            ]
        )

    def agreements(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = left.view(np.uint64) ^ right.view(np.uint64)
        bit_planes = diff_bits.reshape(
            *diff_bits.shape[:-1], self.bits, self.permutations // 64
        )
        return self.permutations - np.bitwise_count(
            np.bitwise_or.reduce(bit_planes, axis=-2)
        ).sum(axis=-1, dtype=int)


def find_near_duplicates(
    docs: DataFrame,
    minhash: BBitMinHash = BBitMinHash(),
    block_members: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for a component's smallest id) per row.

    A text without words is its own component. A row with a null id is kept unless a document with an id has
    the same shingles. See :func:`faturix.llm.copy_groups.cluster_duplicates` for the other edge cases.
    """
    clusters = cluster_duplicates(docs, minhash, block_members)
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are only deduplicated by exact text,
    and different texts that share an id are all kept if any of them is.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    status_by_id = (
        find_near_duplicates(docs, minhash)
        .groupBy(join_key)
        .agg(F.bool_or("kept"), F.count("*"))
    )
    affected_ids = materialize(
        status_by_id.toDF("key", "kept", "n").where("NOT kept OR n > 1")
    )
    rows = docs.select(
        join_key, F.md5("text").alias("digest"), F.struct("*").alias("row")
    )
    retained = skew_aware_join(rows, affected_ids, ["key"], "left_anti")
    if not (dup_ids := affected_ids.where("kept")).isEmpty():
        deduped = top_k_per_group(
            skew_aware_join(rows, dup_ids, ["key"], "left_semi"),
            ["key", "digest"],
            ["digest"],
            1,
        )
        retained = retained.unionByName(deduped.drop("position"))
    return retained.select("row.*")
