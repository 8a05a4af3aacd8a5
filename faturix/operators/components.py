"""Distributed connected components for graphs too large for one machine.

Each pass merges every node into the lowest-ranked node among itself and its neighbours, and relabels
the edges with the merged nodes. The first pass ranks nodes by ID, which immediately resolves star graphs
centred on their smallest node. Later passes rank by a hash with a new seed each time, so even a long chain
loses a constant fraction of its nodes per pass, and the number of passes is logarithmic in the size of the
largest component. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.operators.joins import JoinKeySource, skew_aware_join
from faturix.runtime.scratch import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    rank = F.xxhash64("other", F.lit(seed)) if seed else F.col("other")
    return candidates.groupBy("node").agg(F.min_by("other", rank).alias("component"))


def _relabel_nodes(df: DataFrame, merge_targets: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its merge target, if it has one."""
    relabeled = df
    key_source = JoinKeySource(df, *([column] for column in columns))
    for column in columns:
        target_lookup = merge_targets.selectExpr(
            f"node AS {column}", "component AS _target"
        )
        relabeled = skew_aware_join(
            relabeled, target_lookup, [column], "left", source=key_source
        )
        relabeled = relabeled.withColumn(column, F.coalesce("_target", column)).drop(
            "_target"
        )
    return relabeled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by ``edges`` (long columns ``a`` and ``b``).

    A component is identified by one of its node IDs. Every pass is materialized to shared storage, so
    losing an executor requires recomputing at most one pass.
    """
    edges = materialize(_simplify_edges(edges))
    targets_by_pass = []
    while not targets_by_pass or not edges.isEmpty():
        targets_by_pass.append(
            materialize(_select_merge_targets(edges, seed=len(targets_by_pass)))
        )
        edges = materialize(
            _simplify_edges(_relabel_nodes(edges, targets_by_pass[-1], "a", "b"))
        )

    components = targets_by_pass.pop()
    while targets_by_pass:
        components = materialize(
            _relabel_nodes(targets_by_pass.pop(), components, "component")
        )
    return components.select("node", "component")


def add_component_stats(
    members: DataFrame, id_column: str, spend_column: str
) -> DataFrame:
    """Add the minimum ID, member count and total spend of each member's ``component``."""
    members = materialize(members)
    component_stats = members.groupBy("component").agg(
        F.min(id_column).alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum(spend_column).alias("group_spend"),
    )
    return skew_aware_join(members, component_stats, ["component"])
