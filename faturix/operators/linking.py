"""Entity resolution: cluster merchant name variants and link cards that belong to the same account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.operators.components import connected_components, add_component_stats
from faturix.operators.joins import JoinKeySource, skew_aware_join, ensure_size_estimate
from faturix.operators.star import StarSchema
from faturix.runtime.session import get_shuffle_partitions
from faturix.schema import CARD, MERCHANT, Dimension

# Shorter names are too often one edit apart by chance.
MIN_TYPO_LENGTH = 8

_DIGEST_CHARACTERS = 64


def build_one_edit_edges(
    names: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Build edges connecting all distinct ``name`` values that are one insertion, deletion or substitution apart.

    Each name is bucketed by itself and by each of its single-character deletion variants. Names that share
    a variant at the same position differ by a substitution; a name equal to a variant differs by a deletion.
    Each name is linked only to its bucket's minimum ``node``, which yields the same connected
    components as linking all pairs. A bucket holds at most one name per position and character.
    """
    eligible_names = names.where(F.length("name") >= min_length).repartition(
        get_shuffle_partitions(names.sparkSession), "node"
    )
    variants = eligible_names.selectExpr(
        "node", "name", "explode(sequence(0, length(name))) AS cut"
    ).selectExpr(
        "node",
        "cut",
        "concat(left(name, cut - 1), substring(name, cut + 1)) AS variant",
    )
    # Hash long variants, otherwise the shuffle size would be quadratic in the name length.
    keyed_variants = variants.selectExpr(
        "node",
        "cut",
        f"if(length(variant) < {_DIGEST_CHARACTERS}, variant, sha2(variant, 256)) AS variant",
    )
    variant_window = Window.partitionBy("variant").orderBy("cut")
    matches = keyed_variants.select(
        F.col("node").alias("a"),
        F.min("node")
        .over(variant_window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("substituted"),
        F.min(F.when(F.col("cut") == 0, F.col("node")))
        .over(variant_window)
        .alias("shortened"),
    )
    return matches.selectExpr("a", "stack(2, substituted, shortened) AS b").where(
        "a <> b"
    )


def build_shared_key_edges(df: DataFrame, key_col: str, node_col: str) -> DataFrame:
    """Build edges connecting all nodes that share a key, by linking each to the minimum node for that key."""
    min_nodes = df.groupBy(key_col).agg(F.min(node_col).alias("b"))
    return (
        skew_aware_join(df, min_nodes, [key_col])
        .selectExpr(f"{node_col} AS a", "b")
        .where("a <> b")
    )


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's unique node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def get_members_with_spend(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Return every dimension member with its total purchase ``spend``, or null if it has no purchases."""
    spend_by_member = star.purchases.facts.groupBy(dimension.id).agg(
        F.sum("valor_brl").alias("spend")
    )
    return star.members(dimension).join(spend_by_member, dimension.id, "left")


def build_name_match_edges(
    names: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Build edges between nodes whose non-empty ``name`` values are equal or one edit apart."""
    names = names.where("name <> ''")
    distinct_names = names.groupBy("name").agg(F.min("node").alias("node"))
    return build_shared_key_edges(names, "name", "node").unionByName(
        build_one_edit_edges(distinct_names, min_length)
    )


def cluster_merchant_names(
    star: StarSchema, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Assign every merchant to a cluster of names that differ only by punctuation or chains of typos."""
    normalized_names = star.members(MERCHANT).select(
        F.col(MERCHANT.id).alias("node"),
        F.regexp_replace("nome_estabelecimento", r"[^\p{L}\p{Nd}]+", "").alias("name"),
    )
    members = with_components(
        get_members_with_spend(star, MERCHANT),
        MERCHANT.id,
        build_name_match_edges(normalized_names, min_length),
    )
    return add_component_stats(members, MERCHANT.id, "spend").select(
        MERCHANT.id,
        "nome_estabelecimento",
        F.col("group_id").alias("cluster_id"),
        F.col("group_size").alias("cluster_size"),
        money.zero_if_null("group_spend").alias("cluster_spend_brl"),
    )


def group_linked_cards(star: StarSchema) -> DataFrame:
    """Group cards that share statements, directly or transitively, into household or company accounts.

    Cards with an empty holder name create no links, as they are placeholders for unparseable lines from many accounts.
    """
    statement_cards = star.facts.select("arquivo_origem", CARD.id).dropna()
    named_cards = star.members(CARD).where("nome_titular <> ''").select(CARD.id)
    source = JoinKeySource(statement_cards, [CARD.id])
    named_statement_cards = skew_aware_join(
        statement_cards.distinct(), named_cards, [CARD.id], "left_semi", source=source
    )
    edges = build_shared_key_edges(
        ensure_size_estimate(named_statement_cards), "arquivo_origem", CARD.id
    )
    members = with_components(get_members_with_spend(star, CARD), CARD.id, edges)
    return add_component_stats(
        members.select(CARD.id, "component", "spend"), CARD.id, "spend"
    ).select(
        CARD.id,
        "group_id",
        F.col("group_size").alias("group_cards"),
        money.zero_if_null("group_spend").alias("group_spend_brl"),
    )
