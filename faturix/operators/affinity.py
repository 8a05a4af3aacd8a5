"""Merchant affinity: pairs of merchants that share customers.

Each pair is keyed by its *owner*, the merchant with fewer cards. For every owner, a card emits one list of its
more popular merchants, so pairs are only exploded inside the task that counts them, and the many low-support
pairs are never shuffled or stored.

A fleet card that buys everywhere would still generate nearly all pairs. But a pair shared by ``n`` cards is found
even if its owner defers its ``n - 1`` hottest cards (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
Deferred cards are then looked up only for the candidate pairs that could reach ``n``, which keeps counts exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.operators.joins import JoinKeySource, skew_aware_join
from faturix.operators.ranking import top_k_per_group
from faturix.operators.star import StarSchema
from faturix.runtime.frames import union_all
from faturix.runtime.scratch import materialize, materialize_result
from faturix.runtime.session import get_shuffle_partitions
from faturix.schema import CARD, MERCHANT, DEFAULT_MERCHANT

MIN_SHARED_CARDS = 5

# A card with more merchants than this is hot. It is deferred where possible; otherwise its pairs are split across tasks.
NUM_HOT_MERCHANTS = 256

# Number of pairs that one task can count in memory.
_PAIRS_PER_TASK = 1_000_000

# A merchant with more than this share of all card-merchant rows is skewed: it has too many lists for one task.
_SKEW_SHARE_THRESHOLD = 0.002


def _get_card_merchant_pairs(star: StarSchema) -> DataFrame:
    """Return the distinct (``card``, ``merchant``) pairs with a purchase, excluding placeholder cards and merchants."""
    filtered_dimensions = {
        CARD.table: star.members(CARD).where("nome_titular <> ''"),
        MERCHANT.table: star.members(MERCHANT).where(
            F.col("nome_estabelecimento") != DEFAULT_MERCHANT
        ),
    }
    purchases = star.purchases.replacing(filtered_dimensions).facts_with(MERCHANT, CARD)
    return purchases.selectExpr(
        f"{CARD.id} AS card", f"{MERCHANT.id} AS merchant"
    ).distinct()


def _build_baskets(card_merchants: DataFrame) -> DataFrame:
    """Group each card's ``merchants`` into blocks of bounded size; ``owners`` are those that don't defer the card."""
    return card_merchants.groupBy(
        "card", "blocks", F.expr("pmod(xxhash64(merchant), blocks) AS block")
    ).agg(
        F.expr("sort_array(collect_list(struct(cards, merchant))) AS merchants"),
        F.expr(
            "collect_list(struct(cards, merchant, unchecked)) FILTER (WHERE NOT is_aside) AS owners"
        ),
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the cards shared by owner ``a`` and partner ``b``, excluding the ``unchecked`` deferred cards."""
    sizes = baskets.selectExpr(
        "sum(size(merchants))", "sum(blocks * size(owners) * size(merchants)) DIV 2"
    )
    num_card_merchants, num_pairs = (size or 0 for size in sizes.first())
    # Set partition counts explicitly: Spark cannot predict the fan-out from exploding lists and pairs.
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    num_pair_partitions = max(num_partitions, num_pairs // _PAIRS_PER_TASK)

    owner_blocks = baskets.where("size(owners) > 0").selectExpr(
        "card", "owners", "explode(sequence(0L, blocks - 1)) block"
    )
    block_pairs = owner_blocks.repartition(num_partitions, "card", "block").join(
        baskets.drop("owners"), ["card", "block"]
    )
    owners = block_pairs.select("merchants", F.inline("owners"))

    partner_condition = (
        "other.cards > cards OR other.cards = cards AND other.merchant > merchant"
    )
    partner_list_exprs = [
        "merchant AS a",
        "unchecked",
        f"filter(merchants, other -> {partner_condition}).merchant AS partners",
    ]
    # Skewed merchants are few and own pairs only with each other, so every task can pre-aggregate all of those pairs.
    is_skewed = F.col("cards") > _SKEW_SHARE_THRESHOLD * num_card_merchants
    skewed = owners.where(is_skewed).selectExpr(*partner_list_exprs)
    non_skewed = (
        owners.where(~is_skewed)
        .selectExpr(*partner_list_exprs)
        .repartition(num_pair_partitions, "a")
    )
    return union_all(
        df.withColumn("b", F.explode("partners")).groupBy("a", "b", "unchecked").count()
        for df in (non_skewed, skewed)
    )


def _compute_affinity(
    star: StarSchema, min_cards: int, busy_merchants: int
) -> DataFrame:
    all_card_merchants = materialize(_get_card_merchant_pairs(star))
    num_cards = all_card_merchants.select("card").distinct().count()
    cards_per_merchant = all_card_merchants.groupBy("merchant").agg(
        F.count("*").alias("cards")
    )
    frequent_merchants = materialize(
        cards_per_merchant.where(F.col("cards") >= min_cards)
    )
    card_merchants = materialize(
        skew_aware_join(all_card_merchants, frequent_merchants, ["merchant"])
    )

    hot_cards = materialize(
        card_merchants.groupBy("card").count().where(F.col("count") > busy_merchants)
    )
    top_hot_cards = top_k_per_group(
        skew_aware_join(card_merchants, hot_cards, ["card"]),
        ["merchant"],
        [F.desc("count"), "card"],
        min_cards - 1,
    )
    deferred_cards = materialize(
        top_hot_cards.groupBy("merchant").agg(F.collect_list("card").alias("aside"))
    )
    key_source = JoinKeySource(card_merchants, ["merchant"], ["card"])
    flagged = skew_aware_join(
        skew_aware_join(
            card_merchants, deferred_cards, ["merchant"], "left", source=key_source
        ),
        hot_cards,
        ["card"],
        "left",
        source=key_source,
    )
    flagged = flagged.selectExpr(
        *card_merchants.columns,
        f"coalesce(ceil(count / {busy_merchants}), 1) AS blocks",
        "coalesce(array_size(aside), 0) AS unchecked",
        "coalesce(array_contains(aside, card), false) AS is_aside",
    )
    pairs = _count_pairs(materialize(_build_baskets(flagged)))
    candidate_pairs = materialize(
        pairs.where(F.col("count") + F.col("unchecked") >= min_cards)
    )

    unverified_pairs = skew_aware_join(
        candidate_pairs.where("unchecked > 0"),
        deferred_cards.withColumnRenamed("merchant", "a"),
        ["a"],
    )
    probes = materialize(
        unverified_pairs.selectExpr("a", "b AS merchant", "explode(aside) AS card")
    )
    matched_probes = skew_aware_join(
        probes, card_merchants, ["card", "merchant"], "left_semi"
    )
    deferred_counts = matched_probes.groupBy("a", F.col("merchant").alias("b")).agg(
        F.count("*").alias("more")
    )
    shared_counts = candidate_pairs.join(
        materialize(deferred_counts), ["a", "b"], "left"
    ).selectExpr("a", "b", "count + nvl(more, 0) AS shared")
    shared_counts = materialize(shared_counts.where(F.col("shared") >= min_cards))

    merchant_names = star.members(MERCHANT).selectExpr(
        f"{MERCHANT.id} AS merchant", "nome_estabelecimento AS name"
    )
    merchants = materialize(frequent_merchants.join(merchant_names, "merchant"))
    enriched = shared_counts
    key_source = JoinKeySource(shared_counts, ["a"], ["b"])
    for side in "ab":
        merchant_lookup = merchants.selectExpr(
            f"merchant AS {side}", f"struct(name, cards) AS about_{side}"
        )
        enriched = skew_aware_join(enriched, merchant_lookup, [side], source=key_source)
    ordered_pairs = enriched.selectExpr(
        "least(about_a, about_b) AS one",
        "greatest(about_a, about_b) AS other",
        "shared",
    )
    return ordered_pairs.selectExpr(
        "one.name AS merchant_a",
        "other.name AS merchant_b",
        "one.cards AS cards_a",
        "other.cards AS cards_b",
        "shared AS shared_cards",
        f"double(shared) * {num_cards} / (double(one.cards) * other.cards) AS lift",
    )


def merchant_affinity(
    star: StarSchema,
    min_cards: int = MIN_SHARED_CARDS,
    busy_merchants: int = NUM_HOT_MERCHANTS,
) -> DataFrame:
    """Return the merchant pairs that share at least ``min_cards`` cards, with their ``lift``."""
    return materialize_result(
        star.spark,
        "affinity",
        lambda: _compute_affinity(star, min_cards, busy_merchants),
    )
