"""Entity resolution: group merchant descriptions that refer to the same business.

1. Names are normalized and tokenized, removing accents, branch numbers and legal suffixes.
2. A prefix before ``*`` is treated as a payment processor and dropped if it bills for other merchants or
   across many categories. Any other prefix is a brand, and the remainder is only a product name.
3. Normalized names that match exactly, or differ by one typo or one abbreviated word, are linked.
   Each connected component forms a business.
4. Processors shorten the names they bill for. Such a name is assigned to the one business whose names
   contain its bigrams; if several do, its sales category breaks the tie.

Each step is an aggregation or an equi-join, which avoids all-pairs name comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.text import extract_normalized_words
from faturix.operators.joins import skew_aware_join, ensure_size_estimate
from faturix.operators.linking import (
    MIN_TYPO_LENGTH,
    build_name_match_edges,
    with_components,
)
from faturix.operators.ranking import with_running_total
from faturix.operators.star import StarSchema
from faturix.runtime.scratch import materialize
from faturix.runtime.session import get_shuffle_partitions
from faturix.schema import CATEGORY, MERCHANT, DEFAULT_CATEGORY, DEFAULT_MERCHANT, TOTAL

# Legal-form and branch terms, which do not help identify a company.
STOP_WORDS = (
    "LTDA",
    "ME",
    "MEI",
    "EPP",
    "EIRELI",
    "SA",
    "CIA",
    "INC",
    "FILIAL",
    "MATRIZ",
)

# Matches a trailing branch number, as in 'PADARIA SOL 02' or 'PADARIA SOL, LOJA 3'.
BRANCH_NUMBER_PATTERN = r"(?<=\p{L})(?: LOJA| LJ| UNIDADE)? ?[0-9][0-9 ]*+$"

# Minimum support to classify a prefix as a payment processor: one point per distinct category of its
# merchants, and two per name that also appears without a prefix.
PROCESSOR_MIN_SUPPORT = 5


def _summarize_merchants(star: StarSchema) -> DataFrame:
    """Return every merchant with its total spend and top ``category`` by spend."""
    by_category = (
        star.purchases.facts_with(CATEGORY, how="left")
        .groupBy(
            MERCHANT.id,
            F.nullif("nome_categoria", F.lit(DEFAULT_CATEGORY)).alias("category"),
        )
        .agg(F.sum("valor_brl").alias("spend"))
    )
    sales = by_category.groupBy(MERCHANT.id).agg(
        F.sum("spend").cast(TOTAL).alias("spend"),
        F.expr(
            "min_by(category, struct(category IS NULL, -spend, category)) AS category"
        ),
    )
    return (
        star.members(MERCHANT)
        .join(sales, MERCHANT.id, "left")
        .withColumnRenamed(MERCHANT.id, "node")
    )


def _tokenize_merchant_name(name: Column) -> Column:
    words = F.filter(
        extract_normalized_words(name, digits=True),
        lambda word: ~word.isin(*STOP_WORDS),
    )
    return F.regexp_extract_all(
        F.regexp_replace(F.array_join(words, " "), BRANCH_NUMBER_PATTERN, ""),
        F.lit("[^ ]+"),
        0,
    )


def _with_name_tokens(merchants: DataFrame) -> DataFrame:
    """Add each name's identifying tokens as ``words``, and the ``billed_by_processor`` flag."""
    name = F.col("nome_estabelecimento")
    prefix_pattern = r"^([\p{L}\p{Nd}]+) *\*"
    stripped_name = F.when(
        name != DEFAULT_MERCHANT, F.regexp_replace(name, prefix_pattern, "")
    ).otherwise("")
    parsed = merchants.withColumns(
        {
            "prefix": F.regexp_extract(name, prefix_pattern, 1),
            "words": _tokenize_merchant_name(stripped_name),
        }
    )
    parsed = materialize(parsed).withColumn(
        "ending", F.substring_index(F.array_join("words", " "), " ", -2)
    )

    direct_merchants = (
        parsed.where("prefix = '' AND ending <> ''")
        .selectExpr("ending", "ending AS shop")
        .distinct()
    )
    support = F.count_distinct("category") + 2 * F.count_distinct("shop")
    processor_flags = (
        skew_aware_join(
            parsed.where("prefix <> ''"), direct_merchants, ["ending"], "left"
        )
        .groupBy("prefix")
        .agg((support >= PROCESSOR_MIN_SUPPORT).alias("billed_by_processor"))
    )
    words = F.when(
        ~F.col("billed_by_processor"),
        extract_normalized_words(F.col("prefix"), digits=True),
    ).otherwise(F.col("words"))
    return (
        skew_aware_join(
            parsed, ensure_size_estimate(processor_flags), ["prefix"], "left"
        )
        .withColumn("words", words)
        .fillna(False, ["billed_by_processor"])
        .drop("prefix", "ending")
    )


def _find_abbreviation_edges(merchants: DataFrame) -> DataFrame:
    """Return edges from each name with one truncated word to its full form, skipping ambiguous matches."""
    names = materialize(
        merchants.groupBy(F.array_join("words", " ").alias("name")).agg(
            F.min("node").alias("node")
        )
    )
    # Hash the abbreviations; otherwise the shuffle size would be quadratic in the name length.
    abbreviations = (
        names.repartition(get_shuffle_partitions(names.sparkSession), "node")
        .selectExpr(
            "node", "name", "explode(sequence(1, greatest(length(name), 1))) AS kept"
        )
        .selectExpr(
            "node", "left(name, kept) AS head", "substring(name, kept + 1) AS tail"
        )
        .where(
            "length(substring_index(head, ' ', -1)) >= 2 AND tail <> '' AND NOT startswith(tail, ' ')"
        )
        .selectExpr(
            "node",
            "md5(concat(head, substring(tail, instr(concat(tail, ' '), ' ')))) AS digest",
        )
    )
    eligible_names = names.where(
        F.col("name").contains(" ") & (F.length("name") > MIN_TYPO_LENGTH)
    )
    expansions = skew_aware_join(
        abbreviations,
        eligible_names.selectExpr("md5(name) AS digest", "node AS a"),
        ["digest"],
    )
    return (
        expansions.join(names, "node")
        .groupBy("a")
        .agg(
            F.min_by("node", "name").alias("b"),
            F.startswith(F.max("name"), F.min("name")).alias("agree"),
        )
        .where("agree")
        .drop("agree")
    )


def _extract_bigrams(merchants: DataFrame) -> DataFrame:
    """Emit each name's word bigrams twice: once unscoped and once with ``within`` scoped to its category."""
    bigrams_sql = "array_distinct(transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word)))"
    return (
        merchants.withColumn("pair", F.explode(F.expr(bigrams_sql)))
        .selectExpr(
            "component",
            "billed_by_processor",
            "pair",
            "stack(2, '', concat('=', category)) AS within",
        )
        .dropna()
    )


def _match_processor_billed_names(merchants: DataFrame) -> DataFrame:
    """Merge each component of processor-billed names into the business that its bigrams uniquely identify."""
    bigrams = _extract_bigrams(merchants)
    bigram_owners = (
        bigrams.where("NOT billed_by_processor")
        .groupBy("pair", "within")
        .agg(
            F.expr(
                "if(min(component) = max(component), min(component), NULL) AS owner"
            ),
            F.lit(True).alias("known"),
        )
    )
    candidates = (
        skew_aware_join(
            bigrams.where("billed_by_processor"),
            bigram_owners,
            ["pair", "within"],
            "left",
        )
        .groupBy("component", "within")
        .agg(
            F.expr(
                "if(count(known) = count(*) AND min(owner) = max(owner), min(owner), NULL) AS owner"
            )
        )
        .dropna()
    )
    best_matches = candidates.groupBy("component").agg(
        F.min_by("owner", "within").alias("owner")
    )
    joined = skew_aware_join(
        merchants, ensure_size_estimate(best_matches), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("owner", "component")).drop(
        "owner", "words"
    )


def resolve_businesses(star: StarSchema) -> DataFrame:
    """Return every merchant with its resolved business and that business's spend and rank (``position``).

    A business takes its smallest merchant id, and the name and category of its primary merchant. The
    placeholder for unnamed merchants is never merged or ranked.
    """
    merchants = materialize(_with_name_tokens(_summarize_merchants(star)))
    normalized_names = merchants.select("node", F.array_join("words", "").alias("name"))
    edges = build_name_match_edges(normalized_names).unionByName(
        _find_abbreviation_edges(merchants)
    )
    members = materialize(
        _match_processor_billed_names(
            materialize(with_components(merchants, "node", edges))
        )
    )

    priority_sql = (
        "struct(billed_by_processor, -coalesce(spend, 0), nome_estabelecimento)"
    )
    businesses = members.groupBy("component").agg(
        F.min("node").alias("business_id"),
        F.expr(f"min_by(nome_estabelecimento, {priority_sql}) AS business_name"),
        F.expr(
            f"min_by(category, struct(category IS NULL, {priority_sql})) AS nome_categoria"
        ),
        F.count("*").alias("spellings"),
        money.sum_or_zero("spend").alias("business_spend_brl"),
    )
    is_named = F.col("business_name") != DEFAULT_MERCHANT
    order_by = [F.desc("business_spend_brl"), "business_name"]
    ranked = with_running_total(
        businesses.where(is_named), order_by, "business_spend_brl"
    ).drop("running", "overall")
    all_businesses = materialize(
        ranked.unionByName(businesses.where(~is_named), allowMissingColumns=True)
    )
    return skew_aware_join(members, all_businesses, ["component"]).select(
        F.col("node").alias(MERCHANT.id),
        "nome_estabelecimento",
        money.zero_if_null("spend").alias("gasto_total_brl"),
        *businesses.columns[1:],
        "position",
    )
