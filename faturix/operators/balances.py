"""Link each statement to its predecessor and carry unpaid balances forward.

Statements have no account ID. A statement's predecessor is the one from the previous month that shares the most
cards with it. Ties are broken by the closest day of the month, then by file name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import month_index
from faturix.functions.statement_format import parse_statement_date
from faturix.operators import cleansing
from faturix.operators.joins import skew_aware_join
from faturix.runtime.scratch import materialize, materialize_result
from faturix.schema import CARD, TOTAL

_SOURCE_FILE_COLUMN = "arquivo_origem"
_CARD_MONTH_KEYS = ["card", "month"]


def _aggregate_card_amounts(raw: DataFrame) -> DataFrame:
    """Sum payments and charges per dated file and ``card``, which is null if the holder name or digits are empty."""
    lines = cleansing.parse_and_validate_lines(raw).withColumn(
        "statement_date", parse_statement_date(F.col(_SOURCE_FILE_COLUMN))
    )
    card = F.when(
        F.expr("nome_titular <> '' AND final_cartao <> ''"),
        F.to_json(F.array(*CARD.natural_key)),
    )
    is_payment = F.col("reason").eqNullSafe(cleansing.BILL_PAYMENT)
    return (
        lines.where("data_compra IS NOT NULL AND statement_date IS NOT NULL")
        .groupBy(_SOURCE_FILE_COLUMN, "statement_date", card.alias("card"))
        .agg(
            F.sum(F.when(is_payment, -F.col("valor_brl"))).alias("paid_brl"),
            F.sum(F.when(~is_payment, F.col("valor_brl"))).alias("charges_brl"),
        )
    )


def _find_previous_files(amounts: DataFrame) -> DataFrame:
    """Return the ``previous_file`` for each file that has a predecessor.

    A corporate card may appear on very many statements in a month. To limit join fan-out, each file's hottest
    card is excluded from the self-join. Instead it adds one to the count of files matched on another card, and
    contributes only the first file of each day as a candidate, since no other file sharing only this card can rank first.
    """
    statement_date = F.col("statement_date")
    cards = amounts.where("card IS NOT NULL").select(
        _SOURCE_FILE_COLUMN,
        "card",
        month_index(statement_date).alias("month"),
        F.dayofmonth(statement_date).alias("day"),
    )
    previous_cards = cards.selectExpr(
        f"{_SOURCE_FILE_COLUMN} AS previous_file",
        "card",
        "month + 1 AS month",
        "day AS previous_day",
    )
    per_day = previous_cards.groupBy(*_CARD_MONTH_KEYS, "previous_day").agg(
        F.min("previous_file").alias("previous_file"), F.count("*").alias("files")
    )
    per_card = per_day.groupBy(*_CARD_MONTH_KEYS).agg(
        F.sum("files").alias("files"),
        F.collect_list(F.struct("previous_file", "previous_day")).alias("firsts"),
    )
    hot_cards = materialize(
        skew_aware_join(cards, materialize(per_card), _CARD_MONTH_KEYS)
        .groupBy(_SOURCE_FILE_COLUMN, "day")
        .agg(F.expr("max_by(struct(card, firsts), struct(files, card)) AS top"))
        .selectExpr(_SOURCE_FILE_COLUMN, "day", "top.card AS busiest", "top.firsts")
    )

    other_cards = skew_aware_join(
        cards, hot_cards.select(_SOURCE_FILE_COLUMN, "busiest"), [_SOURCE_FILE_COLUMN]
    ).where("card <> busiest")
    file_pair_groups = other_cards.join(previous_cards, _CARD_MONTH_KEYS).groupBy(
        _SOURCE_FILE_COLUMN, "day", "busiest", "previous_file", "previous_day"
    )
    hot_card_lookup = previous_cards.selectExpr(
        "previous_file", "card AS busiest", "1 AS bonus"
    )
    matched_candidates = skew_aware_join(
        materialize(file_pair_groups.count()),
        hot_card_lookup,
        ["previous_file", "busiest"],
        "left",
    ).selectExpr(
        _SOURCE_FILE_COLUMN,
        "day",
        "previous_file",
        "previous_day",
        "count + coalesce(bonus, 0) AS shared",
    )
    hot_card_candidates = hot_cards.selectExpr(
        _SOURCE_FILE_COLUMN, "day", "inline(firsts)", "1L AS shared"
    )
    best_match = F.expr(
        "min_by(previous_file, struct(-shared, abs(day - previous_day), previous_file)) AS previous_file"
    )
    return (
        matched_candidates.unionByName(hot_card_candidates)
        .groupBy(_SOURCE_FILE_COLUMN)
        .agg(best_match)
    )


def _accumulate_balances(statements: DataFrame) -> DataFrame:
    """Add all ancestor balances to each ``balance_brl`` by pointer jumping, which doubles the lookback every pass."""
    statements = materialize(statements)
    while not statements.where("ancestor IS NOT NULL").isEmpty():
        ancestors = statements.selectExpr(
            f"{_SOURCE_FILE_COLUMN} AS ancestor",
            "ancestor AS further",
            "balance_brl AS inherited",
        )
        balance = F.expr("balance_brl + coalesce(inherited, 0)").cast(TOTAL)
        joined = skew_aware_join(statements, ancestors, ["ancestor"], "left")
        updated = joined.withColumns(
            {"balance_brl": balance, "ancestor": F.col("further")}
        )
        statements = materialize(updated.drop("further", "inherited"))
    return statements


def _compute_balances(raw: DataFrame) -> DataFrame:
    amounts = materialize(_aggregate_card_amounts(raw))
    totals = (
        money.sum_or_zero(name).alias(name) for name in ("paid_brl", "charges_brl")
    )
    statements = (
        amounts.groupBy(_SOURCE_FILE_COLUMN, "statement_date")
        .agg(*totals)
        .join(_find_previous_files(amounts), _SOURCE_FILE_COLUMN, "left")
    )
    net_change = F.expr("charges_brl - if(previous_file IS NULL, 0, paid_brl)").cast(
        TOTAL
    )
    linked_statements = statements.withColumns(
        {"ancestor": F.col("previous_file"), "balance_brl": net_change}
    )
    return _accumulate_balances(linked_statements).select(
        _SOURCE_FILE_COLUMN,
        "statement_date",
        "previous_file",
        "paid_brl",
        "charges_brl",
        F.expr("balance_brl - charges_brl").cast(TOTAL).alias("carried_brl"),
        "balance_brl",
    )


def compute_running_balances(raw: DataFrame) -> DataFrame:
    """Return the running balance of each statement that has a date in its file name and at least one dated line.

    ``paid_brl`` sums its bill payments and ``charges_brl`` all its other lines, including fees. ``carried_brl`` is
    the previous balance minus payments, or 0 if there is no previous statement; ``balance_brl`` adds the charges.
    """
    return materialize_result(
        raw.sparkSession, "balances", lambda: _compute_balances(raw)
    )
