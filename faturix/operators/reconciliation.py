"""Per-statement reconciliation of a raw batch against the cleansing rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.statement_format import parse_statement_date
from faturix.functions.text import strip
from faturix.operators import cleansing
from faturix.operators.joins import (
    prefilter_by_keys,
    skew_aware_join,
    ensure_size_estimate,
)
from faturix.runtime.scratch import materialize


def _sum_brl_where(condition: Column, alias: str) -> Column:
    return money.sum_or_zero(F.when(condition, F.col("valor_brl"))).alias(alias)


def compute_statement_totals(raw_lines: DataFrame) -> DataFrame:
    """Break down each statement's total into amounts loaded and amounts rejected by each rule.

    The five signed amounts add up to the sum of all parseable amounts in the file.
    """
    reason = F.col("reason")
    return (
        cleansing.classify_lines(raw_lines)
        .groupBy("arquivo_origem")
        .agg(
            parse_statement_date(F.col("arquivo_origem")).alias("statement_date"),
            F.count("*").alias("line_count"),
            _sum_brl_where(
                cleansing.is_valid_line() & money.is_purchase(), "purchases_brl"
            ),
            _sum_brl_where(
                cleansing.is_valid_line() & money.is_refund(), "refunds_brl"
            ),
            _sum_brl_where(reason == cleansing.BILL_PAYMENT, "payments_brl"),
            _sum_brl_where(reason == cleansing.FX_FEE, "fees_brl"),
            _sum_brl_where(reason == cleansing.BAD_DATE, "undated_brl"),
        )
    )


def compute_fee_drift(raw_lines: DataFrame) -> DataFrame:
    """Count and sum, per file, the lines that a single-file load keeps but a full reload drops.

    The FX fee rule only sees the current batch, so these lines are flagged only because they match
    a line in another file. Valid lines are counted without a join and each load mode's fees are then
    subtracted, so only fee candidates are joined.
    """
    parsed_lines = cleansing.parse_and_validate_lines(raw_lines)
    file_groups = materialize(
        cleansing.get_usd_purchase_groups(
            parsed_lines, cleansing.FEE_GROUP_KEYS_PER_FILE
        )
    )
    batch_groups = materialize(file_groups.select(*cleansing.FEE_GROUP_KEYS).distinct())
    fee_candidates = prefilter_by_keys(
        parsed_lines, batch_groups, *batch_groups.columns
    )
    fee_candidates = materialize(
        fee_candidates.select(*file_groups.columns, "valor_usd", "valor_brl", "reason")
    )
    fee_candidates = fee_candidates.where(money.has_no_usd_amount())

    def get_fee_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
        return cleansing.flag_fx_fees(lines, groups).where(
            F.col("reason") == cleansing.FX_FEE
        )

    valid_flag = cleansing.is_valid_line().cast("int")
    baseline_counts = parsed_lines.select(
        "arquivo_origem", valid_flag, valid_flag, F.lit(None)
    )
    single_file_fees = get_fee_lines(
        prefilter_by_keys(fee_candidates, file_groups, *file_groups.columns),
        file_groups,
    )
    deltas = (
        baseline_counts.toDF("arquivo_origem", "alone", "together", "drift")
        .union(single_file_fees.selectExpr("arquivo_origem", "-1", "0", "-valor_brl"))
        .union(
            get_fee_lines(fee_candidates, batch_groups).selectExpr(
                "arquivo_origem", "0", "-1", "valor_brl"
            )
        )
    )
    return deltas.groupBy("arquivo_origem").agg(
        F.sum("alone").alias("kept_alone"),
        F.sum("together").alias("kept_together"),
        (F.sum("alone") - F.sum("together")).alias("drift_lines"),
        money.sum_or_zero("drift").alias("drift_brl"),
    )


def compute_foreign_purchase_costs(raw_lines: DataFrame) -> DataFrame:
    """Aggregate USD lines per card, merchant and day, along with the FX fees that cleansing drops.

    ``effective_rate`` is the BRL cost per USD, including fees.
    """
    group_cols = cleansing.FEE_GROUP_KEYS_PER_CARD
    parsed_lines = cleansing.parse_and_validate_lines(raw_lines)
    # Rejection depends only on a line's date and merchant, so the semi join already excludes rejected lines.
    foreign_lines = skew_aware_join(
        parsed_lines,
        ensure_size_estimate(
            cleansing.get_usd_purchase_groups(parsed_lines, group_cols)
        ),
        group_cols,
        "left_semi",
    )
    is_usd = money.is_international()
    is_fee = money.has_no_usd_amount()
    totals = foreign_lines.groupBy(*group_cols).agg(
        F.count_if(is_usd).alias("foreign_lines"),
        money.sum_or_zero(F.when(is_usd, F.col("valor_usd"))).alias("total_usd"),
        _sum_brl_where(is_usd, "total_brl"),
        F.count_if(is_fee).alias("fee_lines"),
        _sum_brl_where(is_fee, "fee_brl"),
    )
    return totals.withColumn(
        "effective_rate",
        money.ratio(F.col("total_brl") + F.col("fee_brl"), F.col("total_usd")),
    )


def profile_unparseable_values(raw_lines: DataFrame) -> DataFrame:
    """Profile raw values that parse to null, by field and pattern, to reveal unsupported formats.

    The ``shape`` pattern replaces each digit with 9 and each run of letters with A, e.g. '9999-99-99'.
    """
    parsed_exprs = {
        "data_compra": "data_compra",
        "parcela": "bigint(num_parcela) + total_parcelas",
    }
    parsed_exprs |= {name: name for name in ("valor_usd", "cotacao", "valor_brl")}
    stack_args = ", ".join(
        f"'{field}', if({expr} IS NULL, original.{field}, NULL)"
        for field, expr in parsed_exprs.items()
    )
    value_pattern = F.regexp_replace(
        F.regexp_replace("value", r"\p{L}+", "A"), "[0-9]", "9"
    )
    return (
        cleansing.parse_and_validate_lines(raw_lines)
        .selectExpr(
            "arquivo_origem",
            f"stack({len(parsed_exprs)}, {stack_args}) AS (field, value)",
        )
        .withColumn("value", strip(F.col("value")))
        .where("value <> ''")
        .groupBy("field", value_pattern.alias("shape"))
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("arquivo_origem").alias("files"),
            F.min("value").alias("example"),
        )
    )
