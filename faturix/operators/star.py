"""Query interface for the star schema: a fact table and its four dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.functions.money import is_purchase
from faturix.operators.joins import JoinKeySource, skew_aware_join
from faturix.schema import (
    CARD,
    DATE,
    DIMENSIONS,
    FACT_VALUE_COLUMNS,
    FACTS,
    STAR_ID_COLUMNS,
    TOTAL,
    Dimension,
)

NATURAL_KEYS = tuple(
    column for dimension in DIMENSIONS for column in dimension.natural_key
)


class StarSchema:
    """Storage-agnostic access to the five warehouse tables, each loaded by ``read_table`` on first use."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    @cached_property
    def keys(self) -> JoinKeySource:
        """The four foreign keys used for dimension lookups. Cached so hot keys are detected only once."""
        return JoinKeySource(self.facts, *([dimension.id] for dimension in DIMENSIONS))

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> StarSchema:
        """Return a copy with the tables named in ``overrides`` replaced."""
        return StarSchema(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def where(self, condition: Column) -> StarSchema:
        """Return a copy with the fact table filtered by ``condition``."""
        return self.replacing({FACTS: self.facts.where(condition)})

    @cached_property
    def purchases(self) -> StarSchema:
        """A copy with the fact table filtered to purchases."""
        return self.where(is_purchase())

    def within_years(self, years: tuple[int, int]) -> StarSchema:
        """Return a copy with the date dimension limited to ``years`` (inclusive), so other dates don't join."""
        dates = self.members(DATE)
        return self.replacing({DATE.table: dates.where(dates["ano"].between(*years))})

    def facts_with(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the fact table to ``dimensions``, dropping unmatched facts by default.

        With ``how="left"``, unmatched facts are kept with null dimension columns.
        """
        df = self.facts
        for dimension in dimensions:
            df = skew_aware_join(
                df, self.members(dimension), [dimension.id], how, source=self.keys
            )
        return df

    def holder_totals(self, df: DataFrame, *group_cols: Column | str) -> DataFrame:
        """Count rows and sum ``valor_brl`` by holder and the low-cardinality ``group_cols``.

        Rows are pre-aggregated per card, so only those totals are shuffled for the card dimension join.
        """
        per_card = df.groupBy(CARD.id, *group_cols).agg(
            F.count("*").alias("rows"), F.sum("valor_brl").alias("total")
        )
        return (
            per_card.join(self.members(CARD), CARD.id)
            .groupBy("nome_titular", *per_card.columns[1:-2])
            .agg(
                F.sum("rows").alias("total_transacoes"),
                F.sum("total").cast(TOTAL).alias("gasto_total_brl"),
            )
        )

    def described_facts(self) -> DataFrame:
        """Return all facts with natural keys in place of the date, card, category and merchant ids."""
        return self.facts_with(*DIMENSIONS, how="left").select(
            "id_transacao", *NATURAL_KEYS, *FACT_VALUE_COLUMNS
        )

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Register the five tables as temporary views under their own names and run ``query``.

        Use ``:name`` for named parameters. Spark binds them as values and never parses them as SQL.
        """
        for name in STAR_ID_COLUMNS:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=dict(parameters or {}))
