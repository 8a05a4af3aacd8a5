"""Data quality queries for the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import quality
from faturix.plans import repair
from faturix.plans.validation import validate
from faturix.queries.loading import warehouse_copy
from faturix.sources.tables import read_star


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard checks and return each result with its status: OK, FALHA, INFO or ERRO."""
    return (
        validate(read_star(spark, data_dir)).to_frame(spark).drop("expected", "error")
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, purchase and refund totals, the date range and counts of facts with null keys."""
    return quality.compute_load_summary(read_star(spark, data_dir))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the warehouse and return each row's outcome: ``kept`` or its quarantine reason."""
    return repair.repair_warehouse(
        spark, warehouse_copy(spark, data_dir).location
    ).outcomes()


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact and foreign key that is null or missing from its dimension."""
    return quality.find_orphan_facts(read_star(spark, data_dir))


def duplicate_fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups that fail the duplicate check, with counts that distinguish installments from true duplicates."""
    return quality.find_duplicate_groups(read_star(spark, data_dir).facts)


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality metrics by source file."""
    return quality.summarize_quality_by_file(read_star(spark, data_dir))


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension for nulls, duplicate IDs, duplicate natural keys and unreferenced members."""
    return quality.check_dimension_integrity(read_star(spark, data_dir))


def missing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more missing months between each card's statements."""
    return quality.find_missing_statements(read_star(spark, data_dir))


def merchant_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants in multiple categories, with the most frequent category and the fact count in the others."""
    return quality.find_category_conflicts(read_star(spark, data_dir))
