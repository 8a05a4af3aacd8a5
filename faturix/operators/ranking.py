"""Top-k, median and running total operators that never collect a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.runtime.frames import create_local_df
from faturix.runtime.scratch import materialize
from faturix.runtime.session import get_shuffle_partitions

# Number of bins per factor of e in the log-scale histogram used to locate the median.
_BINS_PER_LOG_UNIT = 8


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``position``.

    Because ``k`` is a literal, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).where(F.col("position") <= k)


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return ``middle_sum`` per group: the sum of the two middle values, or exactly twice the median.

    Values must be positive and group columns non-null. A histogram with a few hundred log-scale
    bins per group locates the median, then only the distinct values in that bin are ranked.
    Spark's built-in ``median`` would hold all of a group's distinct values in one task's memory.
    Each row is weighted by its frequency in ``weight_col``, or counted once if that is omitted.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("n")
    )
    # A non-nullable bin adds no null filter to the join, so both uses of the counts reuse one shuffle.
    counts = counts.withColumn(
        "band", F.expr(f"coalesce(floor(ln({value_col}) * {_BINS_PER_LOG_UNIT}), 0)")
    )

    group_window = Window.partitionBy(*group_cols)
    histogram = counts.groupBy(*group_cols, "band").agg(F.sum("n").alias("n"))
    cumulative_histogram = histogram.select(
        *group_cols,
        "band",
        "n",
        (F.sum("n").over(group_window.orderBy("band")) - F.col("n")).alias("below"),
        F.sum("n").over(group_window).alias("size"),
    )
    contains_median = F.expr("below < size DIV 2 + 1 AND below + n >= (size + 1) DIV 2")
    median_bins = cumulative_histogram.where(contains_median).drop("n")

    bin_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    ranked = counts.join(median_bins, [*group_cols, "band"]).withColumn(
        "below", F.col("below") + F.sum("n").over(bin_window) - F.col("n")
    )
    return (
        ranked.where(contains_median)
        .groupBy(*group_cols)
        .agg((F.min(value_col) + F.max(value_col)).alias("middle_sum"))
    )


def with_running_total(
    df: DataFrame, order_cols: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running`` and ``overall`` sums of ``value_col``.

    ``value_col`` must be non-null and ``order_cols`` must define a total order.

    Rows are range-partitioned, with one range per shuffle partition. Each partition is numbered
    independently and offset by the preceding ones, which requires collecting one summary row per
    partition. The partitions are materialized because Spark could pick different range boundaries
    on recomputation.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )

    partition_stats = partitioned.groupBy("range").agg(
        F.count("*").alias("rows_before"), F.sum(value_col).alias("total_before")
    )
    offset_rows = []
    cumulative_count = 0
    cumulative_sum = 0
    for partition_id, row_count, partition_sum in sorted(partition_stats.collect()):
        offset_rows.append((partition_id, cumulative_count, cumulative_sum))
        cumulative_count = cumulative_count + row_count
        cumulative_sum = cumulative_sum + partition_sum
    offsets = create_local_df(df.sparkSession, offset_rows, partition_stats.schema)

    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns,
        (F.col("rows_before") + F.count("*").over(running_window)).alias("position"),
        (F.col("total_before") + F.sum(value_col).over(running_window)).alias(
            "running"
        ),
        F.lit(cumulative_sum).alias("overall"),
    )
