"""Replay historical data through a streaming job to backfill its tables or test restart recovery."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faturix.runtime import files, scratch
from faturix.sources.folders import unpack_archive

NUM_DELIVERIES = 3


def replay_rows(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of ``df`` as a stream, in arbitrary order, restarting the query for each batch."""
    spark = df.sparkSession
    with scratch.workspace(spark, "replay") as scratch_dir:
        fs = files.FileSystem(spark, scratch_dir)
        staging_dir = files.join(scratch_dir, "waiting")
        landing_dir = files.join(scratch_dir, "landed")
        hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
        df.withColumn("delivery", hash_bucket).write.partitionBy("delivery").parquet(
            staging_dir
        )
        partitions = [
            name for name in fs.names(staging_dir) if name.startswith("delivery=")
        ]
        if not partitions:
            # Write one empty batch so that the query still creates its tables.
            df.write.parquet(files.join(staging_dir, "empty"))
            partitions = ["empty"]

        fs.make_folder(landing_dir)
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(files.literal(landing_dir))
        )
        for index, partition in enumerate(partitions):
            fs.rename(
                files.join(staging_dir, partition), files.join(landing_dir, str(index))
            )
            start_query(stream_df).awaitTermination()


def replay_archive(
    archive_df: DataFrame,
    folder: str,
    start_query: Callable[[], StreamingQuery],
    n_batches: int = NUM_DELIVERIES,
) -> None:
    """Extract all archived files into ``folder`` in arrival order, restarting the query for each batch."""
    arrival_micros = F.unix_micros("recebido_em")
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = (
        archive_df.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([-(2**63), *(boundaries or []), 2**63 - 1]):
        unpack_archive(
            archive_df.where((arrival_micros > lower) & (arrival_micros <= upper)),
            folder,
        )
        start_query().awaitTermination()
