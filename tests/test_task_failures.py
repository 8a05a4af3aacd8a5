"""Tests for loading with task retries enabled, using injected failures to simulate executor loss."""

import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from faturix.plans.loading import load_lines
from faturix.runtime.session import build_session
from faturix.schema import STAR_ID_COLUMNS
from faturix.sources.tables import read_lines
from faturix.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.build import read_table_rows
from tests.support.compare import assert_rows


def load_with_failing_tasks(data_dir, location):
    """Run a load where each task reading the lines fails its first attempt and reorders its rows on retry."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark = build_session("local[4,3]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")

    def reorder_and_fail_once(batches):
        import random

        from pyspark import TaskContext

        for batch in batches:
            yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    lines_df = read_lines(spark, data_dir).repartition(4, F.col("descricao"))
    load_lines(lines_df.mapInArrow(reorder_and_fail_once, lines_df.schema), location)


def test_task_retries_do_not_lose_or_duplicate_facts_or_ids(spark, odd_dir, tmp_path):
    # Run in a subprocess because the shared Spark session does not allow task retries.
    script = f"from {__name__} import load_with_failing_tasks as load; load({odd_dir!r}, {str(tmp_path)!r})"
    env = {
        **os.environ,
        "PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), *sys.path]),
    }
    subprocess.run(
        [sys.executable, "-c", script], env=env, cwd=tmp_path, check=True, timeout=600
    )

    star = Warehouse(spark, str(tmp_path)).star()
    lines = [tuple(row.values()) for row in read_table_rows(odd_dir, "statement_lines")]
    assert_rows(
        star.described_facts().drop("id_transacao"), plain.expected_facts(lines)
    )
    for table, id_column in STAR_ID_COLUMNS.items():
        assert star.table(table).groupBy(id_column).count().where("count > 1").isEmpty()
