"""Measure shuffle write and output row counts from Spark stage metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


def count_shuffled_and_written_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total number of rows its Spark jobs shuffle or write."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty(_JOB_GROUP_KEY, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(
        attempt.shuffleWriteRecords() + attempt.outputRecords() for attempt in attempts
    )
