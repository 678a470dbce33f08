"""Collect stage metrics from Spark's status store for a block of test code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def effort(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: `shuffled_rows`, `written_rows` and `most_tasks` (maximum tasks per stage)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = (
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            if tracker.getStageInfo(stage_id)
            else None
        )
        if stage is not None:
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                written_rows=stage.outputRecords(),
            )
            metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())
