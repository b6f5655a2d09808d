"""Log the progress of a load while its Spark jobs run."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripdock import storage

log = logging.getLogger(__name__)

REPORT_SECONDS = 10


@contextmanager
def reporting_progress(spark: SparkSession, subject: str) -> Iterator[None]:
    """Log task progress every ``REPORT_SECONDS`` for the jobs submitted by this thread."""
    sc = spark.sparkContext
    tag = f"load-{storage.unique_suffix()}"
    stop_event = threading.Event()
    start_time = time.perf_counter()

    def log_progress() -> None:
        while not stop_event.wait(REPORT_SECONDS):
            progress = *_get_task_counts(sc, tag), time.perf_counter() - start_time
            log.info("%s: %d of %d tasks done after %.1f seconds", subject, *progress)

    log.info("%s: loading", subject)
    reporter = threading.Thread(target=log_progress, daemon=True)
    sc.addJobTag(tag)
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()
        sc.removeJobTag(tag)


def _get_task_counts(sc: SparkContext, tag: str) -> tuple[int, int]:
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = list(filter(None, map(tracker.getStageInfo, stage_ids)))
    return sum(stage.numCompletedTasks for stage in stages), sum(
        stage.numTasks for stage in stages
    )
