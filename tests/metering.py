"""Collect shuffle and input metrics for Spark jobs from the event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    rows_read: int = 0


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Log the block's Spark events to a new ``folder``. The yielded metrics are populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    job_metrics = JobMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield job_metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for event in map(json.loads, event_log):
            if task_metrics := event.get("Task Metrics"):
                job_metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                job_metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
