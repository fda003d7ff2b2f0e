"""Read Spark task metrics from an event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    peak_memory: int
    rows_received: int
    bytes_shuffled: int
    bytes_written: int


@contextmanager
def logged_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of the tasks that ran in the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield tasks
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_text().splitlines())
        tasks += [
            _task(event["Task Metrics"]) for event in events if "Task Metrics" in event
        ]


def _task(metrics: dict) -> Task:
    return Task(
        metrics["Peak Execution Memory"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        metrics["Output Metrics"]["Bytes Written"],
    )
