"""Collect Spark I/O and shuffle metrics from an event log."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


def measure_io(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> Counter:
    """Count records `read`, `written` and `shuffled`, plus `shuffled_bytes`, for tasks that finish during `action`."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    totals = Counter()
    for line in (log_dir / log_name).read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return totals
