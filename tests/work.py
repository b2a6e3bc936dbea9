"""Collect scan and shuffle row counts from the Spark event log."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tierline.session import configured
from tierline.sources.scratch import get_shared_folder


class ExecutionMetrics:
    """Scan and shuffle row counts parsed from a Spark event log.

    Attributes:
        scanned: Rows scanned, keyed by file location.
        shuffled: Rows shuffled, keyed by exchange description.
        task_reads: Shuffle records read by each task, keyed by stage ID.
        task_writes: Shuffle records written by each task, across all stages.
    """

    def __init__(self):
        self.scanned = Counter()
        self.shuffled = Counter()
        self.task_reads = defaultdict(list)
        self.task_writes = []

    def read_from(self, substring: str = "") -> int:
        """Return the number of rows scanned from files whose location contains `substring`."""
        return sum(
            count for location, count in self.scanned.items() if substring in location
        )

    def shuffled_by(self, substring: str = "") -> int:
        """Return the number of rows written to exchanges whose description contains `substring`."""
        return sum(
            count for exchange, count in self.shuffled.items() if substring in exchange
        )

    def add(self, events: list[dict]) -> None:
        """Accumulate metrics from parsed event log entries."""
        counters_by_id = {}
        plan_nodes = [
            event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
        ]
        for node in plan_nodes:
            plan_nodes += node["children"]
            accumulator_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            if "Location" in node["metadata"]:
                counters_by_id[accumulator_ids["number of output rows"]] = (
                    self.scanned,
                    node["metadata"]["Location"],
                )
            elif node["nodeName"] == "Exchange":
                counters_by_id[accumulator_ids["shuffle records written"]] = (
                    self.shuffled,
                    node["simpleString"],
                )
        for task in (event for event in events if "Task Metrics" in event):
            self.task_reads[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
            self.task_writes.append(
                task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
            )
            for update in task["Task Info"]["Accumulables"]:
                if update["ID"] in counters_by_id:
                    counter, key = counters_by_id[update["ID"]]
                    counter[key] += int(update["Update"])


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record a Spark event log for the enclosed block. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = ExecutionMetrics()
    log_dir = Path(get_shared_folder(spark)) / f"events-{uuid4().hex}"
    log_dir.mkdir()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    metrics.add(
        [json.loads(line) for line in (log_dir / "work").read_text().splitlines()]
    )
