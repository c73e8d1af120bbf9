"""Collect task metrics and plan nodes from Spark's event log, covering every plan run in a block, not only the last."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class TaskMetrics:
    rows_read: int = 0
    rows_written: int = 0
    bytes_shuffled: int = 0
    most_task_memory: int = 0
    most_rows_dealt: int = 0
    plan_nodes: set[str] = field(default_factory=set)

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.most_task_memory = max(
                self.most_task_memory, metrics["Peak Execution Memory"]
            )
            self.most_rows_dealt = max(
                self.most_rows_dealt,
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            self.plan_nodes.add(node["nodeName"])
            nodes += node["children"]


@contextmanager
def logged_work(spark, folder: Path):
    """Yield a ``TaskMetrics`` that is populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for line in event_log:
            metrics.add(json.loads(line))
