"""Collect task I/O and shuffle metrics for a block of code from Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    - ``read``, ``written``: input and output records.
    - ``text_lines``: input records in stages that scan text files.
    - ``shuffled``: shuffle records written.
    - ``most_received``: maximum shuffle records read by a single task.
    - ``held_to_send``: highest peak execution memory of any shuffle map task, in bytes.
    - ``sorted_to_write``: output records written by tasks that ran a sort.
    - ``shuffles``: number of shuffle map stages.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(mkdtemp(dir=scratch))
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    totals = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    text_scan_stages = set()
    shuffle_map_stages = set()
    for event in map(json.loads, (log_dir / "events").read_text().split("\n")[:-1]):
        if "Scan text" in str(event.get("Stage Info", {}).get("RDD Info")):
            text_scan_stages.add(event["Stage Info"]["Stage ID"])
        if metrics := event.get("Task Metrics"):
            records_read = metrics["Input Metrics"]["Records Read"]
            totals["read"] += records_read
            totals["text_lines"] += records_read * (
                event["Stage ID"] in text_scan_stages
            )
            totals["written"] += metrics["Output Metrics"]["Records Written"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            totals["most_received"] = max(totals["most_received"], shuffle_records_read)
            if event["Task Type"] == "ShuffleMapTask":
                peak_memory = metrics["Peak Execution Memory"]
                totals["held_to_send"] = max(totals["held_to_send"], peak_memory)
                shuffle_map_stages.add(event["Stage ID"])
            if any(
                acc["Name"] == "sort time" for acc in event["Task Info"]["Accumulables"]
            ):
                totals["sorted_to_write"] += metrics["Output Metrics"][
                    "Records Written"
                ]
    totals["shuffles"] = len(shuffle_map_stages)
