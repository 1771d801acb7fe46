"""Collect per-job shuffle, spill, output and driver result sizes from the Spark event log."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import SparkSession

from routebook.workspace import get_shared_folder

_JOB_PROPERTY = "routebook.test.job"


def measure_job_io(
    spark: SparkSession,
    jobs: Mapping[str, Callable],
    log_dir: Path,
    max_workers: int = 4,
) -> dict[str, tuple[Future, Counter]]:
    """Run the jobs concurrently and return each job's completed future and metrics.

    The event log is written to ``log_dir``, which must be empty.
    """
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = scala_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def run_job(name: str):
        spark.sparkContext.setLocalProperty(_JOB_PROPERTY, name)
        try:
            return jobs[name]()
        finally:
            spark.sparkContext.setLocalProperty(_JOB_PROPERTY, None)

    checkpoint_dir = Path(urlsplit(get_shared_folder(spark)).path)
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        with ThreadPoolExecutor(max_workers) as pool:
            futures = {name: pool.submit(run_job, name) for name in jobs}
        scala_context.listenerBus().waitUntilEmpty(120_000)
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()
    metrics = read_job_metrics(log_dir / "log", checkpoint_dir)
    return {name: (futures[name], metrics[name]) for name in jobs}


def measure_disk_usage(
    spark: SparkSession, job: Callable, log_dir: Path
) -> tuple[pa.Table, int]:
    """Run ``job`` with auto-broadcast disabled and return its result and bytes written to disk."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    future, metrics = measure_job_io(
        session, {"job": lambda: job(session).toArrow()}, log_dir
    )["job"]
    return (
        future.result(),
        metrics["shuffled"] + metrics["spilled"] + metrics["written"],
    )


def read_job_metrics(log_path: Path, checkpoint_dir: Path) -> dict[str, Counter]:
    """Return each job's task count, executor run time in seconds, and bytes by destination."""
    metrics = defaultdict(Counter)
    job_by_stage = {}
    job_by_rdd = {}
    with log_path.open() as lines:
        for line in lines:
            if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
                event = json.loads(line)
                stage, job = event["Stage Info"], event["Properties"].get(_JOB_PROPERTY)
                job_by_stage[stage["Stage ID"]] = job
                job_by_rdd.update((rdd["RDD ID"], job) for rdd in stage["RDD Info"])
            elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                if task_metrics := event.get("Task Metrics"):
                    metrics[job_by_stage.get(event["Stage ID"])].update(
                        tasks=1,
                        seconds=task_metrics["Executor Run Time"] / 1000,
                        shuffled=task_metrics["Shuffle Write Metrics"][
                            "Shuffle Bytes Written"
                        ],
                        spilled=task_metrics["Disk Bytes Spilled"],
                        written=task_metrics["Output Metrics"]["Bytes Written"],
                        to_driver=task_metrics["Result Size"],
                    )
    for rdd_id, job in job_by_rdd.items():
        part_files = (checkpoint_dir / f"rdd-{rdd_id}").glob("part-*")
        metrics[job]["written"] += sum(
            _safe_file_size(part_file) for part_file in part_files
        )
    return metrics


def _safe_file_size(path: Path) -> int:
    """Return the file size, or 0 if it is missing, as Spark may delete a checkpoint at any time."""
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0
