"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# In local mode the driver JVM also runs all tasks, so it needs more than Spark's default heap.
_LOCAL_JVM_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def is_local(master: str | None) -> bool:
    """Return whether the master URL selects local mode."""
    return (master or "").partition("[")[0] == "local"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. Leave ``master`` unset under ``spark-submit``."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Split join partitions skewed by hot match or device keys, even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        **(_LOCAL_JVM_CONFIG if is_local(master) else {}),
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("slotcast").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
