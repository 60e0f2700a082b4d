"""Spark session configuration and a helper for running independent actions concurrently."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from capcurve.sources.scratch import get_checkpoint_folder


def build_session(
    app_name: str = "capcurve", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site costs several JVM calls per expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The default codegen cache is too small to reuse one micro-batch's generated classes in the next.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
    return apply_session_defaults(
        builder.config(map=get_launch_settings() | (settings or {})).getOrCreate()
    )


def get_launch_settings() -> dict[str, str]:
    """Return default JVM launch settings, or an empty dict if ``spark-submit`` already started the JVM."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return {}
    return {
        # Batch jobs need throughput more than short GC pauses, plus memory for their many generated classes.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
        ),
        # Each sort zeroes a full memory page and each stage a full broadcast block, regardless of data size.
        "spark.buffer.pageSize": "2m",
        "spark.broadcast.blockSize": "512k",
        # Streaming queries clone the session, and an isolated class loader would force every plan to be recompiled.
        "spark.sql.artifact.isolation.enabled": "false",
    }


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding values that are already set."""
    get_checkpoint_folder(spark)
    defaults = {
        # Split skewed join partitions even if that adds a downstream shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Jobs chain materialized steps. Without this, every step's shuffle files remain until driver GC runs.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # The JVM does not JIT-compile larger methods, and a stage computing sixty statistics can exceed this limit.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # A daily batch is only a few megabytes; use smaller splits to read its row groups in parallel.
        "spark.sql.files.openCostInBytes": "512k",
        # Keep shuffle partitions small too: windowing a megabyte of box scores is too expensive for one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Pages and documents use far more memory in Python, so keep Arrow batches small.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        # Listing a few hundred monthly partitions on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        # List thousands of date partitions with a few tasks per core instead of one task per partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    Small loads rarely saturate a cluster on their own. If a step fails, its exception is raised
    after the other steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
