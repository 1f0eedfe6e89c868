"""SparkSession defaults and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.payloom.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds every request id and job title, which would exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "payloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library does not require them."""
    conf = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of jobs that ``run_concurrently`` runs at once."""
    return int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Iterative training runs many short jobs in sequence, so a single fit leaves most executors idle.
    """
    pool = ThreadPoolExecutor(get_max_concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
