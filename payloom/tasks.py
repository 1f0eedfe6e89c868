"""Helpers for running the library's NumPy and Arrow code inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payloom.scratch import new_workspace
from payloom.sources.files import to_qualified_uri, write_bytes

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_LARGE_GROUP_BYTES = 2**20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless a limit is already set.

    Both the JVM and Python hold each batch off-heap, where executor memory is limited.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_workspace(spark, 'code')}/payloom-tasks.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(to_qualified_uri(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as a reused Python worker would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.Table.from_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(pending)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Batches],
    schema: str | StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Spark sizes partitions by bytes, so set ``num_partitions`` for small, compute-heavy inputs.
    """

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).combine_chunks()
        yield from func(group)
        if group.nbytes > _LARGE_GROUP_BYTES:
            release_memory()

    prepare_workers(df.sparkSession)
    partitioned_df = df.repartition(num_partitions, key) if num_partitions else df
    return partitioned_df.groupBy(key).applyInArrow(process_group, schema)
