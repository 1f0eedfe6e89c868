"""A Parquet file stream source and helpers for replaying a stored table through it."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from payloom.sources.files import exists, read_json_if_exists, move, write_json

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """The input directory, checkpoint location and trigger settings of a file stream.

    With an ``interval`` such as "1 minute", the query runs until it is stopped. Otherwise it
    processes the available files and terminates, and can resume later from the same checkpoint.
    """

    inbox: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over the input directory and its subdirectories."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.inbox)

    def pinned(
        self, spark: SparkSession, name: str, compute_value: Callable[[], Any]
    ) -> Any:
        """Compute a value once and persist it with the checkpoint so that restarts reuse it."""
        path = f"{self.checkpoint}/pinned/{name}.json"
        value = read_json_if_exists(spark, path)
        if value is None:
            value = compute_value()
            write_json(spark, path, value)
        return value

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, or resume it from the checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def await_drained(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Block until a running query has committed every file now in the input directory."""
        num_input_files = spark.read.load(
            self.inbox, "binaryFile", recursiveFileLookup=True
        ).count()
        while query.isActive:
            query.processAllAvailable()
            source_log_df = spark.read.json(
                f"{self.checkpoint}/sources/0", "path string, batchId bigint"
            )
            num_logged_files, last_batch_id = source_log_df.agg(
                count_distinct("path"), F.max("batchId")
            ).first()
            is_committed = not num_logged_files or exists(
                spark, f"{self.checkpoint}/commits/{last_batch_id}"
            )
            if num_logged_files >= num_input_files and is_committed:
                return
        raise query.exception() or RuntimeError(
            "The stream stopped before it was drained"
        )


def write_round_robin(
    df: DataFrame, output_dir: str, num_batches: int = REPLAY_BATCHES
) -> list[str]:
    """Write rows unchanged, round-robin, to new partition directories; return these in order."""
    batch_index = pmod(monotonically_increasing_id(), lit(num_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        output_dir
    )
    paths = [f"{output_dir}/delivery={index}" for index in range(num_batches)]
    non_empty_paths = [path for path in paths if exists(df.sparkSession, path)]
    if not non_empty_paths:
        df.write.parquet(paths[0])
    return non_empty_paths or paths[:1]


def simulate_arrivals(
    df: DataFrame, base_dir: str, interval: str | None = None
) -> Iterator[Feed]:
    """Add ``df`` in batches to a new source under ``base_dir``, yielding the source after each."""
    source = Feed(f"{base_dir}/inbox", f"{base_dir}/checkpoint", interval)
    for index, path in enumerate(write_round_robin(df, f"{base_dir}/waiting")):
        move(df.sparkSession, path, f"{source.inbox}/delivery-{index}")
        yield source


def replay(
    df: DataFrame, base_dir: str, start_query: Callable[[Feed], StreamingQuery]
) -> None:
    """Backfill a streaming job from a stored table, resuming the query for each batch."""
    for source in simulate_arrivals(df, base_dir):
        start_query(source).awaitTermination()
