"""File-based allreduce between the tasks of a barrier stage.

Boosting needs thousands of sequential aggregations over all rows. Launching a Spark job for each
would cost far more than the aggregation itself, and Spark's ``allGather`` waits a second per call.
Instead, one job starts a worker group (``Team``): each worker keeps its partition in memory and
exchanges partial aggregates through a shared directory. Like any barrier stage, this requires a
fixed set of executors rather than dynamic allocation. If an executor is lost, Spark retries the
stage and the workers resume from their last checkpoint.
"""

import pickle
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from typing import Any, TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from payloom.scratch import new_workspace
from payloom.sources.files import to_qualified_uri
from payloom.tasks import Batches, prepare_workers, release_memory

WORKER_COUNT_SETTING = "spark.payloom.teamSize"

Value = TypeVar("Value")

# With fewer rows, a worker spends more time synchronizing than computing.
_MIN_ROWS_PER_WORKER = 16_000
# Above this many rows per worker the group grows, even if other groups then have to wait.
_MAX_ROWS_PER_WORKER = 6_000_000
# A non-power-of-two size adds two steps per allreduce, which needs this many rows to pay off.
_TARGET_ROWS_PER_WORKER = 500_000
_SHORTEST_PAUSE = 5e-5
_LONGEST_PAUSE = 0.5
_LONGEST_WAIT = 3600.0


class Team:
    """A worker's communicator. All workers must make the same calls in the same order."""

    def __init__(self, uri: str, rank: int, size: int) -> None:
        self.member, self.size, self._turn = rank, size, 0
        self._files, self._folder = FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)
        self._saved_turns: list[int] = []

    def combined(
        self, partial: Value, combine: Callable[[Value, Value], Value]
    ) -> Value:
        """Allreduce the workers' partial results by recursive doubling, in log2(size) steps.

        Partial results must depend only on the input rows, so that a message left by a failed
        attempt is identical to the one the retry sends. Workers beyond the largest power of two
        use a lower-ranked worker as a proxy.
        """
        self._turn += 1
        pow2_size = _floor_power_of_two(self.size)
        proxy_peer = self.member ^ pow2_size
        if self.member >= pow2_size:
            self._write(f"{self._turn}-{self.member}-{proxy_peer}", partial)
            return self._take(f"{self._turn}-{proxy_peer}-{self.member}")
        if proxy_peer < self.size:
            partial = combine(
                partial, self._take(f"{self._turn}-{proxy_peer}-{self.member}")
            )
        for bit in range(pow2_size.bit_length() - 1):
            peer = self.member ^ (1 << bit)
            self._write(f"{self._turn}-{self.member}-{peer}", partial)
            received = self._take(f"{self._turn}-{peer}-{self.member}")
            partial = (
                combine(partial, received)
                if self.member < peer
                else combine(received, partial)
            )
        if proxy_peer < self.size:
            self._write(f"{self._turn}-{self.member}-{proxy_peer}", partial)
        return partial

    def checkpoint(self, state: Any) -> None:
        """Save this worker's state. The checkpoint is committed once all workers have saved."""
        self._saved_turns.append(self._turn)
        self._write(f"state-{self._turn}-{self.member}", state)
        self.combined(True, min)
        if self.member == 0:
            self._write("resume", self._saved_turns[-1])
        if len(self._saved_turns) > 2:
            expired_round = self._saved_turns.pop(0)
            self._files.delete_file(
                f"{self._folder}/state-{expired_round}-{self.member}"
            )

    def restore(self) -> Any | None:
        """Return this worker's last checkpointed state from a previous attempt, or ``None``."""
        try:
            checkpoint_round = self._read("resume")
        except FileNotFoundError:
            return None
        self._turn = checkpoint_round + 1
        return self._read(f"state-{checkpoint_round}-{self.member}")

    def report(self, index: int, payload: Any) -> None:
        """Send a progress report from worker 0 to the driver. Reports are numbered from 0."""
        if self.member == 0:
            self._write(f"report-{index}", payload)

    @contextmanager
    def listening(self, on_report: Callable[[Any], None]) -> Iterator[None]:
        """Call ``on_report`` once per report, including reports written just before a failure."""
        stop_event = threading.Event()

        def poll_reports() -> None:
            index, stopped = 0, False
            while True:
                try:
                    payload = self._read(f"report-{index}")
                except FileNotFoundError:
                    if stopped:
                        return
                    stopped = stop_event.wait(_LONGEST_PAUSE)
                else:
                    on_report(payload)
                    index += 1

        with ThreadPoolExecutor(1) as pool:
            listener = pool.submit(poll_reports)
            try:
                yield
            finally:
                stop_event.set()
            listener.result()

    def _write(self, name: str, content: Any) -> None:
        temp_path = f"{self._folder}/{name}.draft"
        with self._files.open_output_stream(temp_path, compression=None) as sink:
            sink.write(pickle.dumps(content, pickle.HIGHEST_PROTOCOL))
        self._files.move(temp_path, f"{self._folder}/{name}")

    def _read(self, name: str) -> Any:
        with self._files.open_input_file(f"{self._folder}/{name}") as source:
            return pickle.loads(source.read())

    def _take(self, name: str) -> Any:
        start_time = time.monotonic()
        while (elapsed := time.monotonic() - start_time) < _LONGEST_WAIT:
            try:
                content = self._read(name)
            except FileNotFoundError:
                time.sleep(min(_SHORTEST_PAUSE + elapsed / 10, _LONGEST_PAUSE))
            else:
                self._files.delete_file(f"{self._folder}/{name}")
                return content
        raise TimeoutError(f"No message {name} arrived in {self._folder}")


def get_task_slots(spark: SparkSession) -> int:
    """Return the maximum number of tasks the cluster can run concurrently."""
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def choose_worker_count(spark: SparkSession, rows: int, teams: int = 1) -> int:
    """Choose the number of workers from the row count and the available task slots.

    Slots are split across ``teams`` groups, as many small groups have less overhead than one
    large group.
    """
    slots = get_task_slots(spark)
    min_workers = 1 << (max(rows - 1, 0) // _MAX_ROWS_PER_WORKER).bit_length()
    default_workers = max(
        min(rows // _MIN_ROWS_PER_WORKER, slots) // teams, min_workers, 2
    )
    requested_workers = int(
        spark.conf.get(WORKER_COUNT_SETTING, None) or default_workers
    )
    size = max(min(requested_workers, slots), 1)
    return size if rows >= size * _TARGET_ROWS_PER_WORKER else _floor_power_of_two(size)


def run_worker_group(
    rows: DataFrame,
    key: Column | str,
    size: int,
    worker_func: Callable[[pa.Table, Team], Value],
    on_report: Callable[[Any], None] | None = None,
) -> Value:
    """Partition by ``key``, run ``worker_func`` in a barrier stage and return worker 0's result."""
    spark = rows.sparkSession
    schema = to_arrow_schema(rows.schema)
    uri = to_qualified_uri(spark, new_workspace(spark, "team"))

    def run_worker(batches: Batches) -> Batches:
        team = Team(uri, TaskContext.get().partitionId(), size)
        buffered = list(batches)
        result = worker_func(
            pa.Table.from_batches(buffered) if buffered else schema.empty_table(), team
        )
        buffered.clear()
        release_memory()
        if team.member == 0:
            yield pa.record_batch({"result": [pickle.dumps(result)]})

    prepare_workers(spark)
    results_df = rows.repartition(size, key).mapInArrow(
        run_worker, "result binary", barrier=True
    )
    with Team(uri, 0, size).listening(on_report) if on_report else nullcontext():
        # Spark only retries a failed barrier stage if it is followed by a shuffle.
        (result_row,) = results_df.repartition(1).collect()
    return pickle.loads(result_row.result)


def _floor_power_of_two(most: int) -> int:
    return 1 << (most.bit_length() - 1)
