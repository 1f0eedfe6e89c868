"""Shuffle NumPy data in blocks, since a corpus has too many shingles for one Spark row each."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payloom.arrays import RaggedArray, find_runs
from payloom.session import get_shuffle_partitions
from payloom.tasks import Batches

SHUFFLE_BLOCK_SCHEMA = "bucket bigint, count bigint, records binary"
ARRAY_CHUNK_SCHEMA = "part bigint, numbers binary"

_RECORDS_PER_BUCKET = 2**20
_BYTES_PER_FLUSH = 2**24
_VALUES_PER_CHUNK = 2**14


def choose_num_buckets(
    spark: SparkSession, num_records: int, per_bucket: int = _RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count high enough for full parallelism and to fit a bucket in task memory."""
    return max(get_shuffle_partitions(spark), math.ceil(num_records / per_bucket))


def make_records(dtype: np.dtype, size: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_records(
    bucketed_records: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Batches:
    """Serialize (bucket ids, structured records) pairs to compressed ``SHUFFLE_BLOCK_SCHEMA`` rows."""
    buffer, buffered_bytes = [], 0
    for buckets, records in bucketed_records:
        buffer.append((buckets, records.view(np.uint8).reshape(-1, records.itemsize)))
        buffered_bytes += records.nbytes
        if buffered_bytes >= _BYTES_PER_FLUSH:
            yield _encode_shuffle_blocks(*map(np.concatenate, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _encode_shuffle_blocks(*map(np.concatenate, zip(*buffer)))


def deserialize_records(
    blocks: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Deserialize ``SHUFFLE_BLOCK_SCHEMA`` rows into a single structured array."""
    codec = pa.Codec("zstd")
    counts = blocks["count"].to_pylist()
    rows = np.empty((sum(counts), dtype.itemsize), np.uint8)
    start = 0
    for count, compressed in zip(counts, blocks["records"]):
        decompressed = codec.decompress(compressed.as_buffer(), count * dtype.itemsize)
        deltas = np.frombuffer(decompressed, np.uint8).reshape(dtype.itemsize, count)
        rows[start : start + count] = np.cumsum(deltas, axis=1, dtype=np.uint8).T
        start += count
    return rows.reshape(-1).view(dtype)


def to_array_chunks(partial_sum: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum into ``ARRAY_CHUNK_SCHEMA`` rows for ``sum_arrays``."""
    flat = partial_sum.astype(np.float32).reshape(-1)
    chunks = RaggedArray(
        flat, np.append(np.arange(0, len(flat), _VALUES_PER_CHUNK), len(flat))
    )
    return pa.record_batch(
        {"part": np.arange(len(chunks)), "numbers": chunks.to_binary()}
    )


def sum_arrays(chunks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task arrays chunk by chunk on the executors, and collect only the total."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            partial_sums = RaggedArray.from_binary(batch["numbers"], np.float32).values
            total += partial_sums.reshape(len(batch), -1).sum(axis=0, dtype=np.float64)
        yield pa.record_batch({"part": batch["part"][:1], "numbers": [total.tobytes()]})

    result = np.zeros(math.prod(shape))
    for index, data in (
        chunks.groupBy("part").applyInArrow(sum_chunks, ARRAY_CHUNK_SCHEMA).collect()
    ):
        result[index * _VALUES_PER_CHUNK : (index + 1) * _VALUES_PER_CHUNK] = (
            np.frombuffer(data)
        )
    return result.reshape(shape)


def _encode_shuffle_blocks(buckets: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Encode the records as one compressed shuffle block per bucket.

    Records are delta-encoded and transposed at the byte level, so repeated or ascending ids
    compress well.
    """
    keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    rows = rows.take(keys & 0xFFFFFFFF, axis=0)
    buckets = keys >> 32
    starts, counts = find_runs(buckets)
    deltas = np.diff(rows, axis=0, prepend=np.uint8(0))
    deltas[starts] = rows[starts]
    codec = pa.Codec("zstd", 1)
    compressed = [
        codec.compress(block.T.tobytes(), True)
        for block in np.split(deltas, starts[1:])
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "count": counts, "records": compressed}
    )
