"""Pack documents into training sequences in Hilbert curve order."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    repeat,
    struct,
    transform,
    unhex,
    when,
)

from payloom.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from payloom.llm.documents import select_doc_texts
from payloom.llm.hilbert import compute_hilbert_keys
from payloom.llm.texts import iter_text_blocks
from payloom.llm.tokens import TokenizerFile
from payloom.operators.ranking import with_running_total
from payloom.scratch import materialize_to_parquet
from payloom.tasks import Batches, map_batches

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """``end_id`` is each document's EOS token; the Hilbert curve has 1 to 8 ``dimensions``."""

    sequence_tokens: int = 4096
    end_id: int = 2
    dimensions: int = 8


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split documents into chunks (``CHUNK_SCHEMA``) that fill sequences in Hilbert curve order.

    Documents are sorted by Hilbert key, concatenated and split every ``sequence_tokens`` tokens,
    so all sequences but the last are full. A chunk holds ``length`` token ids from ``start`` in
    its document, as little-endian 32-bit integers, and begins at ``offset`` in its sequence.
    Only keys and counts are sorted; the token ids are excluded from the sort.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Ties
    are broken by ``doc_id``, so a large group of duplicates is split like any other range. Rows
    with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are deduplicated.
    """
    texts = select_doc_texts(docs).withColumn("text", make_valid_utf8("text"))
    tokenized = materialize_to_parquet(
        _tokenize_texts(texts, tokenizer, settings), "token-ids"
    )
    doc_offsets = with_running_total(
        tokenized.select("doc_id", "key", "doc_tokens"),
        ["key", "doc_id"],
        weight="doc_tokens",
    )
    with_offsets = tokenized.drop("key").join(
        doc_offsets.select("doc_id", "before"), "doc_id"
    )

    def split_batches(batches: Batches) -> Batches:
        yield from (
            _split_into_chunks(block, settings)
            for block in iter_text_blocks(batches, "ids")
        )

    return map_batches(with_offsets, split_batches, CHUNK_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, settings: PackingSettings = PackingSettings(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``lengths`` and token ``ids``.

    A short sequence is padded to full length, unless its length is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n")
    )
    pad_length = when(
        bit_count("n") > 1, settings.sequence_tokens - col("n")
    ).otherwise(0)
    padding_hex = repeat(
        lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int")
    )
    ids_hex = array_join(transform("parts.ids", lambda ids: F.hex(ids)), "")
    return grouped.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        unhex(concat(ids_hex, padding_hex)).alias("ids"),
    )


def _tokenize_texts(
    texts: DataFrame, tokenizer: TokenizerFile, settings: PackingSettings
) -> DataFrame:
    """Compute each text's Hilbert key and token ids, in the narrowest dtype for the vocabulary."""

    def tokenize_batches(batches: Batches) -> Batches:
        with tokenizer.opened() as encode:
            for block in iter_text_blocks(batches):
                ids = encode(block["text"])
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "key": compute_hilbert_keys(ids, settings.dimensions),
                        "doc_tokens": ids.lengths + 1,
                        "id_bytes": np.full(len(ids), ids.values.itemsize),
                        "ids": ids.to_binary(),
                    }
                )

    schema = "doc_id bigint, key bigint, doc_tokens bigint, id_bytes bigint, ids binary"
    return map_batches(texts, tokenize_batches, schema)


def _split_into_chunks(
    block: pa.RecordBatch, settings: PackingSettings
) -> pa.RecordBatch:
    seq_len = settings.sequence_tokens
    id_dtype = f"<u{block['id_bytes'][0].as_py()}"
    ids = RaggedArray.from_binary(block["ids"], id_dtype)
    ids_with_eos = np.insert(ids.values.astype("<u4"), ids.bounds[1:], settings.end_id)
    doc_starts = block["before"].to_numpy()
    doc_tokens = block["doc_tokens"].to_numpy()
    chunk_counts = (doc_starts + doc_tokens - 1) // seq_len - doc_starts // seq_len + 1
    doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
    sequence_ids = concat_ranges(doc_starts // seq_len, chunk_counts)
    chunk_starts = np.maximum(sequence_ids * seq_len, doc_starts[doc_indices])
    lengths = (
        np.minimum((sequence_ids + 1) * seq_len, (doc_starts + doc_tokens)[doc_indices])
        - chunk_starts
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": chunk_starts % seq_len,
            "ids": RaggedArray(ids_with_eos, lengths_to_offsets(lengths)).to_binary(),
        }
    )
