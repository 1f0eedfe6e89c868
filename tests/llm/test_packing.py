"""Test Hilbert curve ordering and the lossless round trip through tokenisation and packing."""

import os
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payloom.llm import tokens
from payloom.llm.hilbert import hilbert_index
from payloom.llm.packing import PackingSettings, assemble_sequences, pack_documents
from payloom.llm.queries import load_word_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_edge_cases,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


def encode_without_special_tokens(texts):
    tokenizer = Tokenizer.from_file(load_word_tokenizer().path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("wordwise", [True, False])
def test_cached_encoding_matches_full_text_encoding_when_cache_overflows(
    monkeypatch, wordwise
):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 64)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 2000)
    rng = Random(1)
    tokenizer = replace(load_word_tokenizer(), wordwise=wordwise)
    fragments = [*"aZΣİé1.,'!  \n\t\x1c\xa0́🐕", "'s", "word", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
    ]
    batches = (
        pa.array(texts[start : start + 17]) for start in range(0, len(texts), 17)
    )
    with tokenizer.opened() as encode:
        assert [
            ids.tolist() for batch in batches for ids in encode(batch)
        ] == encode_without_special_tokens(texts)


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark, many_partitions):
    generators = TextGenerator(10), TextGenerator(11, "bu yn ow ch ea pd ie tp il ls")
    texts = [generators[i % 2].text(300) for i in range(60)]
    texts += [*EDGE_CASE_TEXTS, *["copy of a text"] * 20, generators[0].text(30_000)]
    settings = PackingSettings(sequence_tokens=500)
    packed_df = pack_documents(
        with_edge_cases(make_documents(spark, texts)), load_word_tokenizer(), settings
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    tokens_by_doc, token_stream = {}, []
    for piece in pieces:
        ids, doc_tokens = np.frombuffer(
            piece.ids, "<u4"
        ).tolist(), tokens_by_doc.setdefault(piece.doc_id, [])
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 500)
        assert (piece.start, piece.length) == (len(doc_tokens), len(ids))
        assert 0 < piece.length <= 500 - piece.offset
        doc_tokens += ids
        token_stream += ids
    assert tokens_by_doc == {
        doc_id: [*ids, 2]
        for doc_id, ids in enumerate(encode_without_special_tokens(texts))
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    languages = [doc_id % 2 for doc_id in tokens_by_doc if doc_id < 60]
    assert sum(prev != curr for prev, curr in pairwise(languages)) < 15

    sequences = sorted(assemble_sequences(packed_df, settings).collect())
    padded = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert padded.tolist() == token_stream + [0] * (-len(token_stream) % 500)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents(spark, []), load_word_tokenizer()).collect() == []
    )
