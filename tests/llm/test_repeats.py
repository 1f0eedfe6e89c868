"""Test the column-wise BWT against sorted suffixes, and repeat removal against sliding-window counts."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from payloom.arrays import RaggedArray, lengths_to_offsets
from payloom.llm.collection_bwt import END_MARKER, CollectionBwt
from payloom.llm.repeats import RepeatSettings, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    make_documents,
    with_edge_cases,
)


def assert_matches_brute_force(result_df, texts, min_length):
    actual = {
        doc_id: (n_bytes, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, (n_bytes, spans, deduplicated) in index_by_id(result_df).items()
    }
    expected = brute_force.remove_duplicate_spans(texts, min_length)
    assert actual == {i: (len((texts[i] or "").encode()), *expected[i]) for i in texts}


@pytest.mark.parametrize("block_entries", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [[1], [1, 2], [3, 200, 300, 700]])
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, block_entries, alphabet):
    rng = Random(block_entries)
    strings = [rng.choices(alphabet, k=rng.randrange(14)) for _ in range(12)]
    suffixes = sorted(
        (string[start:], string_id, start)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    rows = RaggedArray(
        np.array(sum(strings, []), np.uint16),
        lengths_to_offsets(list(map(len, strings))),
    )
    index = CollectionBwt.build(rows, tmp_path.as_uri(), block_entries)

    assert list(index.symbols) == [
        [END_MARKER, *strings[string_id]][start] for _, string_id, start in suffixes
    ]
    assert list(index.common[1:]) == [
        len(commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    for suffix, string_id, start in suffixes[len(strings) :]:
        other_suffixes = [
            other for other, *position in suffixes if position != [string_id, start]
        ]
        max_lcp = max(len(commonprefix([suffix, other])) for other in other_suffixes)
        assert index.longest_repeats()[string_id][start] == max_lcp
    assert not list(tmp_path.iterdir())


def test_removes_repeats_of_at_least_400_bytes_on_edge_cases(spark):
    generator = TextGenerator(2)
    passage = generator.text(300)
    original = generator.text(600)
    long_text = generator.text(30_000)
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[600:999]}>",
        f"[{passage[600:999]}]",
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        "x" * 400,
        "y" * 401,
        "<" + "z" * 300_000 + ">",
        "é" * 300 + "è",
        "ä" + "🐕" * 100,
        "¤" + "🐕" * 100,
        f"{long_text} {long_text[70_000:71_000]}",
        *[original] * 5,
        *(generator.edited(original, 6) for _ in range(10)),
    ]
    texts = dict(enumerate(corpus, start=-5))
    assert_matches_brute_force(
        remove_repeats(with_edge_cases(make_documents(spark, texts))), texts, 400
    )


@pytest.mark.parametrize(("length", "crowd"), [(2, 512), (13, 512), (15, 2)])
def test_removes_random_repeats_with_and_without_skewed_anchors(
    spark, many_partitions, length, crowd
):
    rng = Random(length)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(200))) for i in range(60)}
    settings = RepeatSettings(length, shard_segments=50, crowd=crowd)
    assert_matches_brute_force(
        remove_repeats(make_documents(spark, texts), settings), texts, length
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
