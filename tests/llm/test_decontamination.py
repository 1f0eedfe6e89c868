"""Test the latent space against a dense SVD, and leak detection against injected benchmark items."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from payloom.llm.decontamination import (
    LeakSettings,
    common_subsequence_length,
    find_leaks,
    flag_contaminated,
)
from payloom.llm.latent_space import LatentSpace, Passages
from payloom.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    make_documents,
    with_edge_cases,
)

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = Random(0)
    for _ in range(200):
        pattern, text = (rng.choices("abcd", k=rng.randrange(20)) for _ in range(2))
        row = [0] * (len(pattern) + 1)
        for word in text:
            prev_row, row = row, [0]
            for j, pattern_word in enumerate(pattern):
                row.append(
                    max(row[-1], prev_row[j + 1], prev_row[j] + (word == pattern_word))
                )
        match_masks = [
            sum(1 << i for i, pattern_word in enumerate(pattern) if pattern_word == w)
            for w in text
        ]
        assert common_subsequence_length(match_masks, len(pattern)) == row[-1]


def test_randomised_svd_finds_leading_singular_values(spark):
    generator = TextGenerator(3)
    corpus = [generator.text(150) for _ in range(40)]
    benchmark = [generator.text(30) for _ in range(8)]
    space = LatentSpace.fit(
        make_documents(spark, corpus), make_documents(spark, benchmark), 24, 2, 2**15
    )
    identity = space.weights.scaled(np.eye(len(space.weights.column_idf)))
    passages = (Passages.of(pa.array(texts)) for texts in (corpus, benchmark))
    matrices = [space.weights.multiply(batch, identity) for batch in passages]
    assert np.linalg.norm(matrices[1], axis=1) == pytest.approx(1, abs=1e-5)
    expected = np.linalg.svdvals(
        np.vstack([matrix / len(matrix) ** 0.5 for matrix in matrices])
    )
    assert space.singular_values[:8] == pytest.approx(expected[:8], rel=1e-3)


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(rank=128, max_columns=1000, block_bytes=50_000)],
    ids=["default", "more items than dimensions, in blocks"],
)
def test_finds_copied_and_reworded_items_without_false_positives(spark, settings):
    generator = TextGenerator(4)
    items = [generator.text(count) for count in [15, 25, 40, 60] * 40 + [400]]
    injected = {
        **{i: items[i] for i in range(40)},
        **{
            n: generator.edited(items[n], len(items[n].split()) // 5)
            for n in range(40, 80)
        },
        80: f"“{items[80].upper().replace(' ', ' — ')}”",
        124: f"{'spam ' * 70}{items[124]}{' eggs' * 70}",
        160: " ".join(items[160].split()[100:230]),
    }
    texts = {
        n: f"{generator.text(3 * n)} {text} {generator.text(200)}"
        for n, text in injected.items()
    }
    texts[81] = f"{generator.text(30_000)} {items[81]}"
    clean_texts = [*EDGE_CASE_TEXTS, *(generator.text(400) for _ in range(60))]
    clean_texts += [" ".join(sorted(item.split())) for item in items[82:120:4]]
    texts |= dict(enumerate(clean_texts, start=1000))
    edge_case_items = [
        (0, items[0]),
        (900, None),
        (901, ""),
        (902, "one"),
        (None, "..."),
    ]
    benchmark = create_small_df(
        spark, [*enumerate(items), *edge_case_items], "item_id bigint, text string"
    )

    docs = with_edge_cases(make_documents(spark, texts))
    leaks = find_leaks(docs, benchmark, settings)
    assert sorted(row[:2] for row in leaks.collect()) == [
        (n, n) for n in sorted({*injected, 81})
    ]
    flags = index_by_id(flag_contaminated(docs, leaks).select("doc_id", "contaminated"))
    assert flags == {doc_id: (doc_id < 1000,) for doc_id in texts}


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    generator = TextGenerator(5)
    question = generator.random.sample(generator.vocabulary[500:], 30)
    paraphrase = " ".join(
        "other" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}? Forty-two apples.",
        f"{paraphrase}? Seven pears.",
        generator.text(900),
    ]
    benchmark = create_small_df(
        spark, [(7, " ".join(question), "forty two apples")], ITEMS_SCHEMA
    )
    (leak,) = find_leaks(make_documents(spark, texts), benchmark).collect()
    assert (leak.doc_id, leak.item_id, leak.lcs_share, leak.answer_found) == (
        0,
        7,
        0.6,
        True,
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d e f", None)]), (EDGE_CASE_TEXTS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            make_documents(spark, texts), create_small_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
