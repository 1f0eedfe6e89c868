"""Test the quality rules and classifier on synthetic prose and deliberately corrupted text."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from payloom.arrays import RaggedArray
from payloom.llm.factorization import FactorizationMachine, SparseRows
from payloom.llm.quality_classifier import ClassifierSettings, QualityClassifier
from payloom.llm.quality_rules import OutlierSettings, evaluate_quality
from payloom.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from payloom.llm.statistics import COUNT_COLUMNS, compute_text_counts
from payloom.llm.texts import TextBuffer
from payloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    make_documents,
    with_edge_cases,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
]


def test_text_counts_match_python_reference():
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "longer-than-eight",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x00",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)
    ]
    text_buffer = TextBuffer.of(pa.array(texts))
    counts = compute_text_counts(text_buffer, text_buffer.words.hashes())
    actual = list(zip(*(counts[name] for name in COUNT_COLUMNS[:5])))
    assert actual == list(map(brute_force.base_counts, texts))


def test_chi_squared_quantiles_match_reference_values():
    actual = [chi_squared_quantile(*case) for case in ((0.95, 1), (0.975, 7), (0.5, 2))]
    assert actual == pytest.approx([3.8415, 16.0128, 1.3863], abs=2e-4)


def test_concentration_finds_minimum_covariance_determinant_subset():
    vectors = np.random.default_rng(1).standard_t(2, (14, 2))
    expected = min(
        combinations(vectors, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert np.array_equal(
        RobustCovariance((1e-6, 1e-6), 0.6).concentrate(vectors), expected
    )


def test_multi_block_covariance_estimate_tolerates_20_percent_outliers(spark):
    covariance = np.array([[1, 0.8], [0.8, 1]])
    vectors = np.random.default_rng(2).multivariate_normal([5, -5], covariance, 6000)
    vectors[::5] += [4, -4]
    rows = [(1, len(vectors), i, vector) for i, vector in enumerate(vectors.tolist())]
    df = create_small_df(
        spark, rows, "group bigint, size bigint, draw bigint, vector array<double>"
    )
    (estimate,) = RobustCovariance((1e-3, 1e-3), block_rows=500).fit(df).table.collect()
    assert estimate.centre == pytest.approx([5, -5], abs=0.05)
    assert np.linalg.inv(estimate.precision) == pytest.approx(covariance, abs=0.1)


def test_outliers_are_detected_per_source(spark, no_broadcasts):
    generator = TextGenerator(6)
    tabulate = TEXT_CORRUPTIONS[1]
    cases = [
        *((generator.text(60 + 5 * i), "prose", True) for i in range(90)),
        *(
            (corrupt(generator.text(150)), "prose", False)
            for corrupt in TEXT_CORRUPTIONS * 4
        ),
        *((tabulate(generator.text(150)), "tables", True) for _ in range(20)),
        (generator.text(150), "tables", False),
        (generator.text(30_000), None, True),
        (TEXT_CORRUPTIONS[2](generator.text(150)), "rare", False),
        *((text, "prose", False) for text in EDGE_CASE_TEXTS),
    ]
    texts, sources, expected_kept = (dict(enumerate(values)) for values in zip(*cases))
    docs = with_edge_cases(make_documents(spark, texts, sources=sources))
    results = evaluate_quality(docs, OutlierSettings(min_peers=20)).collect()
    assert len(results) == docs.count()
    assert {row.doc_id: row.kept for row in results} == {**expected_kept, None: False}
    assert all(row.base_failed == (row.distance is None) for row in results)


@pytest.mark.parametrize("copies", [0, 1, 60])
def test_identical_documents_are_kept(spark, copies):
    result_df = evaluate_quality(
        make_documents(spark, [TextGenerator(7).text(50)] * copies)
    )
    assert [row.kept for row in result_df.collect()] == [True] * copies


def test_factorization_machine_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(3)
    parameters = rng.normal(size=(4, 9))
    values = rng.normal(size=5)
    features = np.array([0, 2, 3, 7, 8])
    pairwise_sum = sum(
        parameters[1:, i] @ parameters[1:, j] * x * y
        for (i, x), (j, y) in combinations(zip(features, values), 2)
    )
    rows = SparseRows(RaggedArray(features, np.array([0, 5])), values)
    expected = parameters[0, features] @ values + pairwise_sum
    assert FactorizationMachine(parameters).logits(rows) == pytest.approx([expected])


def test_factorization_machine_learns_non_linearly_separable_labels():
    features = RaggedArray(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.arange(0, 9, 2))
    rows = SparseRows(features, np.ones(8, np.float32))
    labels = np.array([1, 0, 0, 1])
    batches = np.tile(np.arange(4), (200, 1))
    untrained = FactorizationMachine.untrained(features=4, rank=2)
    trained = untrained.trained(rows, labels, batches, np.full(4, 0.3), penalty=0)
    assert trained.probabilities(rows) == pytest.approx(labels, abs=0.05)


def test_classifier_learns_structural_and_lexical_features_from_bounded_sample(spark):
    generator = TextGenerator(8)
    spam_generator = TextGenerator(8, "bu yn ow ch ea pd ie tp il ls wi nb")
    positives = [generator.text(40 + i) for i in range(300)]
    negatives = [corrupt(generator.text(120)) for corrupt in TEXT_CORRUPTIONS * 30]
    negatives += [spam_generator.text(150) for _ in range(90)]
    texts = dict(
        enumerate([*positives, *negatives, *EDGE_CASE_TEXTS, generator.text(30_000)])
    )
    quality = {
        doc_id: int(doc_id < len(positives))
        for doc_id in range(len(positives) + len(negatives))
    }
    train_labels = [item for item in quality.items() if item[0] % 4] + [
        (9999, 0),
        (None, 1),
        (4, None),
    ]
    docs = with_edge_cases(make_documents(spark, texts))
    settings = ClassifierSettings(("n_chars",), 300)
    labels_df = create_small_df(spark, train_labels, LABELS_SCHEMA)

    classifier = QualityClassifier.fit(docs, labels_df, settings)
    scores = index_by_id(docs.select("doc_id", classifier.score(docs)).distinct())
    assert (
        all(0 <= score <= 1 for (score,) in scores.values())
        and len(scores) == len(texts) + 1
    )
    is_correct = [
        (scores[i][0] >= 0.5) == label for i, label in quality.items() if i % 4 == 0
    ]
    assert np.mean(is_correct) >= 0.97
    retrained = QualityClassifier.fit(docs.repartition(5), labels_df, settings)
    assert np.array_equal(retrained.machine.parameters, classifier.machine.parameters)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs = make_documents(spark, texts)
    scores = docs.select(
        QualityClassifier.fit(docs, create_small_df(spark, [], LABELS_SCHEMA)).score(
            docs
        )
    )
    assert [score for (score,) in scores.collect()] == pytest.approx(
        [0.5] * len(texts), abs=0.02
    )
