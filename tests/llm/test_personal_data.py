"""Test PII seed matching against reference regexes, and bootstrapping. All personal data is synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from payloom.llm.mentions import IDENTIFIER, find_mentions
from payloom.llm.personal_data import BootstrapSettings, find_personal_data, redact
from payloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    with_edge_cases,
)
from tests.support import physical_plan

# Confidence propagates from phone numbers to the "call _" pattern, then to three account codes, then to "ref _".
TWO_HOP_TEXTS = [
    *(f"Call +1 202 555 01{i:02d}" for i in range(9)),
    *(f"Call ZK-4400{i}" for i in range(5)),
    *(f"Ref ZK-4400{i}" for i in range(5)),
    "Ref 77/ABC/19",
    *(f"See the a{i}@example.org" for i in range(9)),
    "See the ISO-8601, " + "see the cat and " * 200,
    *["Lucky b@example.org"] * 50,
    "Lucky 555-555",
]


def test_seed_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"0123456789..  --+@(ab🐕é\n",
        "255.",
        "256",
        "a@b.c",
        "4111111111111111",
        "+1 (2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f_g@h.i 0001.2.3.4.5.6.7.8 1.2.3.4@5.6 +4111 1111 1117",
        "to a@example.org, " * 5000,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(600)),
    ]
    mentions = find_mentions(make_documents(spark, texts))
    actual = {}
    for row in (
        mentions.where(col("kind") != IDENTIFIER).orderBy("start", "rank").collect()
    ):
        actual.setdefault(row.doc_id, []).append(f"{row.kind}:{row.start}:{row.end}")
        assert (
            texts[row.doc_id].encode()[row.byte_start : row.byte_end]
            == row.value.encode()
        )
    assert actual == {
        i: s for i, text in enumerate(texts) if (s := brute_force.seed_spans(text))
    }
    assert not [node for node in ("Python", "Arrow") if node in physical_plan(mentions)]


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 500_000, "1-" * 250_000, "z" * 500_000 + " @", "x@" + "y." * 250_000]
    seeds = find_mentions(make_documents(spark, texts)).where(col("kind") != IDENTIFIER)
    assert index_by_id(seeds.select("doc_id", "kind", "start", "end")) == {
        3: ("email", 0, 500_001)
    }


@pytest.mark.parametrize(("iterations", "further"), [(1, set()), (5, {"77/ABC/19"})])
def test_confidence_propagates_only_through_reliable_patterns(
    spark, iterations, further
):
    settings = BootstrapSettings(max_iterations=iterations)
    spans = find_personal_data(make_documents(spark, TWO_HOP_TEXTS), settings).collect()
    discovered = {span.value for span in spans if span.kind == IDENTIFIER}
    assert discovered == {f"ZK-4400{i}" for i in range(5)} | further
    assert (
        sum(span.kind != IDENTIFIER and span.confidence == 1 for span in spans)
        == 9 + 9 + 50
    )


def test_known_values_bootstrap_identifiers_not_covered_by_rules(spark, no_broadcasts):
    texts = [f"Patient no. P-10{i:02d}." for i in range(8)] + ["Room R-10101."]
    known_df = create_small_df(
        spark, [(f"P-10{i:02d}",) for i in range(5)], "value string"
    )
    spans = find_personal_data(make_documents(spark, texts), known=known_df)
    assert index_by_id(spans.select("doc_id", "start", "end")) == dict.fromkeys(
        range(8), (12, 18)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "🐕 a@example.org, é 10.0.0.1",
        "1.2.3.4@5.6 or 4111 1111 1111 1111.",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_edge_cases(make_documents(spark, texts))
    redacted = redact(docs, find_personal_data(docs))
    assert redacted.columns == docs.columns
    assert index_by_id(redacted.select("doc_id", "text")) == {
        doc_id: (text,)
        for doc_id, text in enumerate(
            ["🐕 [EMAIL], é [IP]", "[EMAIL] or [CARD].", *EDGE_CASE_TEXTS]
        )
    }


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
