"""Test the built-in corpus queries and the pipeline on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from payloom.llm import queries
from payloom.scratch import materialize_to_parquet
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_edge_cases
from tests.llm.test_packing import encode_without_special_tokens
from tests.support import runs_query


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture
def rows(outcome):
    return [tuple(row.values()) for row in outcome.rows.to_pylist()]


@runs_query(queries.near_duplicate_groups)
def test_near_duplicate_groups(rows, texts):
    assert sorted(rows) == sorted(
        (i, *group) for i, group in brute_force.groups(texts).items()
    )


@runs_query(queries.contaminated_documents)
def test_contaminated_documents(rows, texts, sample_dir):
    items = read_column_by_id(sample_dir, "benchmark", "text").values()
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {row[0]: row[1] for row in rows} == expected and any(expected.values())


@runs_query(queries.repeated_passages)
def test_repeated_passages(rows, texts):
    assert sorted(rows) == [
        (
            i,
            size := len(texts[i].encode()),
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for i, (spans, deduplicated) in sorted(
            brute_force.remove_duplicate_spans(texts, 400).items()
        )
    ]


@runs_query(queries.quality_outliers)
def test_quality_outliers(rows, texts, sample_dir):
    expected = {doc_id: brute_force.base_counts(text) for doc_id, text in texts.items()}
    assert {row[0]: row[1:6] for row in rows} == expected
    assert all(row[6] == (row[1] < 10 or row[5] > 0.2 * row[1]) for row in rows)
    quality = read_column_by_id(sample_dir, "labels", "quality")
    assert (
        np.mean([row[7] == quality[row[0]] for row in rows if row[0] in quality]) > 0.9
    )


@runs_query(queries.predicted_languages)
def test_predicted_languages(rows, sample_dir):
    langs = read_column_by_id(sample_dir, "documents", "lang")
    assert {row[0]: row[1] for row in rows} == {
        doc_id: fold(doc_id, 4) == 2 for doc_id in langs
    }
    assert (
        np.mean(
            [lang == langs[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.97
    )


@runs_query(queries.packed_pieces)
def test_packed_pieces(rows, texts):
    token_ids = {
        i: np.array([*ids, 2], "<u4")
        for i, ids in zip(texts, encode_without_special_tokens(texts.values()))
    }
    assert sum(row[2] for row in rows) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, num_tokens, _, offset in rows:
        assert (checksum, num_tokens) == (
            zlib.crc32(token_ids[doc_id][start:][:length]),
            len(token_ids[doc_id]),
        )
        assert offset + length == 4096 or start + length == num_tokens


@runs_query(queries.personal_data_spans)
def test_personal_data_spans(rows, texts):
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        seeds = ",".join(brute_force.seed_spans(texts[doc_id]))
        assert counts == [
            seeds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert (digest, spans) == (sha256(seeds.encode()).hexdigest(), seeds)


@runs_query(queries.quality_scores)
def test_quality_scores(rows, texts, sample_dir):
    quality = read_column_by_id(sample_dir, "labels", "quality")
    assert {row[0]: row[1] for row in rows} == {
        doc_id: fold(doc_id, 5) == 0 for doc_id in texts
    }
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    held_out = [row for row in rows if row[1] and row[0] in quality]
    assert np.mean([row[3] == quality[row[0]] for row in held_out]) > 0.9


@runs_query(queries.page_main_texts)
def test_page_main_texts(rows, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = read_column_by_id(sample_dir, "pages", "html")
    assert {row[0]: row[2:] for row in rows} == {
        i: extract_article(page) for i, page in pages.items()
    }


def test_each_pipeline_stage_produces_expected_output_with_edge_cases(
    spark, sample_dir
):
    edge_case_docs = make_documents(
        spark, dict(enumerate(EDGE_CASE_TEXTS, start=10**6))
    )
    docs = with_edge_cases(
        queries.read_table(spark, sample_dir, "documents").union(edge_case_docs)
    )
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sample_dir), name)
        assert docs.columns == columns
        stage_outputs.append(
            {
                row.doc_id: row.text or ""
                for row in docs.dropna(subset="doc_id").collect()
            }
        )
    filtered, deduplicated, decontaminated, redacted = stage_outputs
    assert (
        docs.count() == len(redacted)
        and docs.where("n_chars <> length(text)").isEmpty()
    )

    quality = read_column_by_id(sample_dir, "labels", "quality")
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in quality.items()])
        > 0.95
    )
    assert set(deduplicated) == {
        component for _, component, _ in brute_force.groups(filtered).values()
    }
    items = read_column_by_id(sample_dir, "benchmark", "text").values()
    assert decontaminated == {
        i: text for i, text in deduplicated.items() if not any(x in text for x in items)
    }
    changed_ids = {
        doc_id for doc_id, text in decontaminated.items() if redacted[doc_id] != text
    }
    assert changed_ids == {
        doc_id
        for doc_id, text in decontaminated.items()
        if brute_force.seed_spans(text)
    }
    assert changed_ids and not any(map(brute_force.seed_spans, redacted.values()))
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    num_tokens = sum(
        len(ids) + 1 for ids in encode_without_special_tokens(redacted.values())
    )
    assert sum(piece.length for piece in pieces) == num_tokens


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), tmp_path / table
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
