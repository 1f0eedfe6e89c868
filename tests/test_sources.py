"""Test reading and writing tables, raw files and versions. All corrupt files are synthetic."""

import csv
import gzip
import random
import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from payloom.plans.cleaning import load_current_rates
from payloom.schemas import SchemaError
from payloom.sources import keyed_table
from payloom.sources.files import fingerprint_files, read_json_if_exists, write_json
from payloom.sources.keyed_table import KeyedTable
from payloom.sources.tables import (
    collect_bounded,
    read_table,
    create_small_df,
    write_table,
)
from tests.support import assert_same_rows, physical_plan

SPECIAL_CHAR_TEXT = (
    st.text(",\"\\\n\r\t #'\x00\N{ZERO WIDTH NO-BREAK SPACE}0é🐕", max_size=6)
    | st.none()
)


@given(
    st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=100, max_size=200
    )
)
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path_factory, text_pairs
):
    rows = [(first, i, last) for i, (first, last) in enumerate(text_pairs)]
    df = create_small_df(spark, rows, "first string, number bigint, last string")
    path = str(tmp_path_factory.mktemp("csv"))
    write_table(df, path, "csv")
    assert_same_rows(read_table(spark, path, df.schema), df)


def test_csv_output_is_portable_and_overwritten_on_rerun(spark, tmp_path):
    text = ' say "hi",\\\n' + "long " * 10_000
    for value in ("earlier", text):
        write_table(
            create_small_df(spark, [(1, value)], "id int, job string"),
            str(tmp_path),
            "csv",
        )
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["id", "job"], ["1", text]]


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_end):
    lines = ["extra,job,id", 'x,"a\r\nb",1', "y,c,2", ""]
    (tmp_path / "table.csv").write_bytes(line_end.join(lines).encode())
    df = read_table(
        spark, f"{tmp_path}/table.csv", StructType.fromDDL("id int, job string")
    )
    assert df.collect() == [(1, "a\r\nb"), (2, "c")]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_schema_error_reports_missing_column(spark, tmp_path, file_format):
    write_table(spark.range(1), str(tmp_path), file_format)
    with pytest.raises(SchemaError, match="'job' is absent"):
        read_table(spark, str(tmp_path), StructType.fromDDL("id bigint, job string"))


def test_schema_error_reports_column_type_mismatch(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(SchemaError, match="'id' is bigint, not string"):
        read_table(spark, str(tmp_path), StructType.fromDDL("id string"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_load_current_rates_reads_published_file_format(spark, tmp_path):
    lines = [
        "Date,USD,ZAR",
        "#date,#value,#value",
        "2022-05-03,1.0,0.0625",
        "2022-05-03,2.0,2.0",
    ]
    (tmp_path / "rates.csv").write_text("\n".join(lines))
    snapshot = load_current_rates(spark, f"{tmp_path}/rates.csv")
    assert (snapshot.day, snapshot.rates) == (
        date(2022, 5, 3),
        {"USD": 1.0, "ZAR": 0.0625},
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def reference_parse_records(content):
    """Parse sequentially and return each record's starting line number, malformed flag and text."""
    field_pattern = r'(?:"(?:[^"]|"")*+"(?=\t|\r?\n|\Z)|(?!")(?:(?!\r\n)[^\t\n])*+)'
    record_pattern = re.compile(
        rf'((?:{field_pattern}\t)*+(?:{field_pattern}|("(?:(?!\r\n)[^\n])*+)))(?:\r?\n|\Z)'
    )
    return [
        (content.count("\n", 0, match.start()) + 1, bool(match[2]), match[1])
        for match in record_pattern.finditer(content)
        if match[0]
    ]


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    write_json(spark, f"{tmp_path}/whole.json", {"é": [1, None]})
    (tmp_path / "cut.json").write_text('{"a": [1')
    (tmp_path / "empty.json").touch()
    actual = [
        read_json_if_exists(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "empty", "none")
    ]
    assert actual == [{"é": [1, None]}, None, None, None]


def test_fingerprint_files_detects_changes(spark, tmp_path):
    (tmp_path / "part").write_text("a")
    before = fingerprint_files(spark, [str(tmp_path)])
    assert fingerprint_files(spark, [str(tmp_path)]) == before
    (tmp_path / "part").write_text("ab")
    assert fingerprint_files(spark, [str(tmp_path)]) != before
    assert fingerprint_files(spark, [f"{tmp_path}/absent"]) is None


def test_upsert_keeps_latest_record_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch in (
        {1: "a", 2: "a", None: "a"},
        {2: "b", 3: "b"},
        {2: None, None: "c"},
        {},
        {1: "e"},
    ):
        table.upsert(create_small_df(spark, batch.items(), "key int, value string"))
        expected |= batch
        assert Counter(table.read().collect()) == Counter(expected.items())
    assert table.versions.require().note["pending"] == 1
    assert dict(table.read(1).collect()) == {1: "a", 2: "a", None: "a"}


def test_small_upserts_do_not_shuffle_or_rewrite_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.replace(session.range(1000).selectExpr("id", "0L AS value"))
    for value in (1, 2):
        table.upsert(session.range(value, 4).selectExpr("id", f"{value}L AS value"))
    assert sorted(table.read().collect()) == list(enumerate([0, 1, 2, 2] + [0] * 996))
    assert session.read.parquet(table.versions.require().path).count() == 3
    assert table.expired_folders(retained=1) == [
        table.versions.path(2),
        table.versions.path(3),
    ]

    snapshot_plan_node = re.search(r"LeftAnti.*\n(.*)", physical_plan(table.read()))[1]
    assert "Scan parquet" in snapshot_plan_node and not session.catalog.listTables()


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2), day="first")
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, day="second")
    assert (table.read().count(), table.properties()) == (2, {"day": "first"})
    table.upsert(spark.range(3))
    assert table.read().count() == 3
