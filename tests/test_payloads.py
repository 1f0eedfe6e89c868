"""Test that the fast path for flat JSON matches the general parser. All payloads are synthetic."""

from pyspark.sql.functions import lit

from payloom.functions import payloads
from tests.support import evaluate_column_function


def fields_of(text):
    return payloads.parse_json_object(text, ["a", "b"])


def test_flat_payloads_use_fast_path_and_match_general_parser(spark, monkeypatch):
    values = [
        "0",
        "0.1",
        "6.0",
        "-999999.9",
        "true",
        "null",
        '""',
        '"-07.50"',
        '"1e3"',
        '"\\"1,"',
    ]
    values += [str(tenths / 10) for tenths in range(10, 10**7, 49_999)]
    flat = [f' {{"a": 1, "c":"}}" ,"a" : {value}, "b": "é"}}\n' for value in values]
    edge_cases = [
        f'{{"a": {value}}}'
        for value in ("-0", "1.50", "1e3", "12345678.5", "01", "1} x")
    ]
    general_parser = payloads._fields
    expected = evaluate_column_function(
        spark, lambda text: general_parser(text, ["a", "b"]), [*flat, *edge_cases, None]
    )
    assert (
        evaluate_column_function(spark, fields_of, [*flat, *edge_cases, None])
        == expected
    )

    monkeypatch.setattr(
        payloads, "_fields", lambda _, names: general_parser(lit("["), names)
    )
    assert evaluate_column_function(spark, fields_of, flat) == expected[: len(flat)]
