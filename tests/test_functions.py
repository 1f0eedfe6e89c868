"""Tests for column functions against known values and plain Python. Malformed text is synthetic."""

import json
import random
import sys
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import array, col

from payloom.answers import AnswerLookups
from payloom.functions import titles
from payloom.functions.dates import form_day, iso_day
from payloom.functions.numbers import amount, ntile_from_position, finite_or_null, rate
from payloom.functions.payloads import parse_json_object
from payloom.functions.text import NA_VALUES, WHITE_SPACE, present, strip, tidy
from payloom.sources.tables import create_small_df
from tests.support import evaluate_column_function


def assert_maps_to_expected(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_na_values_require_exact_match(spark):
    near_misses = {text: text for text in ("na", "None", " ", "N/A ", "Null")}
    assert_maps_to_expected(
        spark, present, {None: None, **dict.fromkeys(NA_VALUES), **near_misses}
    )


def test_whitespace_matches_unicode_property():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_strip_and_tidy(spark):
    assert_maps_to_expected(
        spark, strip, {f"{WHITE_SPACE}a \t b{WHITE_SPACE}": "a \t b", WHITE_SPACE: ""}
    )
    assert_maps_to_expected(
        spark, tidy, {text: text.lower().strip() for text in (" ÉCOLE", "ΟΔΟΣ\n", "İI")}
    )


def test_amount_parsing(spark):
    valid = {
        "72,500": 72500,
        "\xa04500.00\n": 4500,
        "-0,1": -1,
        "+007": 7,
        "9" * 15: 10**15 - 1,
    }
    invalid = [
        "$72,500",
        "64k",
        "72500.50",
        "5.",
        ".0",
        "48 500",
        "７２",
        "1e3",
        "9" * 16,
        "",
        None,
    ]
    assert_maps_to_expected(spark, amount, {**valid, **dict.fromkeys(invalid)})


def test_rate_rounds_half_even_at_any_precision(spark):
    texts = [
        "1",
        "0.000005",
        "0.000015",
        "1.2558123",
        "0.0000050",
        "0.000005" + "0" * 60 + "1",
    ]
    rounded = {
        t: float(Decimal(t).quantize(Decimal("0.00001"), ROUND_HALF_EVEN))
        for t in texts
    }
    invalid = dict.fromkeys(["-", "N/A", "-1.0", "1.", " 1", "1e2", None])
    assert_maps_to_expected(spark, rate, {**rounded, "1" + "0" * 40: 1e40, **invalid})


def test_finite_or_null(spark):
    cases = {"-1.5": -1.5, "NaN": None, "Infinity": None, "-Infinity": None, None: None}
    assert_maps_to_expected(
        spark, lambda text: finite_or_null(text.cast("double")), cases
    )


def test_ntile_assigns_remainder_to_first_buckets(spark):
    positions = [
        (position, total) for total in range(1, 23) for position in range(total)
    ]
    df = create_small_df(spark, positions, "position bigint, total bigint")
    bucket = ntile_from_position(col("position"), col("total"), 5)
    for position, total, actual in df.withColumn("group", bucket).collect():
        assert actual == sorted(i % 5 for i in range(total))[position]


def test_date_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        ["2025-6-1", "2025-02-29", "2025-06-01 ", "0000-01-01", "#date", None]
    )
    assert_maps_to_expected(
        spark, iso_day, {"2024-02-29": date(2024, 2, 29), **invalid}
    )
    invalid = dict.fromkeys(
        ["2/30/2024 9:15:00", "17/3/2024 1:02:55", "1/8/2024 24:00:00", "1/8/2024"]
    )
    assert_maps_to_expected(
        spark, form_day, {"1/8/2024 0:00:03": date(2024, 1, 8), **invalid}
    )


@pytest.mark.parametrize(
    ("job", "by_substring", "by_word"),
    [
        ("Sr. Analyst", (". analyst", "senior"), (". analyst", "senior")),
        ("\xa0Lead Engineer\n", ("engineer", "principal"), ("engineer", "principal")),
        ("Senior Staff Engineer", ("engineer", "senior"), ("engineer", "senior")),
        ("Team Leader", ("team er", ""), ("team leader", "")),
        ("SRE", ("e", "senior"), ("sre", "")),
        ("Internal Auditor", ("internal auditor", "intern"), ("internal auditor", "")),
        ("élead sr_1", ("é _1", ""), ("élead sr_1", "")),
        ("N/A", ("", ""), ("", "")),
    ],
)
def test_title_cleaning_and_seniority_extraction(spark, job, by_substring, by_word):
    def parse_in_both_modes(text):
        variants = [
            (titles.clean_title(text, w), titles.extract_seniority(text, w))
            for w in (False, True)
        ]
        return array(*(array(*variant) for variant in variants))

    assert evaluate_column_function(spark, parse_in_both_modes, [job]) == [
        [list(by_substring), list(by_word)]
    ]


def test_title_tokenization(spark):
    cases = {
        "english teacher": ["teacher"],
        "head of r&d": ["head", "of"],
        "técnico, técnico_2 инженер": ["técnico", "técnico_2", "инженер"],
        "": [],
    }
    assert_maps_to_expected(spark, titles.terms, cases)


def test_default_lookups(spark, sample):
    lookups = AnswerLookups()
    assert sample.lookups() == lookups
    regions = {
        "U.S.A.": "united states",
        "England, UK": "europe",
        " Norway": "norway",
        ".": "",
    }
    assert_maps_to_expected(
        spark, lambda text: lookups.alias("country", text), {**regions, "NA": None}
    )
    years = {"PhD": 18, "phd": None, "012": 12, "12\n": None, "1234567890": None}
    assert_maps_to_expected(
        spark, lambda text: lookups.ordinal("education", text), years
    )


def reference_split_fields(record):
    """Split a TSV record into fields character by character; return None if it is malformed."""
    fields, state = [""], "start"
    for char in record:
        if char == "\t" and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_json_object_validation_matches_json_standard(spark):
    rng = random.Random(1)
    valid_json = '{"a": "x\\n", "b": [1.5e3, {"c": null}], "d": -0}'
    payloads = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}]",
        "{},{}",
        '{},{"a":"?"}]',
        '{"b":NaN}',
        " {}\n",
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *"{}[],:\"'\\ \t0/"])
        payloads.append(
            valid_json[:offset] + replacement + valid_json[offset + rng.randrange(3) :]
        )
    accepted = evaluate_column_function(
        spark, lambda text: parse_json_object(text, ["a"]).isNotNull(), payloads
    )
    assert [
        p for p, ok in zip(payloads, accepted, strict=True) if ok != is_json_object(p)
    ] == []


def test_json_field_extraction(spark):
    text_cases = {
        '{"a":"\\u00e9"}': "é",
        '{"a":1,"a":true}': "true",
        '{"a":[1]}': "[1]",
        '{"A":1}': None,
        '{"a":1e400}': "1e400",
        '{"a": 12345678.5 }': "12345678.5",
        '{"a":[0.12345678901234567890123,{"1":-0}]}': '[0.12345678901234567890123,{"1":-0}]',
        '{"a":"1, \\"2]"}': '1, "2]',
        f'{{"b":{"7" * 1100},"a":"x"}}': "x",
        f'{{"b":{"[" * 998}{"]" * 998},"a":"x"}}': "x",
        f'{{"b":{"[" * 2000}1,{"]" * 2000},"a":"x"}}': None,
    }
    assert_maps_to_expected(
        spark, lambda text: parse_json_object(text, ["a"])[0]["text"], text_cases
    )

    valid = {"6": 6.0, '"6"': 6.0, '"-07.50"': -7.5, "1e30": 1e30, "0.00001": 1e-5}
    invalid = dict.fromkeys(
        ['"1e30"', '"1.0E30"', '"+1"', '""', '"NaN"', "true", '{"x":1,"x":2}']
    )
    number_cases = {
        f'{{"a": {value}}}': number for value, number in {**valid, **invalid}.items()
    }
    assert_maps_to_expected(
        spark, lambda text: parse_json_object(text, ["a"])[0]["number"], number_cases
    )
