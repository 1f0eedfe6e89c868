"""Edge-case input tables. All answers and malformed text are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

from payloom.answers import DEFAULT_ALIASES, DEFAULT_ORDINALS
from payloom.schemas import (
    ANSWER_COLUMNS,
    QUESTION_HEADERS,
    RATE_COLUMNS,
    SENIORITY_FLAGS,
)

NULL_LIKE_VALUES = [None, "", "N/A", "nan", "na", " ", "N/A "]
FREE_TEXT = [
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#1",
    "🐕",
]

ANSWERS = {
    "submitted": [
        "1/8/2024 0:00:03",
        "5/2/2025 9:00:00",
        "05/27/2025 23:59:59",
        "6/26/2025 12:00:00",
        "12/31/2030 1:02:03",
        "2/30/2025 9:15:00",
        "6/1/2025 25:00:00",
        "6/1/2025",
    ],
    "age": ["under 18", "18-24", "25-34", "65 or over", "41"],
    "industry": [
        "Law",
        "LAW",
        "law ",
        "Other",
        "École",
        *(f"Trade {n}" for n in range(24)),
    ],
    "job_title": [
        *["Software Engineer"] * 9,
        *["Sr. Analyst", "Senior Software Engineer", "Lead Software Engineer\xa0"] * 2,
        "Team Leader",
        "SRE",
        "Internal Auditor",
        "Senior",
        "stseniorAFF nurse",
        "\tAssistant to the assistant",
        "English Teacher",
        "Ingénieure d'études",
        "データ_2 x",
        "Clerk " + "filing and " * 1200,
        *FREE_TEXT[:5],
    ],
    "annual_salary": [
        *(f"{n},000" for n in range(40, 90, 2)),
        " 72500.00\t",
        "+061000",
        "999999999",
        "1000000000000000",
        "72500.50",
        "$72,500",
        "７２０００",
    ],
    "other_comp": ["0", "0", "-5", "4500.0", "1,0,0"],
    "currency": [
        *["USD"] * 14,
        "EUR",
        "GBP",
        "AUD/NZD",
        "HKD",
        "ZAR",
        "usd",
        "Other",
        "other",
    ],
    "country": [
        *["U.S.A.", " us", "UK", "other"] * 3,
        "...",
        "N.A",
        "Côte d'Ivoire",
        "Peru",
    ],
    "years_field_experience": [*DEFAULT_ORDINALS["experience"], "007", "1234567890"],
    "education": [
        *DEFAULT_ORDINALS["education"],
        "phd",
        "12",
        "12\n",
        "Master’s degree",
    ],
    "gender": ["Woman", "Man", "Non-binary", "Prefer not to answer"],
}

RATE_LINES = [
    ("#date", "#value"),
    ("2025-06-26", "1.123455"),
    ("2025-06-27", "1.250005"),
    ("2025-06-27", "9"),
    ("2025-06-31", "8"),
    ("2025-7-1", "7"),
    ("2025-05-28", "-"),
    ("2025-05-01", "0.7500050001"),
    (None, "6"),
]

START_TIME = datetime(2025, 6, 30, 22, 30)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    ids = [-3, *range(0, 1200, 3), *range(2**62, 2**62 + 20)]
    rng.shuffle(ids)
    return {
        "survey_responses": [
            {"response_id": response_id, **_answers(rng)} for response_id in ids
        ],
        "response_edits": _with_duplicates(rng, _make_edits(rng, ids)),
        "export_records": _make_export_records(rng),
        "fx_rates": [
            {
                "line_no": line_no,
                "rate_date": rate_date,
                **dict.fromkeys(RATE_COLUMNS, rate),
            }
            | {"usd": "1.0", "hkd": None if rate_date == "2025-06-27" else "0.13"}
            for line_no, (rate_date, rate) in enumerate(RATE_LINES)
        ][::-1],
        "answer_aliases": _make_lookup_rows(DEFAULT_ALIASES, "canonical"),
        "answer_ordinals": _make_lookup_rows(DEFAULT_ORDINALS, "ordinal"),
        "score_requests": _with_duplicates(rng, _make_requests(rng)),
        "feature_rows": _make_feature_rows(rng, ids[:153]),
        "past_predictions": _with_duplicates(rng, _make_predictions(rng, ids[:170])),
    }


def _answers(rng):
    return {
        name: rng.choice(
            NULL_LIKE_VALUES if rng.random() < 0.1 else ANSWERS.get(name, FREE_TEXT)
        )
        for name in ANSWER_COLUMNS
    }


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4)


def _make_lookup_rows(mappings, value_column):
    return [
        {"question": question, "answer": answer, value_column: value}
        for question, mapping in mappings.items()
        for answer, value in mapping.items()
    ]


def _make_edits(rng, ids):
    return [
        {
            "edit_id": edit_id,
            "response_id": rng.choice([*ids[:12], 1, 2, 4]),
            "edited_at": START_TIME + timedelta(days=rng.randrange(3)),
            **_answers(rng),
            "currency": rng.choice(["USD", "EUR", "Other"]),
        }
        for edit_id in range(60)
    ]


def _make_export_records(rng):
    def quote(cell):
        return '"' + cell.replace('"', '""') + '"'

    def make_record():
        cells = [cell or "" for cell in _answers(rng).values()]
        return "\t".join(
            quote(c) if set(c) & set('\t\n"') or c == "nan" else c for c in cells
        )

    headers = list(QUESTION_HEADERS.values())
    malformed = [
        "",
        "\t",
        "short\t25-34",
        '"never closed\tx',
        '"a"b\tc',
        'a"b\t""',
        "\t" * 18,
    ]
    records_by_file = {
        5: ["\t".join(headers), *malformed, *(make_record() for _ in range(40))],
        2: ["\t".join(map(quote, headers)), make_record(), make_record()],
        3: ["\t".join(headers[:17]), make_record()],
        4: ["\t".join(headers)],
        1: [None, make_record()],
    }
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for file_id, records in records_by_file.items()
        for record_no, text in enumerate(records)
        if text is not None
    ]


def _make_requests(rng):
    def make_payload():
        fields = {
            name: rng.choice([*ANSWERS[name], *NULL_LIKE_VALUES, 31, True])
            for name in ("age", "industry", "country", "gender")
        }
        fields |= {
            "job": rng.choice([*ANSWERS["job_title"], "unheard of"]),
            "Age": "ignored",
        }
        for name in ("years_field_experience", "education", *SENIORITY_FLAGS):
            invalid = rng.random() < 0.02
            fields[name] = rng.choice(
                ["1e3", "", True, [1]] if invalid else [0, "6", "-2.5", 1e30]
            )
        return json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.95}
        )

    malformed = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"age": "25',
        "{'age': 'x'}",
        "{} {}",
        " {} ",
    ]
    return [
        {
            "request_id": i,
            "sent_at": START_TIME + timedelta(minutes=i),
            "payload": payload,
        }
        for i, payload in enumerate([*malformed, *(make_payload() for _ in range(150))])
    ]


def _make_feature_rows(rng, ids):
    salaries = [
        None,
        float("nan"),
        float("inf"),
        *[50_000.0] * 9,
        *range(30_000, 90_000, 2_500),
    ]
    return [
        {
            "id": row_id,
            "age": rng.choice([None, "25-34", "25-34", str(row_id % 50)]),
            "country": rng.choice(
                ["Other", "other", "st. lucia", "côte d'ivoire", "a, b"]
            ),
            "experience": rng.choice([None, 1, 3, 15, row_id % 40]),
            "education": 14,
            "industry": rng.choice(["law", "`tick`", ""]),
            "gender": rng.choice([None, "Woman", "Man"]),
            "job_cluster": rng.choice(["c0", "c1"]),
            "salary": rng.choice(salaries),
            **{flag: rng.randrange(2) for flag in SENIORITY_FLAGS},
        }
        for row_id in ids
    ]


def _make_predictions(rng, ids):
    values = [
        None,
        float("nan"),
        float("-inf"),
        -5.0,
        *(n * 10_000.5 for n in range(12)),
    ]
    rows_by_run = {
        run_name: [
            (row_id, rng.choice(values), rng.choice(values))
            for row_id in rng.sample(ids, 150)
        ]
        for run_name in ("a", "B", "é")
    }
    rows_by_run["flat"] = [(row_id, 1.0, 0.1) for row_id in ids[:7]]
    rows_by_run["exact"] = [(row_id, 0.1, 0.1) for row_id in ids[:3]]
    rows_by_run["single"] = [(ids[0], 1.0, 2.0)]
    rows_by_run["unscored"] = [(ids[0], None, 2.0)]
    return [
        {"run_name": run_name, "id": row_id, "predicted": predicted, "actual": actual}
        for run_name, rows in rows_by_run.items()
        for row_id, predicted, actual in rows
    ]
