"""Test point-in-time URL list matching with worked examples and a reference replay. All sites are fictional."""

from datetime import datetime
from random import Random

from pyspark.sql.functions import lit

from payloom.llm.url_lists import flag_blocked_captures, build_validity_intervals
from payloom.sources.tables import create_small_df
from tests.support import physical_plan

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(day_of_month):
    return day_of_month and datetime(2024, 1, day_of_month)


def apply_url_lists(spark, entries, captures):
    entry_rows = [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries]
    capture_rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day) in enumerate(captures)
    ]
    conflicting_cols = dict.fromkeys(("pattern", "blocked", "version"), lit("extra"))
    captures_df = create_small_df(
        spark, capture_rows + capture_rows[:1], CAPTURES_SCHEMA
    ).withColumns(conflicting_cols)
    return flag_blocked_captures(
        captures_df,
        build_validity_intervals(create_small_df(spark, entry_rows, ENTRIES_SCHEMA)),
    )


def test_flags_blocked_captures_in_worked_examples(spark):
    entries = [
        ("a", "Bad.example", "block", 5, None),
        ("a", "bad.example", "block", 5, 6),
        ("a", "https://bad.example/", "remove", 10, None),
        ("a", "bad.example", "BLOCK", 20, 25),
        ("b", "bad.example/docs", "allow", 1, None),
        ("a", "tie.example", "block", 3, None),
        ("a", "tie.example", "remove", 3, None),
        ("a", "ok.example", "block", None, None),
        ("a", "ok.example", "frown", 1, None),
        (None, "ok.example", "block", 1, None),
        ("a", "", "block", 1, None),
        ("a", None, "block", 1, None),
    ]
    expected_blocked = {
        ("http://bad.example", 5): True,
        ("http://bad.example", 4): False,
        ("HTTPS://me@WWW.bad.example.:8080/x?y#z", 9): True,
        ("http://bad.example", 10): False,
        ("bad.example/docs2", 24): True,
        ("bad.example/docs/a", 24): False,
        ("http://bad.example", 25): False,
        ("http://notbad.example/bad.example", 7): False,
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 7): True,
        ("http://tie.example", 7): False,
        ("http://ok.example", 7): False,
        ("http://bad.example", None): False,
        (None, 7): False,
        ("", 7): False,
    }
    result_df = apply_url_lists(spark, entries, expected_blocked)
    assert sorted(result_df.select("page_id", "blocked").collect()) == [
        (0, True),
        *enumerate(expected_blocked.values()),
    ]
    assert not [
        node for node in ("Python", "NestedLoop") if node in physical_plan(result_df)
    ]


def test_hot_host_matches_reference_replay(spark, no_broadcasts, many_partitions):
    rng = Random(0)
    patterns = ["x.example", "x.example/p", "w.x.example"]
    actions = ["block", "allow", "remove"]
    entries = [
        (
            name,
            pattern,
            rng.choice(actions),
            start_day,
            rng.choice([None, start_day + 2]),
        )
        for name in "ab"
        for pattern in patterns
        for start_day in sorted(rng.sample(range(1, 28), 8))
    ]
    patterns_by_url = {
        "x.example/p/q": patterns[:2],
        "w.x.example": patterns[::2],
        "y.example": [],
    }
    captures = [
        (url, fetch_day) for url in patterns_by_url for fetch_day in range(1, 32)
    ]

    def replay_entries(url, fetch_day):
        latest_entries = {
            entry[:2]: entry for entry in entries if entry[3] <= fetch_day
        }
        active_rules = [
            (patterns.index(pattern), action == "allow", name, pattern, action)
            for name, pattern, action, _, expiry in latest_entries.values()
            if pattern in patterns_by_url[url]
            and action != "remove"
            and fetch_day < (expiry or 99)
        ]
        return max(active_rules)[2:] if active_rules else (None, None, None)

    results = sorted(set(apply_url_lists(spark, entries, captures).collect()))
    assert [(row.list_name, row.pattern, row.action) for row in results] == [
        replay_entries(*capture) for capture in captures
    ]


def test_empty_entries_block_nothing_and_empty_captures_return_no_rows(spark):
    assert [
        row.blocked for row in apply_url_lists(spark, [], [("x.example", 1)]).collect()
    ] == [False] * 2
    assert (
        apply_url_lists(spark, [("a", "x.example", "block", 1, None)], []).collect()
        == []
    )
