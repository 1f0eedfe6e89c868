"""Test DataFrame operators against brute-force results on small and skewed datasets."""

import hashlib
import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from payloom.operators import rules
from payloom.operators.frequencies import (
    get_most_frequent_values,
    find_heavy_hitters,
    mode,
)
from payloom.operators.groups import (
    compute_training_totals,
    with_leave_one_out_mean,
    with_rare_keys_collapsed,
)
from payloom.operators.lookup import LookupTable
from payloom.operators.quantiles import exact_quantiles
from payloom.operators.ranking import (
    top_n_per_group,
    with_row_index,
    with_running_total,
)
from payloom.operators.splits import stable_split_label, with_train_val_split
from payloom.operators.trimming import Limits, exact_bounds, trim
from payloom.scratch import get_checkpoint_dir
from payloom.sources.tables import create_small_df
from tests.support import assert_same_rows, column, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with one hot key and about a tenth with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 7 > 0, (row_id % 2000).cast("string")
    )
    return spark.range(30_000).select(
        "id", key.alias("key"), (row_id * 7919 % 1009).alias("value")
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_spreads_hot_key_across_partitions(
    skewed, no_broadcasts, many_partitions, how
):
    lookup_df = skewed.groupBy("key").count().where("key = 'hot' OR key < '5'")
    joined_df = LookupTable.of(lookup_df, "key").join(skewed, how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.16


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed):
    plan = physical_plan(
        LookupTable.of(skewed.groupBy("key").count(), "key").join(skewed)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_size_accounts_for_long_strings(spark):
    assert (
        LookupTable.of(
            create_small_df(spark, [("é" * 5000,)], "key string"), "key"
        ).size_bytes
        > 10_000
    )


def test_row_index_is_contiguous_for_clustered_64_bit_keys(spark, many_partitions):
    keys = [-(2**63), *range(3000), *range(2**62, 2**62 + 3000), 2**63 - 1]
    df = create_small_df(
        spark,
        [(key,) for key in random.Random(1).sample(keys, len(keys))],
        "key bigint",
    )
    indexed_df, row_count = with_row_index(df, "key", "position")
    assert (column(indexed_df, "key", "position"), row_count) == (keys, len(keys))
    assert column(indexed_df, "position", "key") == list(range(row_count))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_total_matches_window_sum(skewed, many_partitions, by):
    order_by = [desc("value"), "id"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "before": zeroifnull(F.sum("value").over(preceding_window)),
            "total": F.sum("value").over(Window.partitionBy(*by)),
        }
    )
    totals_df = with_running_total(skewed, order_by, by, "value")
    assert_same_rows(totals_df, expected_df)
    assert max_partition_fraction(totals_df.where(col("before") >= 0)) < 0.2


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_matches_row_number_window(skewed, count):
    order_by = [desc("value"), "id"]
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    top_df = top_n_per_group(skewed, ["key"], order_by, count, "rank")
    assert_same_rows(top_df, ranked_df.where(col("rank") <= count))


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    assert "Partial" in physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


def test_exact_quantiles_match_numpy(skewed, many_partitions):
    probabilities = {"least": 0, "low": 0.02, "third": 1 / 3, "middle": 0.5, "most": 1}
    groups = {}
    for row in skewed.collect():
        groups.setdefault(row.key, []).append(row.value)
    actual = exact_quantiles(skewed, "value", probabilities, ["key"]).collect()
    assert len(actual) == len(groups)
    for key, n, mean, *quantiles in actual:
        assert (n, mean) == (len(groups[key]), pytest.approx(np.mean(groups[key])))
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def make_pay_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "pay double")


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([*range(1, 101), None], list(range(3, 99))),
        (list(range(1, 52)), list(range(3, 50))),
        ([5, 5, 5], []),
        ([0, 0, 7, None], [0, 0, 7, None]),
        ([None], [None]),
    ],
    ids=[
        "interpolated",
        "on the bounds",
        "constant",
        "bound not positive",
        "no values",
    ],
)
def test_trim(spark, values, kept):
    assert Counter(
        row.pay for row in trim(make_pay_df(spark, values), "pay").collect()
    ) == Counter(kept)


def test_bounds_are_exact_at_integer_ranks(spark):
    bounds = exact_bounds(make_pay_df(spark, range(101)), "pay", Limits(0.07, 0.57))
    assert (bounds.lo, bounds.hi) == (7, 57)


def test_limits_require_lower_below_upper():
    with pytest.raises(ValueError, match="lower < upper"):
        Limits(lower=0.98, upper=0.02)


@pytest.mark.parametrize("total", [0, 1, 5, 6, 30_001])
def test_split_holds_out_ids_with_smallest_hashes(spark, total):
    ids_by_hash = sorted(
        range(total), key=lambda n: hashlib.md5(f"4:{n}".encode()).hexdigest()
    )
    split_df = with_train_val_split(spark.range(total), seed=4)
    assert "Exchange" not in physical_plan(split_df)
    validation_ids = {row.id for row in split_df.where("side = 'validation'").collect()}
    assert validation_ids == set(ids_by_hash[: math.ceil(total / 5)])


def test_stable_split_approximates_validation_fraction(spark):
    validation_count = (
        spark.range(20_000).where(stable_split_label() == "validation").count()
    )
    assert validation_count == pytest.approx(4000, rel=0.05)


def test_frequency_ties_prefer_smaller_value(spark):
    df = make_pay_df(spark, [16, 14, 16, 14, 12, None, None, None])
    pay = col("pay")
    assert (mode(df, pay), get_most_frequent_values(df, pay, 5)) == (14, [14, 16, 12])
    assert mode(df.where(pay.isNull()), pay) is None


def test_keys_below_min_count_are_collapsed(spark):
    rows = [("ten", 1)] * 10 + [("nine", 1)] * 9 + [("nine", None)] + [(None, 1)] * 10
    df = create_small_df(spark, rows, "key string, pay int")
    collapsed_df = (
        with_rare_keys_collapsed(df, "key", "pay", 10, "Other", "group")
        .drop("pay")
        .distinct()
    )
    assert set(collapsed_df.collect()) == {
        ("ten", 10, "ten"),
        ("nine", 9, "Other"),
        (None, 0, "Other"),
    }


def test_leave_one_out_mean_excludes_own_and_validation_labels(spark):
    def get_first_row_mean(own_pay, validation_pay):
        rows = [
            (0, "train", own_pay),
            *((n, "train", n + 0.1) for n in (1, 2, 3)),
            (4, "validation", validation_pay),
        ]
        pay_df = create_small_df(spark, rows, "id int, side string, pay double")
        df = pay_df.withColumn("key", lit("a"))
        encoded_df = with_leave_one_out_mean(
            df, compute_training_totals(df, "key", "pay"), "key", "pay"
        )
        return column(encoded_df, "peer_mean", "id")[0]

    assert (
        get_first_row_mean(1.0, 1.0)
        == get_first_row_mean(9e14, -9e14)
        == pytest.approx(2.1)
    )


def test_heavy_hitters_stay_within_error_bounds_on_sketch_overflow(spark):
    total, row_id = 400_000, col("id")
    # Put frequent values first so the long tail has the most chances to decrement their counts.
    item = when(row_id < 2000, "at the share").when(row_id < 3599, "too rare")
    df = spark.range(total, numPartitions=3).select(
        item.otherwise(row_id.cast("string")).alias("title")
    )
    ((title, estimate, n),) = find_heavy_hitters(df, "title", 0.005, 0.001).collect()
    assert (title, n) == ("at the share", total)
    assert abs(estimate - 2000) <= 0.001 * total


def test_null_violates_only_not_null_rule(spark):
    df = make_pay_df(spark, [None, -1, 1000, 1001])
    pay_rules = [
        rules.not_null("pay"),
        rules.non_negative("pay"),
        rules.greater_than("pay", 1000),
    ]
    assert [
        row.violations for row in rules.count_violations(df, pay_rules).collect()
    ] == [1, 1, 2]
    assert dict(rules.find_violating_rows(df, pay_rules).collect()) == {
        None: "pay:not_null",
        -1: "pay:non_negative,pay:above_min",
        1000: "pay:above_min",
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
