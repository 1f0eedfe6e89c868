"""Tests for encoding, boosting, tuning and validation against known and brute-force results."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from payloom import team
from payloom.arrays import mix64
from payloom.learning import boosting
from payloom.learning.boosting import FeatureColumns, TrainingSet
from payloom.learning.encoding import FeatureEncoder
from payloom.learning.routing import goes_right
from payloom.learning.tally import HistogramBuilder
from payloom.learning.trees import (
    FeatureBins,
    TreeGrower,
    TreeSettings,
    predict_tree,
    get_bin_lower_bounds,
    number_codes,
)
from payloom.schemas import FEATURES
from payloom.sources.tables import create_small_df
from tests.support import SMALL_TREE_SETTINGS, column, physical_plan, create_dataframe

EXACT_STUMP = TreeSettings(trees=1, max_depth=1, learning_rate=1.0, row_share=1.0)


def feature_rows(spark, salaries):
    """Build feature rows whose ``senior`` and ``staff`` flags are the two lowest bits of the id."""
    records = [
        {"id": row_id, "senior": row_id % 2, "staff": row_id // 2 % 2, "salary": salary}
        for row_id, salary in enumerate(salaries)
    ]
    return create_dataframe(spark, FEATURES, records)


def make_noisy_df(spark, num_rows):
    """Build distinct rows whose salary is a noisy function of ``years`` and ``country``."""
    return spark.range(num_rows).selectExpr(
        "id",
        "id / 7 AS serial",
        "nullif(id % 40, 3) AS years",
        "string(id % 11) AS country",
        "50000D + 500 * (id % 40) + 1000 * (id % 11) + pmod(hash(id), 20000) / 1.7 AS salary",
    )


def ensembles_equal(left, right):
    return left.start == right.start and all(
        map(np.array_equal, left.trees, right.trees)
    )


def test_encoder_handles_nulls_and_unseen_categories(spark):
    schema = "years int, kind string"
    train_df = create_small_df(
        spark, [(1, "b"), (3, "a"), (None, None), (None, "a")], schema
    )
    encoder = FeatureEncoder.fit(train_df)
    feature_names = column(encoder.slots, "feature_name", "slot")
    assert feature_names == ["years", "kind_a", "kind_b", "kind_nan"]
    test_df = create_small_df(spark, [(9, "a"), (None, "unseen"), (1, None)], schema)
    encoded_df = encoder.with_hot_slots(test_df).select(*encoder.sparse_columns)
    assert dict(encoded_df.collect()) == {9: 1, None: None, 1: 3}
    scaled_one, scaled_zero = 3**0.5, -(3**-0.5)
    assert dict(encoder.with_scaled(test_df, "scaled").drop("kind").collect()) == {
        9: pytest.approx([7, 1, scaled_zero, scaled_zero]),
        None: pytest.approx([None, -1, scaled_zero, scaled_zero]),
        1: pytest.approx([-1, -1, scaled_zero, scaled_one]),
    }


def test_encoder_plan_size_does_not_grow_with_cardinality(spark):
    def get_plan_size_and_slot_count(num_categories):
        df = spark.range(num_categories).select(col("id").cast("string").alias("kind"))
        encoded_df = FeatureEncoder.fit(df).with_hot_slots(df)
        return (
            len(physical_plan(encoded_df)),
            encoded_df.select("kind_slot").distinct().count(),
        )

    (base_size, _), (large_size, num_slots) = get_plan_size_and_slot_count(
        10
    ), get_plan_size_and_slot_count(150_000)
    assert num_slots == 150_000 and large_size < 1.2 * base_size


def test_bin_thresholds_split_values_consistently_with_codes():
    values = np.sort(
        [*np.random.default_rng(0).normal(0, 1e4, 500), *range(-5, 2049), -0.0]
    )
    codes = number_codes(values)
    assert (
        (values[:, None] >= get_bin_lower_bounds(codes)) == (codes[:, None] >= codes)
    ).all()
    assert len(set(number_codes(np.arange(2049.0)))) == 2049


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(max_depth=3), TreeSettings(6, 9, 0.3, 1, 1, 900, 4, 110, 0.5)],
    ids=["plain", "penalized"],
)
def test_tree_matches_exhaustive_split_search(settings):
    rng = np.random.default_rng(1)
    numeric = rng.choice([np.nan, -2, 0, 1, 5, 8], (2, 400))
    categories = rng.integers(9, size=400)
    residuals = rng.integers(-999, 999, 400).astype(float)

    def regularized_sums(mask):
        total = residuals[mask].sum()
        soft_thresholded = np.sign(total) * max(abs(total) - settings.reg_alpha, 0)
        return soft_thresholded, mask.sum() + settings.reg_lambda

    def score(mask):
        return regularized_sums(mask)[0] ** 2 / regularized_sums(mask)[1]

    def brute_force_predict(mask, depth):
        conditions = [x >= threshold for x in numeric for threshold in (-2, 0, 1, 5, 8)]
        conditions += [x < threshold for x in numeric for threshold in (0, 1, 5, 8)] + [
            categories == k for k in range(9)
        ]
        splits = [(mask & condition, mask & ~condition) for condition in conditions]
        valid_splits = [
            split
            for split in splits
            if min(map(sum, split)) >= settings.min_child_weight
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score, split)), default=None
        )
        gain = sum(map(score, best_split)) - score(mask) if best_split else -1
        if depth == settings.max_depth or gain < settings.gamma:
            return mask * settings.learning_rate * np.divide(*regularized_sums(mask))
        return sum(
            brute_force_predict(child_mask, depth + 1) for child_mask in best_split
        )

    codes = np.vstack([number_codes(numeric), categories])
    bins = FeatureBins.of(list(map(np.unique, codes)), 2)
    row_bins = np.array([np.unique(c, return_inverse=True)[1] for c in codes]) + [
        [0],
        [6],
        [12],
    ]
    tree = TreeGrower(settings, bins, 1.0, lambda histogram: histogram).grow(
        1, row_bins, residuals
    )
    assert predict_tree(tree, codes) == pytest.approx(
        brute_force_predict(np.ones(400, bool), 0)
    )


def test_splits_respect_min_child_weight(spark):
    df = spark.range(60_000).selectExpr(
        "id", "int(id < 6) AS senior", "if(id < 6, 1e6, id % 3 * 10D) AS salary"
    )
    training_set = TrainingSet.of(df, ["senior"])

    def fit_predict(min_child_weight):
        model = training_set.fit(
            replace(EXACT_STUMP, min_child_weight=min_child_weight)
        )
        return column(
            model.predict(df.select("senior").distinct()), "predicted", "senior"
        )

    assert fit_predict(6) == pytest.approx([10, 1e6], abs=1e-3)
    assert fit_predict(7) == pytest.approx([109.999, 109.999], abs=1e-3)


def test_rare_categories_are_learned_among_many_distinct_rows(spark):
    is_rare = col("id") < 60
    df = make_noisy_df(spark, 200_000).withColumns(
        {
            "country": when(is_rare, concat(lit("rare"), col("id") % 6)).otherwise(
                "usual"
            ),
            "salary": when(is_rare, 1e6).otherwise(5e4),
        }
    )
    model = TrainingSet.of(df, ["serial", "country"]).fit(
        TreeSettings(trees=40, max_depth=6)
    )
    min_prediction = model.predict(df.where(is_rare)).agg(F.min("predicted")).first()[0]
    assert min_prediction > 950_000


def test_fit_is_independent_of_partitioning_and_worker_count(spark):
    settings = TreeSettings(trees=5, max_depth=7, colsample=0.8)
    models = []
    for num_workers in (1, 4):
        session = spark.newSession()
        session.conf.set(team.WORKER_COUNT_SETTING, num_workers)
        df = make_noisy_df(session, 50_000).repartition(num_workers + 2)
        models.append(TrainingSet.of(df, ["serial", "years", "country"]).fit(settings))
    assert ensembles_equal(*models)
    assert [tree["n"][0] for tree in models[0].trees] == pytest.approx(
        [35_000] * 5, rel=0.02
    )


def test_fit_resumes_from_checkpoint_after_worker_failure(tmp_path, monkeypatch):
    ids = np.arange(200)
    table = pa.table(
        {"x": ids % 9.0, "id": ids, "salary": ids * ids % 37.0, "_fitted": ids >= 0}
    )
    original_grow, tree_numbers = TreeGrower.grow, []
    monkeypatch.setattr(team, "_LONGEST_WAIT", 2)

    def run_fit(dir_name, fail_at=None):
        def flaky_grow(grower, tree_number, *args):
            tree_numbers.append(tree_number)
            if tree_number == fail_at and tree_numbers.count(tree_number) == 1:
                raise ConnectionError
            return original_grow(grower, tree_number, *args)

        def run_worker(rank):
            group = team.Team((tmp_path / dir_name).as_uri(), rank, 2)
            partition = table.slice(100 * rank, 100)
            settings = TreeSettings(trees=70)
            return boosting._fit_on_worker(
                FeatureColumns(["x"], []), settings, None, partition, group
            )[0]

        tree_numbers.clear()
        monkeypatch.setattr(TreeGrower, "grow", flaky_grow)
        with ThreadPoolExecutor(2) as pool:
            return list(pool.map(run_worker, range(2)))[0]

    baseline = run_fit("calm")
    with pytest.raises((ConnectionError, TimeoutError)):
        run_fit("shaken", fail_at=60)
    assert ensembles_equal(run_fit("shaken"), baseline) and min(tree_numbers) == 51


def test_spark_restarts_worker_group_after_worker_crash(spark, tmp_path):
    crash_marker = tmp_path / "died"

    def sum_ids(partition, group):
        start_step, total = group.restore() or (0, 0)
        for step in range(start_step, 6):
            total += group.combined(partition["id"].to_numpy().sum(), np.add)
            if (step, group.member) == (
                4,
                group.size - 1,
            ) and not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)
            if step == 2:
                group.checkpoint((step + 1, total))
        return start_step, total

    num_workers = team.choose_worker_count(spark, 64_000)
    assert team.run_worker_group(spark.range(100), "id", num_workers, sum_ids) == (
        3,
        6 * 4950,
    )


def test_fit_aggregates_duplicate_inputs_but_subsamples_per_row(tmp_path, monkeypatch):
    ids = np.arange(50_000)
    settings = TreeSettings(trees=3, max_depth=1)
    flags = ids % 2
    salaries = ids % 2 * 900.0 + ids % 101 / 3 - 400
    table = pa.table(
        {"x": flags * 1.0, "id": ids, "salary": salaries, "_fitted": ids >= 0}
    )
    original_grow, input_sizes = TreeGrower.grow, []

    def spy_grow(grower, tree_number, prepared, weights):
        input_sizes.append(len(weights))
        return original_grow(grower, tree_number, prepared, weights)

    monkeypatch.setattr(TreeGrower, "grow", spy_grow)
    single_worker = team.Team(tmp_path.as_uri(), 0, 1)
    model, _ = boosting._fit_on_worker(
        FeatureColumns(["x"], []), settings, None, table, single_worker
    )
    predictions = np.full(2, salaries.mean())
    for tree_number, tree in enumerate(model.trees, start=1):
        is_sampled = settings.draws(mix64(ids), tree_number) < settings.row_share
        leaf_residuals = [
            salaries[is_sampled & (flags == flag)] - predictions[flag]
            for flag in (0, 1)
        ]
        assert tree["n"][1:].tolist() == list(map(len, leaf_residuals))
        assert tree["residual_sum"][1:] == pytest.approx(
            list(map(np.sum, leaf_residuals)), rel=1e-9
        )
        predictions += tree["value"][1:]
    assert len(input_sizes) == 3 and max(input_sizes) < 50


def test_preaggregating_duplicate_inputs_does_not_change_model(spark, monkeypatch):
    df = make_noisy_df(spark, 5000)
    settings = TreeSettings(trees=3, max_depth=11)
    is_train = col("id") % 7 > 0
    baseline = TrainingSet.of(df, ["years", "country"]).fit(settings, is_train)
    monkeypatch.setattr(boosting, "_ROWS_AT_ONCE", 2000)
    for num_fits in (1, 2):
        training_set = TrainingSet.of(df, ["years", "country"], fits=num_fits)
        assert ensembles_equal(training_set.fit(settings, is_train), baseline)
    assert training_set.marked(lit(True)).rows.count() <= 40 * 11 + 2


@pytest.mark.parametrize(("categories", "nodes"), [(5, 2), (30, 100), (40_000, 50)])
def test_histograms_match_bincount_reference(categories, nodes):
    rng = np.random.default_rng(2)
    num_bins = 12 + categories
    row_bins = rng.integers(
        [[0], [2], [5], [12]], [[2], [5], [12], [num_bins]], (4, 40_000)
    )
    residuals = rng.integers(-99, 99, 40_000)
    counts = rng.integers(4, size=40_000)
    row_ids = np.arange(0, 40_000, 2)
    node_ids = rng.integers(nodes, size=20_000)
    keys = (row_bins[:, row_ids] + node_ids * num_bins).reshape(-1)
    all_keys = np.arange(nodes * num_bins)
    expected = [
        np.bincount(keys, np.tile(weights[row_ids], 4), len(all_keys))
        for weights in (counts, residuals)
    ]
    actual = HistogramBuilder(row_bins, num_bins).of_nodes(
        residuals + 1j * counts, row_ids, node_ids, all_keys, nodes
    )
    assert np.array_equal(actual, expected)


def test_deep_tree_node_statistics_match_routed_rows():
    rng = np.random.default_rng(3)
    codes = rng.integers(20, size=(3, 20_000))
    residuals = rng.integers(-99, 99, 20_000)
    bins = FeatureBins.of([np.arange(20)] * 3, 1)
    grower = TreeGrower(
        TreeSettings(max_depth=12), bins, 1.0, lambda histogram: histogram
    )
    tree = grower.grow(1, codes + [[0], [20], [40]], residuals.astype(float))
    rows_by_node = {0: np.arange(20_000)}
    expected = np.zeros(20_000)
    for index, node in enumerate(tree):
        row_ids = rows_by_node.pop(index)
        assert (node["n"], node["residual_sum"]) == (
            len(row_ids),
            residuals[row_ids].sum(),
        )
        is_right = goes_right(node["low"], node["span"], codes[node["column"], row_ids])
        expected[row_ids] = node["value"]
        if node["span"]:
            rows_by_node |= {
                node["left"]: row_ids[~is_right],
                node["left"] + 1: row_ids[is_right],
            }
    assert tree["number"][-1] >= 2**12 and np.array_equal(
        predict_tree(tree, codes), expected
    )


def test_ensemble_evaluates_each_split_once_per_distinct_input(monkeypatch):
    codes, batch_sizes = np.arange(9000)[None] % 3, []
    grower = TreeGrower(
        EXACT_STUMP, FeatureBins.of([np.arange(3)], 0), 1.0, lambda histogram: histogram
    )
    stump = grower.grow(1, codes, (codes[0] == 2) * 1.0)

    def spy_goes_right(low, span, feature_codes):
        batch_sizes.append(len(feature_codes))
        return goes_right(low, span, feature_codes)

    monkeypatch.setattr("payloom.learning.routing.goes_right", spy_goes_right)
    ensemble = boosting.TreeEnsemble(
        FeatureColumns([], ["kind"]), EXACT_STUMP, 5.0, [stump] * 20
    )
    assert ensemble.values(codes).tolist() == [5, 5, 25] * 3000 and batch_sizes == [3]


def test_concurrent_group_worker_count_scales_with_row_count(spark):
    max_workers = team.choose_worker_count(spark, 10**12)
    assert team.choose_worker_count(spark, 10**7, teams=2 * max_workers) == min(
        2, max_workers
    )
    assert team.choose_worker_count(spark, 2 * 10**7, teams=2 * max_workers) == min(
        4, max_workers
    )


def test_held_out_rows_do_not_leak_into_model(spark):
    df = make_noisy_df(spark, 3000)
    is_train = col("id") % 5 > 0
    perturbed_df = df.withColumns(
        {
            name: when(is_train, col(name)).otherwise(lit(replacement))
            for name, replacement in {
                "years": 1000,
                "country": "new",
                "salary": 1e12,
            }.items()
        }
    )
    settings = replace(SMALL_TREE_SETTINGS, colsample=0.6)
    models = (
        TrainingSet.of(data, ["years", "country"]).fit(settings, is_train)
        for data in (df, perturbed_df)
    )
    assert ensembles_equal(*models)


@pytest.mark.parametrize(
    ("errors", "stalled"),
    [
        ([5, 4, 3], False),
        ([5, 4, 4, 4], True),
        ([5, 6, 4, 6], False),
        ([5, 6, 7], True),
    ],
)
def test_early_stopping_criterion(errors, stalled):
    assert (
        boosting.ErrorCurves(held_out=[0, *errors]).has_stalled(patience=2) == stalled
    )


def test_fit_stops_early_on_noisy_labels(spark):
    training_set = TrainingSet.of(
        make_noisy_df(spark, 2000), ["serial", "years", "country"]
    )
    curves = training_set.watch(TreeSettings(), col("id") % 7 > 0, patience=50)
    assert 10 < curves.best_round == len(curves.held_out) - 1 - 50 < 500
    assert curves.fitted[-1] < curves.fitted[curves.best_round] < curves.fitted[1]
