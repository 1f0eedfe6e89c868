"""Test model-fitting queries against brute-force results, exact round trips and holdout accuracy."""

import json
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from payloom.queries import (
    cleaning_sql,
    recoding_sql,
    serving,
    serving_sql,
    streams,
    titles,
    training,
)
from payloom.queries.common_sql import SPLIT
from payloom.queries.training_sql import ENCODED
from payloom.schemas import INPUTS, TEXT_INPUTS
from tests.geometry import assert_converged, single_cluster_cost, sq_distances, tfidf
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_same_rows,
    run_duckdb_sql,
    runs_query,
    write_dataset,
)

CLUSTERS = [f"c{cluster_id}" for cluster_id in range(8)]


@pytest.fixture
def result(outcome):
    return outcome.rows.to_pandas()


@pytest.fixture
def title_space(outcome):
    return tfidf(
        run_duckdb_sql(outcome.folder, recoding_sql.TITLE_FEATURES)["title"].to_pylist()
    )


@pytest.fixture
def split(outcome):
    return run_duckdb_sql(
        outcome.folder, f"WITH {SPLIT} FROM split ORDER BY id"
    ).to_pandas()


@pytest.fixture
def parsed(outcome):
    return (
        run_duckdb_sql(outcome.folder, serving_sql.REQUEST_PARSE)
        .to_pandas()
        .set_index("request_id")
    )


def assert_beats_mean_baseline(predictions, mean):
    mae = (predictions.actual - predictions.predicted).abs().mean(skipna=False)
    assert mae <= 0.9 * (predictions.actual - mean).abs().mean()


def assert_one_result_per_request(scores, parsed):
    assert len(scores) == len(parsed)
    assert scores.set_index("request_id").error.to_dict() == parsed.error.to_dict()
    assert (np.isfinite(scores.predicted) == scores.error.isna()).all()


@runs_query(training.learning_curve, SMALL_TREE_SETTINGS)
def test_learning_curve(result, split):
    curve = result.sort_values("size_step")
    max_train_rows = (split.side == "train").sum() * 4 // 5
    assert list(curve.train_rows) == [
        max_train_rows * (27 + 7 * step) // 90 for step in range(10)
    ]
    assert 0.15 < curve.test_r2_mean.iloc[-1] <= curve.train_r2_mean.iloc[-1] + 0.02


@runs_query(serving.retrain_and_rescore, SMALL_TREE_SETTINGS)
def test_retrained_predictions_correlate_with_previous_version(result, parsed):
    assert sorted(result.request_id) == sorted(parsed.index[parsed.error.isna()])
    assert set(result.model_version) == {2}
    assert 0.5 < np.corrcoef(result.previous_predicted, result.predicted)[0, 1] < 1


@runs_query(streams.score_stream_model_swap, SMALL_TREE_SETTINGS)
def test_running_stream_picks_up_new_model_version(result, parsed):
    assert_one_result_per_request(result, parsed)
    assert set(result.model_version[result.batch == 0]) == {1}
    assert set(result.model_version[result.batch > 0]) == {2}


@runs_query(streams.score_stream, SMALL_TREE_SETTINGS, tables="awkward_dir")
def test_stream_scoring_returns_one_result_per_request(result, parsed):
    assert_one_result_per_request(result, parsed)


@runs_query(serving.score_batch)
def test_batch_predictions_increase_with_experience(result, parsed):
    assert_one_result_per_request(result, parsed)
    predicted = result.set_index("request_id").predicted
    years = parsed.years_field_experience
    assert predicted[years >= 15].mean() >= 1.1 * predicted[years <= 3].mean()


@runs_query(serving.model_roundtrip, SMALL_TREE_SETTINGS)
def test_model_round_trip_preserves_predictions(result, parsed):
    assert sorted(result.request_id) == sorted(parsed.index[parsed.error.isna()])
    assert (result.cluster_before == result.cluster_after).all()
    assert (result.predicted_before == result.predicted_after).all()


@runs_query(titles.kmeans_fit)
def test_centroids_are_means_of_assigned_responses(result, title_space):
    vocabulary, vectors = title_space
    weights = result.pivot(index="job_cluster", columns="term", values="weight")
    centroids = weights.reindex(columns=vocabulary).fillna(0).to_numpy()
    distances = sq_distances(vectors, centroids)
    totals = result.groupby("job_cluster").first()

    assert list(totals.index) == CLUSTERS
    for cluster_id, (size, cost) in enumerate(
        zip(totals.responses, totals.cost, strict=True)
    ):
        in_cluster = distances.argmin(axis=1) == cluster_id
        assert (size, cost) == (
            in_cluster.sum(),
            pytest.approx(distances[in_cluster, cluster_id].sum()),
        )
        assert (
            np.linalg.norm(vectors[in_cluster].mean(axis=0) - centroids[cluster_id])
            < 0.01
        )
    assert totals.cost.sum() <= 0.85 * single_cluster_cost(vectors)


@runs_query(titles.cluster_assign)
def test_responses_are_assigned_to_nearest_cluster(result, title_space):
    assert result.response_id.is_unique and len(result) == len(title_space[1])
    assert_converged(result)


@runs_query(training.assemble_features, tables="awkward_dir")
def test_assembled_features_list_active_one_hot_indices(outcome):
    sql = f"""WITH {ENCODED} SELECT id, list(x ORDER BY slot) AS encoded
                    FROM encoded SEMI JOIN split USING (id) GROUP BY id"""
    expected = {
        row["id"]: row["encoded"]
        for row in run_duckdb_sql(outcome.folder, sql).to_pylist()
    }
    assert outcome.rows.num_rows == len(expected)
    for row_id, _, _, *features in (row.values() for row in outcome.rows.to_pylist()):
        indicators = [slot in features[7:] for slot in range(7, len(expected[row_id]))]
        assert features[:7] + indicators == expected[row_id]


@runs_query(training.gbt_fit)
def test_gbt_beats_mean_baseline_on_train_and_validation(result, split):
    joined_df = result.merge(split, on=["id", "side"])
    assert len(joined_df) == len(split) and (joined_df.actual == joined_df.salary).all()
    assert joined_df.groupby(list(INPUTS), dropna=False).predicted.nunique().max() == 1
    for _, split_df in joined_df.groupby("side"):
        assert_beats_mean_baseline(split_df, split[split.side == "train"].salary.mean())


@runs_query(
    training.gbt_penalized_trees, replace(training.REGULARIZED_TREE_SETTINGS, trees=30)
)
def test_regularized_tree_nodes_match_gain_and_leaf_formulas(result, split):
    train_df = split[split.side == "train"]
    num_features = 7 + sum(train_df[name].nunique(dropna=False) for name in TEXT_INPUTS)
    shrunk_sum = result.residual_sum - result.residual_sum.clip(-110, 110)
    nodes = result.assign(
        score=shrunk_sum**2 / (result.n + 0.5), step=0.1 * shrunk_sum / (result.n + 0.5)
    )
    nodes = {(node.tree, node.node): node for node in nodes.itertuples()}
    feature_subsets = [frozenset(nodes[tree, 1].offered) for tree in range(1, 31)]
    assert len(set(feature_subsets)) == 30 and set(map(len, feature_subsets)) == {
        math.floor(0.75 * num_features)
    }
    for (tree, node_id), node in nodes.items():
        if node.feature_name is None:
            assert (
                node.leaf_value == pytest.approx(node.step)
                and (tree, 2 * node_id) not in nodes
            )
            continue
        left = nodes[tree, 2 * node_id]
        right = nodes[tree, 2 * node_id + 1]
        assert node.n == left.n + right.n and min(left.n, right.n) >= 5
        assert node.residual_sum == pytest.approx(
            left.residual_sum + right.residual_sum
        )
        assert 5 <= node.gain == pytest.approx(left.score + right.score - node.score)
        assert node.feature_name in feature_subsets[tree - 1]


@runs_query(training.gbt_early_stop)
def test_early_stopping_history(result):
    best_idx = result.holdout_mae.idxmin()
    assert (
        list(result.boost_round) == list(range(1, best_idx + 52)) and len(result) < 1000
    )
    assert list(result.index[result.is_best]) == [best_idx]
    assert result.fit_mae.iloc[-1] < result.fit_mae[best_idx]
    assert (
        result.holdout_mae[best_idx]
        <= 0.7 * result.holdout_mae[0]
        < 0.7 * result.baseline_mae[0]
    )


@pytest.fixture(scope="module")
def other_validation_pay_dir(sample_dir, tmp_path_factory):
    validation = run_duckdb_sql(
        sample_dir, f"WITH {SPLIT} SELECT id FROM split WHERE side = 'validation'"
    )
    ids = set(validation["id"].to_pylist())
    features = pq.read_table(f"{sample_dir}/feature_rows.parquet")
    modified_rows = [
        {**row, "salary": 1e9} if row["id"] in ids else row
        for row in features.to_pylist()
    ]
    return write_dataset(
        tmp_path_factory.mktemp("changed"), {"feature_rows": modified_rows}
    )


@pytest.mark.parametrize(
    ("query", "budgets"),
    [
        (training.gbt_fit, [SMALL_TREE_SETTINGS]),
    ],
)
def test_validation_labels_do_not_leak_into_training(
    spark, sample_dir, other_validation_pay_dir, query, budgets
):
    data_dirs = sample_dir, other_validation_pay_dir
    assert_same_rows(
        *(
            query(spark, data_dir, *budgets).drop("actual", "diff")
            for data_dir in data_dirs
        )
    )


def test_splits_and_metrics_are_persisted(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        training, "new_workspace", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    ids_by_split = (
        training.train_val_split(spark, sample_dir).toPandas().groupby("side").id
    )
    for split_name, ids in ids_by_split:
        assert sorted(
            pd.read_parquet(tmp_path / "train_val_split" / split_name).id
        ) == sorted(ids)

    baseline_df = training.baseline_model(spark, sample_dir).toPandas()
    metrics = json.loads((tmp_path / "baseline_model" / "metrics.json").read_text())
    assert metrics["mae"] == pytest.approx(
        (baseline_df.actual - baseline_df.predicted).abs().mean()
    )

    cv_df = training.cross_validate(spark, sample_dir, SMALL_TREE_SETTINGS).toPandas()
    mae_by_fold = (cv_df.actual - cv_df.predicted).abs().groupby(cv_df.fold).mean()
    metrics = pd.read_parquet(tmp_path / "cross_validate").sort_values("fold")
    assert list(metrics.mae) == pytest.approx(list(mae_by_fold))


@runs_query(training.train_with_title_stats, replace(SMALL_TREE_SETTINGS, trees=60))
def test_title_salary_stats_reduce_holdout_mae(result):
    assert (
        result.id.is_unique
        and (result.job_salary_mean.isna() == (result.support == 0)).all()
    )
    assert (result.job_salary_std.isna() == (result.support < 2)).all()
    mae = (
        (result[["plain_predicted", "predicted"]].T - result.actual).abs().mean(axis=1)
    )
    assert mae.predicted < mae.plain_predicted


@runs_query(training.backtest_by_date, SMALL_TREE_SETTINGS)
def test_backtest_applies_training_bounds_to_test_period(outcome, result):
    dated = run_duckdb_sql(
        outcome.folder, cleaning_sql.CONVERT_AT_RESPONSE_DATE
    ).sort_by("response_id")
    converted = run_duckdb_sql(outcome.folder, cleaning_sql.CLEAN_SURVEY).sort_by("id")
    df = dated.to_pandas().assign(pay=converted["salary_usd"].to_numpy())
    df = df.dropna(subset=["response_date", "pay"]).set_index("response_id")
    is_test = df.response_date >= date(2025, 1, 1)
    in_range = df.pay.between(
        *df.pay[~is_test].quantile([0.02, 0.98]), inclusive="neither"
    )
    assert (
        result.set_index("response_id").in_range.to_dict()
        == in_range[is_test].to_dict()
    )
    assert result.baseline[0] == pytest.approx(df.pay[in_range & ~is_test].mean())
    assert_beats_mean_baseline(result[result.in_range], result.baseline[0])


@runs_query(training.backtest_by_date, SMALL_TREE_SETTINGS, date(2000, 1, 1))
def test_backtest_without_training_data_is_empty(result):
    assert result.empty


@runs_query(training.cross_validate, SMALL_TREE_SETTINGS)
def test_cross_validation_beats_out_of_fold_mean(result, split):
    df = result.sort_values("id")
    assert list(df.id) == list(split.id)
    assert list(df.fold) == sorted(np.arange(len(split)) % 5)
    out_of_fold_means = {fold: df[df.fold != fold].actual.mean() for fold in range(5)}
    assert_beats_mean_baseline(df, df.fold.map(out_of_fold_means))


@runs_query(training.feature_importance)
def test_predictive_features_have_higher_importance(result, split):
    importance = result.set_index("column_name").importance
    assert sorted(importance.index) == sorted(INPUTS)
    assert set(result.validation_rows) == {(split.side == "validation").sum()}
    assert importance[["experience", "job_cluster"]].min() > max(0, importance.gender)
