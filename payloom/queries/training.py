"""Queries for data splitting, feature encoding, model training and evaluation."""

from datetime import date
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payloom.learning import validation
from payloom.learning.boosting import TrainingSet, labelled
from payloom.learning.encoding import (
    FeatureEncoder,
    lookup_one_hot_slots,
    build_slot_table,
)
from payloom.learning.pay_model import Featurizer
from payloom.learning.regressor import TITLE_INPUTS, Regressor
from payloom.learning.trees import TreeSettings
from payloom.learning.tuning import Holdout, SearchSettings, trial_table
from payloom.operators.groups import filter_by_support
from payloom.operators.metrics import regression_metrics, with_absolute_error
from payloom.operators.splits import (
    TRAIN,
    VALIDATION,
    split_train_val,
    stable_split_label,
    with_folds,
    with_train_val_split,
)
from payloom.plans import all_stages
from payloom.plans.backtest import run_backtest
from payloom.plans.training import run_training
from payloom.queries.dataset import Dataset
from payloom.schemas import INPUTS, LABEL, TEXT_INPUTS
from payloom.scratch import materialize, new_workspace
from payloom.session import run_concurrently, get_shuffle_partitions
from payloom.sources.files import write_json
from payloom.sources.tables import write_table

REGULARIZED_TREE_SETTINGS = TreeSettings(
    gamma=5.0, min_child_weight=5, reg_alpha=110.0, reg_lambda=0.5, colsample=0.75
)


def train_val_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign labelled rows to an exact 80/20 split and to one that is stable as data is added."""
    split_df = with_train_val_split(Dataset(spark, data_dir).labelled(), seed=seed)
    output_dir = new_workspace(spark, "train_val_split")
    for split_name, df in zip(
        (TRAIN, VALIDATION), split_train_val(split_df), strict=True
    ):
        write_table(df, f"{output_dir}/{split_name}")
    return split_df.select(
        "id", "side", stable_split_label(seed=seed).alias("stable_side")
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labelled rows in id order and assign each to one of five contiguous folds."""
    return with_folds(Dataset(spark, data_dir).labelled().select("id"))[0]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's one-hot slot per categorical feature, using the training categories."""
    features_df = Dataset(spark, data_dir).table("feature_rows")
    train_df, _ = split_train_val(with_train_val_split(labelled(features_df)))
    slots_df = write_table(
        build_slot_table(train_df.select(*TEXT_INPUTS)), new_workspace(spark, "one_hot")
    )
    return lookup_one_hot_slots(features_df, slots_df, TEXT_INPUTS, "id")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled rows as numeric features plus a one-hot slot per categorical feature."""
    split_df = Dataset(spark, data_dir).split()
    encoder = FeatureEncoder.fit(split_train_val(split_df)[0].select(*INPUTS))
    encoder.save(new_workspace(spark, "assemble_features"))
    return encoder.with_hot_slots(split_df).select(
        "id", "side", LABEL, *encoder.sparse_columns
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each encoded feature on the training set."""
    train_df, _ = split_train_val(Dataset(spark, data_dir).split())
    slots_df = write_table(
        build_slot_table(train_df.select(*INPUTS)), new_workspace(spark, "scaler_fit")
    )
    return slots_df.select("slot", "feature_name", "mean", "std")


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row as a feature vector standardised with training statistics."""
    split_df = Dataset(spark, data_dir).split()
    encoder = FeatureEncoder.fit(split_train_val(split_df)[0].select(*INPUTS))
    return encoder.with_scaled(split_df, "scaled").select("id", "side", "scaled")


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean of each validation row's experience band, as a baseline."""
    band_means_df = validation.band_means(
        *split_train_val(Dataset(spark, data_dir).split()), "experience"
    )
    predictions_df = band_means_df.select(
        "id", "experience", "support", col(LABEL).alias("actual"), "predicted"
    )
    metrics = regression_metrics(predictions_df).first().asDict()
    write_json(spark, f"{new_workspace(spark, 'baseline_model')}/metrics.json", metrics)
    return predictions_df


def gbt_fit(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score all labelled rows."""
    split_df = Dataset(spark, data_dir).split()
    regressor = Regressor.fit(split_train_val(split_df)[0], trees)
    regressor.save(spark, new_workspace(spark, "gbt_fit"))
    predictions_df = regressor.predict(
        split_df.repartition(get_shuffle_partitions(spark), "id")
    )
    return predictions_df.select("id", "side", col(LABEL).alias("actual"), "predicted")


def gbt_penalized_trees(
    spark: SparkSession, data_dir: str, trees: TreeSettings = REGULARIZED_TREE_SETTINGS
) -> DataFrame:
    """Fit trees with leaf regularisation and per-tree column sampling, and return their nodes."""
    train_df, val_df = split_train_val(Dataset(spark, data_dir).split())
    regressor = Regressor.fit(train_df, trees)
    output_dir = new_workspace(spark, "gbt_penalized_trees")
    regressor.save(spark, output_dir)
    _write_metrics(regressor.predict(val_df), "predicted", f"{output_dir}/metrics.json")
    return regressor.node_table()


def train_with_title_stats(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score validation rows of sufficiently frequent titles with and without title pay features."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_workspace(spark, "train_with_title_stats")
    trimmed_df = materialize(dataset.trimmed(numbered=True))
    _, features_df = Featurizer.fit_transform(
        trimmed_df, dataset.lookups(), keep=["title"]
    )
    supported_df = filter_by_support(
        materialize(labelled(features_df)), "title", LABEL
    ).drop("support")
    train_df, val_df = split_train_val(with_train_val_split(supported_df))
    fit_tasks = [
        lambda: Regressor.fit(train_df, trees),
        lambda: Regressor.fit(train_df, trees, title_pay=True),
    ]
    base_model, title_model = run_concurrently(spark, call, fit_tasks)
    title_model.save(spark, output_dir)
    predictions_df = materialize(
        Regressor.load(spark, output_dir).predict(
            base_model.predict(val_df, "plain_predicted")
        )
    )
    for prediction_col in ("plain_predicted", "predicted"):
        _write_metrics(
            predictions_df,
            prediction_col,
            f"{output_dir}/{prediction_col}_metrics.json",
        )
    actual = col(LABEL).alias("actual")
    return predictions_df.select(
        "id", "title", "support", *TITLE_INPUTS, actual, "plain_predicted", "predicted"
    )


def backtest_by_date(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    cut_off: date = date(2025, 1, 1),
) -> DataFrame:
    """Fit the pipeline on responses before ``cut_off`` and predict pay from that date onward."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_workspace(spark, "backtest_by_date")
    paths = dataset.path("survey_responses"), dataset.path("fx_rates"), output_dir
    return run_backtest(spark, *paths, cut_off, dataset.lookups(), trees=trees)


def gbt_early_stop(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    patience: int = SearchSettings.patience,
) -> DataFrame:
    """Return the error per boosting round, until holdout early stopping or the tree limit."""
    train_df, _ = split_train_val(Dataset(spark, data_dir).split())
    return Holdout(train_df).error_table(trees, patience)


def param_search(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run a hyperparameter search and return one row per trial, with the best trial flagged."""
    holdout = Holdout(split_train_val(Dataset(spark, data_dir).split())[0])
    trials = holdout.search(trees, search, new_workspace(spark, "param_search"))
    return trial_table(spark, trials)


def cross_validate(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return out-of-fold predictions for all labelled rows."""
    predictions_df = materialize(
        validation.cross_validate(Dataset(spark, data_dir).labelled(), trees)
    )
    write_table(
        regression_metrics(predictions_df, ["fold"]),
        new_workspace(spark, "cross_validate"),
    )
    return predictions_df


def learning_curve(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Compute training and validation R-squared for ten training set sizes over five folds."""
    return validation.learning_curve(
        split_train_val(Dataset(spark, data_dir).split())[0], trees
    )


def feature_importance(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Compute permutation importance: the rise in validation error when a feature is shuffled."""
    train_df, val_df = split_train_val(Dataset(spark, data_dir).split())
    model = TrainingSet.of(train_df).fit(trees)
    return validation.permutation_importance(model, val_df, trees.seed)


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Tune and save a model, then return its validation predictions and absolute errors."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_workspace(spark, "train_evaluate")
    predictions_df = run_training(
        spark, dataset.path("feature_rows"), output_dir, trees, search
    ).predictions
    return with_absolute_error(predictions_df).select(
        "id", "actual", "predicted", "diff"
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run the pipeline from raw responses to a published model and return per-stage totals."""
    dataset = Dataset(spark, data_dir)
    config = all_stages.RunConfig(
        responses=dataset.path("survey_responses"),
        rates=dataset.path("fx_rates"),
        aliases=dataset.path("answer_aliases"),
        ordinals=dataset.path("answer_ordinals"),
        output=new_workspace(spark, "run_all_stages"),
        trees=trees,
        search=search,
    )
    return all_stages.run_all_stages(spark, config)


def _write_metrics(predictions_df: DataFrame, predicted: str, path: str) -> None:
    metrics_df = regression_metrics(
        predictions_df.select(LABEL, predicted).toDF("actual", "predicted")
    )
    write_json(predictions_df.sparkSession, path, metrics_df.first().asDict())
