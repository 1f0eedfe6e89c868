"""Error analysis queries for stored model runs."""

from pyspark.sql import DataFrame, SparkSession

from payloom.analysis import errors
from payloom.operators import metrics
from payloom.plans.training import run_residual_join
from payloom.queries.dataset import Dataset
from payloom.scratch import new_workspace


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error and R-squared of each run."""
    predictions_df = errors.deduplicate_predictions(
        Dataset(spark, data_dir).table("past_predictions")
    )
    return metrics.regression_metrics(predictions_df, ["run_name"])


def residual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored prediction to its input features and add its absolute error."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "residual_join")
    return run_residual_join(
        spark, dataset.path("past_predictions"), dataset.path("feature_rows"), workspace
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error and bias for every value of every feature."""
    dataset = Dataset(spark, data_dir)
    return errors.compute_error_by_segment(
        dataset.table("past_predictions"), dataset.table("feature_rows")
    )


def error_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted and actual salaries by prediction decile."""
    return errors.compute_error_by_decile(
        Dataset(spark, data_dir).table("past_predictions")
    )


def worst_residuals(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the ``count`` largest residuals per run and country."""
    dataset = Dataset(spark, data_dir)
    return errors.get_largest_residuals(
        dataset.table("past_predictions"), dataset.table("feature_rows"), count
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on their shared holdout rows."""
    return errors.compare_runs(Dataset(spark, data_dir).table("past_predictions"))
