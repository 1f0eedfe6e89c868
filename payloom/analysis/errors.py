"""Error analysis of stored predictions (columns ``run_name``, ``id``, ``predicted``, ``actual``)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, isnull, lit

from payloom.functions.numbers import ntile_from_position
from payloom.functions.text import to_label
from payloom.operators.metrics import error_aggregates, with_absolute_error
from payloom.operators.ranking import top_n_per_group, with_running_total
from payloom.operators.reshape import melt
from payloom.schemas import INPUTS

DECILES = 10


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions by run and ID, and add the absolute error as ``diff``."""
    return with_absolute_error(predictions).dropDuplicates(["run_name", "id"])


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated predictions whose predicted and actual values are both finite."""
    valid_df = with_absolute_error(predictions).dropna(subset=["predicted", "actual"])
    return valid_df.dropDuplicates(["run_name", "id"])


def compute_residuals(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Join each prediction and its error to its input features, dropping unmatched IDs."""
    joined_df = deduplicate_predictions(predictions).join(features, "id")
    return joined_df.select("run_name", "id", "predicted", "actual", "diff", *INPUTS)


def count_unmatched_predictions(
    predictions: DataFrame, features: DataFrame
) -> DataFrame:
    """Count each run's distinct ``predictions`` and those with no feature row (``unmatched``)."""
    feature_ids = features.select("id", lit(True).alias("known"))
    return (
        predictions.select("run_name", "id")
        .distinct()
        .join(feature_ids, "id", "left")
        .groupBy("run_name")
        .agg(
            count("*").alias("predictions"),
            count_if(isnull("known")).alias("unmatched"),
        )
    )


def compute_error_by_segment(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each run's error and bias for every value of each input feature."""
    joined_df = get_valid_predictions(predictions).join(features, "id")
    segments = {name: to_label(col(name)) for name in INPUTS}
    melted_df = melt(
        joined_df, segments, ["run_name", "actual", "predicted", "diff"], "segment"
    )
    return melted_df.groupBy("run_name", "column_name", "segment").agg(
        *error_aggregates()
    )


def compute_error_by_decile(predictions: DataFrame) -> DataFrame:
    """Compute each run's calibration: mean predicted vs. actual pay per prediction decile."""
    ranked_df = with_running_total(
        get_valid_predictions(predictions), ["predicted", "id"], ["run_name"]
    )
    decile = ntile_from_position(col("before"), col("total"), DECILES) + 1
    summary = ranked_df.groupBy("run_name", decile.alias("decile")).agg(
        *error_aggregates()
    )
    return summary.select(
        "run_name", "decile", "n", "mean_predicted", "mean_actual", "mae"
    )


def get_largest_residuals(
    predictions: DataFrame, features: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` predictions with the largest absolute error per run and country."""
    joined_df = get_valid_predictions(predictions).join(features, "id")
    group_cols = ["run_name", "country"]
    return top_n_per_group(
        joined_df, group_cols, [desc("diff"), "id"], top_n, "diff_rank"
    ).select(
        *group_cols,
        "diff_rank",
        "id",
        "job_cluster",
        "experience",
        "actual",
        "predicted",
        "diff"
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compare MAE and win counts for each pair of runs on the IDs that both scored.

    Each ID has one row per run, so the self-join fan-out depends on the number of runs, not on
    table size. Joined rows are partially aggregated within the join task and never shuffled.
    """
    errors = get_valid_predictions(predictions).select("id", "run_name", "diff")
    first_error = col("first_error")
    second_error = col("second_error")
    return (
        errors.toDF("id", "first_run", "first_error")
        .join(errors.toDF("id", "second_run", "second_error"), "id")
        .where(col("first_run") < col("second_run"))
        .groupBy("first_run", "second_run")
        .agg(
            count("*").alias("n"),
            avg(first_error).alias("first_mae"),
            avg(second_error).alias("second_mae"),
            count_if(first_error < second_error).alias("first_wins"),
            count_if(second_error < first_error).alias("second_wins"),
        )
    )
