"""Backtesting: fit the full pipeline on earlier responses and evaluate it by month on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, date_from_unix_date, lit, trunc, unix_date

from payloom.answers import AnswerLookups
from payloom.functions.dates import form_day
from payloom.learning.pay_model import UNREAD_COLUMNS, FeatureSettings, PayModel
from payloom.learning.trees import TreeSettings
from payloom.operators.metrics import regression_metrics
from payloom.operators.trimming import Limits, exact_bounds
from payloom.plans.cleaning import clean_responses, load_current_rates
from payloom.schemas import RESPONSES
from payloom.scratch import materialize_to_parquet
from payloom.sources.tables import read_table, write_table


def run_backtest(
    spark: SparkSession,
    responses_path: str,
    rates_path: str,
    output_path: str,
    cutoff_date: date,
    lookups: AnswerLookups = AnswerLookups(),
    limits: Limits = Limits(),
    features: FeatureSettings = FeatureSettings(),
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train on responses before ``cutoff_date`` and predict salaries for those on or after it.

    Writes two tables under ``output_path``. ``predictions`` includes whether each response passes
    the training period's trim (``in_range``) and the mean training salary (``baseline``).
    ``metrics`` holds monthly metrics for in-range responses. Undated responses are excluded, and
    an empty training set produces no predictions.
    """
    # Store dates as epoch days, since Spark may refuse to write very early dates to Parquet.
    dated_df = read_table(spark, responses_path, RESPONSES).withColumn(
        "day", unix_date(form_day(col("submitted")))
    )
    cleaned_df = clean_responses(
        dated_df, load_current_rates(spark, rates_path), ["response_id", "day"]
    )
    converted_df = materialize_to_parquet(
        cleaned_df.drop(*UNREAD_COLUMNS), "responses"
    ).withColumn("day", date_from_unix_date("day"))
    salary_usd = col("salary_usd")
    history_df = converted_df.where(col("day") < cutoff_date)
    bounds = exact_bounds(history_df, "salary_usd", limits)
    train_df = history_df.where(bounds.keeps(salary_usd))
    baseline = train_df.agg(avg(salary_usd)).first()[0]

    test_df = converted_df.where((col("day") >= cutoff_date) & salary_usd.isNotNull())
    if baseline is None:
        scored_df = test_df.withColumn("predicted", salary_usd).where(lit(False))
    else:
        model = PayModel.fit(train_df, lookups, features, trees, is_stored=True)
        scored_df = model.estimate(test_df, keep=["response_id", "day", "salary_usd"])
    predictions_df = write_table(
        scored_df.select(
            "response_id",
            trunc("day", "month").alias("response_month"),
            bounds.keeps(salary_usd).alias("in_range"),
            salary_usd.alias("actual"),
            lit(baseline).cast("double").alias("baseline"),
            "predicted",
        ),
        f"{output_path}/predictions",
    )
    monthly_metrics_df = regression_metrics(
        predictions_df.where("in_range"), ["response_month"]
    )
    write_table(monthly_metrics_df, f"{output_path}/metrics")
    return predictions_df
