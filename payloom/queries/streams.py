"""Queries that replay a full table through a streaming job and return the sink's final contents."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from payloom.learning.pay_model import ModelRegistry
from payloom.learning.recodes import RecodeSettings
from payloom.learning.trees import TreeSettings
from payloom.plans.upkeep import ConvertedStore, retrain
from payloom.queries.dataset import Dataset
from payloom.queries.serving import publish_model
from payloom.scratch import new_workspace
from payloom.session import run_concurrently
from payloom.sources.keyed_table import KeyedTable
from payloom.streaming import requests, responses
from payloom.streaming.feed import simulate_arrivals, replay


def clean_survey_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed responses, append them to the converted table and return that table."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "clean_survey_stream")
    table_path = f"{out_dir}/converted"
    replay(
        data.responses,
        out_dir,
        lambda feed: responses.start_cleaning(spark, feed, data.rates, table_path),
    )
    return spark.read.parquet(table_path)


def title_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and stddev of USD pay per title, upserted from streamed responses."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "title_stats_stream")
    table_path = f"{out_dir}/titles"
    replay(
        data.responses,
        out_dir,
        lambda feed: responses.start_title_statistics(
            spark, feed, data.rates, table_path
        ),
    )
    return KeyedTable(spark, table_path, ["title"]).read()


def top_industries_stream(
    spark: SparkSession, data_dir: str, top_n: int = RecodeSettings.industries
) -> DataFrame:
    """Return the latest published ranking of the ``top_n`` most frequent industries."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "top_industries_stream")
    table_path = f"{out_dir}/industries"
    replay(
        data.responses,
        out_dir,
        lambda feed: responses.start_top_industries(spark, feed, table_path, top_n),
    )
    return KeyedTable(spark, table_path, ["industry"]).read()


def quantile_bounds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published estimates of the outlier bounds and median of USD pay."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "quantile_bounds_stream")
    table_path = f"{out_dir}/quantiles"
    replay(
        data.responses,
        out_dir,
        lambda feed: responses.start_pay_quantiles(spark, feed, data.rates, table_path),
    )
    return KeyedTable(spark, table_path, ["pct"]).read()


def request_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct, invalid and defaulted scoring requests per hour."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "request_traffic_stream")
    requests_df = data.table("score_requests")
    table_path = f"{out_dir}/hours"
    replay(
        requests_df,
        out_dir,
        lambda feed: requests.start_traffic_counts(spark, feed, table_path),
    )
    return KeyedTable(spark, table_path, ["sent_day", "sent_hour"]).read()


def score_stream(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score streamed requests and return one prediction or error per request."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "score_stream")
    models_dir = f"{out_dir}/models"
    scores_dir = f"{out_dir}/scores"
    quarantine_dir = f"{out_dir}/quarantine"
    publish_model(data, models_dir, trees)
    replay(
        data.table("score_requests"),
        out_dir,
        lambda feed: requests.start_scoring(
            spark, feed, models_dir, scores_dir, quarantine_dir, version=1
        ),
    )
    return spark.read.parquet(scores_dir).select("request_id", "error", "predicted")


def score_stream_model_swap(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Hot-swap the model mid-stream and return each request's result and model version.

    The stream is never restarted. While it scores the first delivery, the edits are merged and a
    second model version is fitted. That version is published once the delivery has been scored,
    and the stream loads it for its next micro-batch.
    """
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "score_stream_model_swap")
    models_dir = f"{out_dir}/models"
    scores_dir = f"{out_dir}/scores"
    quarantine_dir = f"{out_dir}/quarantine"
    store = ConvertedStore(spark, f"{out_dir}/converted")
    registry = ModelRegistry(spark, models_dir)
    lookups = data.lookups()
    deliveries = simulate_arrivals(
        data.table("score_requests"), out_dir, interval="200 milliseconds"
    )

    def publish_initial_model() -> None:
        store.load(data.responses, data.rates)
        retrain(store, registry, lookups, trees=trees)

    _, feed = run_concurrently(
        spark, call, [publish_initial_model, partial(next, deliveries)]
    )
    stream = requests.start_scoring(spark, feed, models_dir, scores_dir, quarantine_dir)
    try:
        store.merge(data.table("response_edits"))
        await_scores = partial(feed.await_drained, spark, stream)
        retrain(store, registry, lookups, trees=trees, await_release=await_scores)
        # If the edits changed nothing, retrain skips fitting and never calls await_release.
        await_scores()
        for feed in deliveries:
            feed.await_drained(spark, stream)
    finally:
        stream.stop()
    scores_df = spark.read.parquet(scores_dir)
    return scores_df.select(
        "request_id", "batch", "model_version", "error", "predicted"
    )
