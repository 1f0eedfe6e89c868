"""Queries for parsing, recoding, scoring and monitoring pay prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from payloom.analysis import traffic
from payloom.learning.pay_model import ModelRegistry, PayModel
from payloom.learning.recodes import Recoder
from payloom.learning.trees import TreeSettings
from payloom.operators.requests import REQUEST_FIELDS, parse_valid_requests
from payloom.plans.scoring import run_request_parsing, run_scoring
from payloom.plans.upkeep import ConvertedStore, ScoreStore, retrain
from payloom.queries.dataset import Dataset
from payloom.schemas import NUMERIC_INPUTS
from payloom.scratch import materialize, new_workspace


def publish_model(data: Dataset, models: str, trees: TreeSettings) -> PayModel:
    """Fit the pay model on all trimmed responses and publish it to the registry at ``models``."""
    model = PayModel.fit(data.trimmed(), data.lookups(), trees=trees)
    ModelRegistry(data.spark, models).publish(model)
    return model


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's typed fields with defaults applied, or its validation error."""
    requests_path = Dataset(spark, data_dir).path("score_requests")
    parsed_df = run_request_parsing(
        spark, requests_path, new_workspace(spark, "request_parse")
    )
    return parsed_df.select("request_id", "error", *REQUEST_FIELDS)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform valid requests with a recoder fitted on the trimmed responses."""
    data = Dataset(spark, data_dir)
    recoder = Recoder.fit(data.trimmed(), data.lookups(ordinals=False))
    recoded_df = recoder.transform_requests(
        parse_valid_requests(data.table("score_requests"))
    )
    return recoded_df.select(
        "request_id", "age", "country", "industry", "gender", "title", *NUMERIC_INPUTS
    )


def request_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request categories absent from the feature table, which the model cannot distinguish."""
    data = Dataset(spark, data_dir)
    requests = parse_valid_requests(data.table("score_requests"))
    return traffic.find_unseen_categories(
        requests, data.table("feature_rows"), data.lookups(ordinals=False)
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution drift of each request field against the feature table."""
    data = Dataset(spark, data_dir)
    requests = parse_valid_requests(data.table("score_requests"))
    return traffic.compute_drift(
        requests, data.table("feature_rows"), data.lookups(ordinals=False)
    )


def score_batch(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return a pay prediction or an error for each request, using a saved and reloaded model."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "score_batch")
    publish_model(data, f"{out_dir}/models", trees)
    requests_path = data.path("score_requests")
    return run_scoring(
        spark,
        f"{out_dir}/models",
        requests_path,
        f"{out_dir}/scores",
        f"{out_dir}/quarantine",
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return each valid request's cluster and prediction before and after reloading the model."""
    data = Dataset(spark, data_dir)
    models_dir = new_workspace(spark, "model_roundtrip")
    fitted_model = publish_model(data, models_dir, trees)
    requests = materialize(
        parse_valid_requests(data.table("score_requests")).drop("payload")
    )

    def predict(model: PayModel, suffix: str) -> DataFrame:
        scores_df = model.score(requests).select(
            "request_id", "job_cluster", "predicted"
        )
        return scores_df.toDF("request_id", f"cluster_{suffix}", f"predicted_{suffix}")

    before_df = predict(fitted_model, "before")
    after_df = predict(ModelRegistry(spark, models_dir).load(), "after")
    return before_df.join(after_df, "request_id").select(
        "request_id",
        "cluster_before",
        "cluster_after",
        "predicted_before",
        "predicted_after",
    )


def retrain_and_rescore(
    spark: SparkSession, data_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the stored scores after merging response edits, retraining and rescoring."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "retrain_and_rescore")
    store = ConvertedStore(spark, f"{out_dir}/converted")
    score_store = ScoreStore(spark, f"{out_dir}/scores")
    registry = ModelRegistry(spark, f"{out_dir}/models")
    lookups = data.lookups()
    requests = materialize(
        parse_valid_requests(data.table("score_requests")).drop("payload")
    )

    store.load(data.responses, data.rates)
    retrain(store, registry, lookups, trees=trees)
    score_store.rescore(requests, registry)

    store.merge(data.table("response_edits"))
    retrain(store, registry, lookups, trees=trees, occasion="edits merged")
    score_store.rescore(requests, registry)
    return score_store.read()
