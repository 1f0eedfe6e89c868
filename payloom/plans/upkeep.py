"""Idempotent steps that keep the converted table, the model and the scores up to date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from payloom.answers import AnswerLookups
from payloom.learning.pay_model import FeatureSettings, ModelRegistry, PayModel
from payloom.learning.trees import TreeSettings
from payloom.operators.currency import RateSnapshot
from payloom.operators.trimming import Limits, trim
from payloom.plans.cleaning import (
    QUESTION_COLUMN_MAP,
    convert_responses,
    has_named_currency,
    with_usd_salary,
)
from payloom.scratch import materialize_with_metrics
from payloom.sources.files import fingerprint
from payloom.sources.keyed_table import KeyedTable
from payloom.sources.versions import Version

_VERSION_COLUMNS = ("response_id", "edit_id", "edited_at")


class ConvertedStore:
    """The converted table keyed by ``response_id``, supporting edits and exchange rate updates.

    Each row records the edit it came from. A response whose latest version has the "Other" currency
    is kept as a tombstone, hidden from reads, so that a late-arriving older edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["response_id"])

    def load(self, responses: DataFrame, rates: RateSnapshot) -> None:
        """Overwrite the table with the given responses, converted at the given rates."""
        initial_df = responses.withColumns(
            {
                "edit_id": lit(None).cast("bigint"),
                "edited_at": lit(None).cast("timestamp_ntz"),
            }
        )
        self.table.replace(
            convert_responses(initial_df, rates, _VERSION_COLUMNS),
            **rates.as_document()
        )

    def read(self) -> DataFrame:
        """Return the latest version of each response, excluding those with the "Other" currency."""
        return self.table.read().where(has_named_currency()).drop("edited_at")

    def rates(self) -> RateSnapshot:
        """Return the rate snapshot that all stored rows are currently converted at."""
        return RateSnapshot.from_document(
            self.table.versions.require().note["properties"]
        )

    def merge(self, edits_df: DataFrame) -> int:
        """Upsert edits, which may be out of order or duplicated; return the changed row count."""
        edit_version = struct("edited_at", "edit_id")
        latest_edits_df = edits_df.groupBy("response_id").agg(
            max_by(struct(*_VERSION_COLUMNS, *QUESTION_COLUMN_MAP), edit_version).alias(
                "edit"
            )
        )
        applied_df = self.table.read().where(isnotnull("edit_id"))
        new_edits_df = (
            latest_edits_df.select("edit.*")
            .join(
                applied_df.select("response_id", edit_version.alias("applied")),
                "response_id",
                "left",
            )
            .where(isnull("applied") | (edit_version > col("applied")))
        )
        changes_df, metrics = materialize_with_metrics(
            convert_responses(new_edits_df, self.rates(), _VERSION_COLUMNS),
            count=count("*"),
        )
        if metrics["count"]:
            self.table.upsert(changes_df)
        return metrics["count"]

    def reprice(self, rates: RateSnapshot) -> DataFrame:
        """Apply new rates, upserting only the affected rows, and return the USD salary changes."""
        previous_cols = {
            "old_usd": col("salary_usd"),
            "old_currency": col("new_currency"),
        }
        is_same_salary = col("salary_usd").eqNullSafe(col("old_usd"))
        is_unchanged = is_same_salary & (col("new_currency") == col("old_currency"))
        changed_df = with_usd_salary(
            self.table.read().withColumns(previous_cols), rates
        ).where(~is_unchanged)
        if rates != self.rates():
            self.table.upsert(changed_df, **rates.as_document())
        return changed_df.where(~is_same_salary).select(
            "response_id",
            "currency",
            "salary",
            "old_usd",
            col("salary_usd").alias("new_usd"),
        )


def retrain(
    store: ConvertedStore,
    registry: ModelRegistry,
    lookups: AnswerLookups = AnswerLookups(),
    limits: Limits = Limits(),
    features: FeatureSettings = FeatureSettings(),
    trees: TreeSettings = TreeSettings(),
    occasion: str = "",
    await_release: Callable[[], None] | None = None,
) -> Version:
    """Refit every model stage on the store's data and publish the model.

    Training is skipped if the latest model has the same source, settings and ``occasion``, so a job
    that stopped after publishing can resume from there. Publishing blocks until ``await_release``
    returns, so the new model can be trained while the previous one is still in use.
    """
    metadata = {
        "source": store.table.versions.require().path,
        "settings": fingerprint([lookups, limits, features, trees]),
        "occasion": occasion,
    }
    latest = registry.versions.latest()
    if latest is not None and latest.note == metadata:
        return latest
    model = PayModel.fit(
        trim(store.read(), "salary_usd", limits), lookups, features, trees
    )
    if await_release is not None:
        await_release()
    return registry.publish(model, **metadata)


class ScoreStore:
    """A table of the latest and previous prediction for each request."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["request_id"])

    def read(self) -> DataFrame:
        """Return ``model_version``, ``previous_predicted`` and ``predicted`` per ``request_id``."""
        return self.table.read()

    def rescore(self, requests: DataFrame, registry: ModelRegistry) -> int:
        """Score the valid requests not yet scored by the latest model and return their count."""
        version = registry.versions.require().number
        if self.table.exists():
            existing_df = self.read().select(
                "request_id",
                "model_version",
                col("predicted").alias("previous_predicted"),
            )
            needs_scoring = zeroifnull("model_version") < version
            pending_df = requests.join(existing_df, "request_id", "left").where(
                needs_scoring
            )
        else:
            pending_df = requests.withColumn(
                "previous_predicted", lit(None).cast("double")
            )
        pending_df, metrics = materialize_with_metrics(
            pending_df.drop("payload"), count=count("*")
        )
        if metrics["count"] or not self.table.exists():
            scores_df = registry.load(version).score(
                pending_df, keep=["previous_predicted"]
            )
            self.table.upsert(
                scores_df.select(
                    "request_id",
                    lit(version).alias("model_version"),
                    "previous_predicted",
                    "predicted",
                )
            )
        return metrics["count"]
