"""Data drift reports that compare scoring requests with the model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from payloom.answers import AnswerLookups, normalize_industry
from payloom.operators.lookup import LookupTable
from payloom.operators.reshape import melt
from payloom.scratch import materialize, materialize_with_metrics

MONITORED_FIELDS = ("age", "gender", "industry", "country")


def find_unseen_categories(
    requests: DataFrame, features: DataFrame, lookups: AnswerLookups
) -> DataFrame:
    """Count the recoded values in valid requests that do not appear in the feature table."""
    counts, metrics = materialize_with_metrics(
        melt(requests, _build_recoded_columns(lookups), ["request_id"], "answer")
        .groupBy("column_name", "answer")
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        ),
        count=F.sum("requests"),
    )
    total_requests = (metrics["count"] or 0) // len(MONITORED_FIELDS)
    seen_df = melt(features, MONITORED_FIELDS, value="answer").distinct()
    unseen_df = counts.dropna(subset="answer").join(
        seen_df, ["column_name", "answer"], "left_anti"
    )
    return unseen_df.withColumn("share", try_divide("requests", lit(total_requests)))


def compute_drift(
    requests: DataFrame, features: DataFrame, lookups: AnswerLookups
) -> DataFrame:
    """Compute total variation distance between valid requests and features, per day and field.

    The distance is 1 minus the overlap of the two distributions. Only categories seen on a given
    day contribute to the overlap, which avoids a cross join of days and training categories.
    """
    # Use a struct as a null-safe join key, since missing values count as their own category.
    category = struct("column_name", "value").alias("category")
    group_cols = ["sent_day", "column_name"]
    dated_requests = requests.withColumn("sent_day", to_date("sent_at"))
    request_counts = materialize(
        melt(dated_requests, _build_recoded_columns(lookups), ["sent_day"])
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("asked"))
        .select(*group_cols, category, "asked")
    )
    daily_totals = LookupTable.of(
        request_counts.groupBy(*group_cols).agg(F.sum("asked").alias("requests")),
        *group_cols
    )
    training_counts = (
        melt(features, MONITORED_FIELDS).groupBy("column_name", "value").count()
    )
    share = (col("count") / max(features.count(), 1)).alias("trained_share")
    training_shares = LookupTable.of(
        training_counts.select(category, share), "category"
    )

    overlap = least(col("asked") / col("requests"), zeroifnull("trained_share"))
    return (
        training_shares.join(daily_totals.join(request_counts))
        .groupBy(*group_cols, "requests")
        .agg(greatest(1 - F.sum(overlap), lit(0.0)).alias("drift"))
    )


def _build_recoded_columns(lookups: AnswerLookups) -> dict[str, Column]:
    recoded = {
        name: lookups.alias(name, col(name)) for name in ("age", "gender", "country")
    }
    return {**recoded, "industry": normalize_industry(col("industry"))}
