"""Streaming queries that maintain tables and statistics as responses arrive.

Running aggregates live in Spark's state store, which rolls back together with the source offsets.
Sinks receive totals, never increments, so replaying a micro-batch after a restart is idempotent.
No watermark is set, because responses must be counted however late they arrive.
Exchange rates are pinned when a stream first starts, for the lifetime of its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lit,
    percentile_approx,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from payloom.analysis.pay import PAY_STATISTIC_NAMES, add_clean_title
from payloom.answers import normalize_industry
from payloom.learning.recodes import RecodeSettings
from payloom.operators.currency import RateSnapshot
from payloom.operators.groups import LOW_SUPPORT_THRESHOLD, compute_target_statistics
from payloom.plans.cleaning import clean_responses
from payloom.schemas import RESPONSES
from payloom.sources.keyed_table import KeyedTable
from payloom.sources.tables import create_small_df
from payloom.streaming.feed import Feed


def start_cleaning(
    spark: SparkSession, source: Feed, rates: RateSnapshot, output_path: str
) -> StreamingQuery:
    """Append cleaned, currency-converted responses to a Parquet table, exactly once."""
    converted_df = _read_converted_stream(spark, source, rates)
    return source.start(
        converted_df.writeStream.format("parquet").option("path", output_path)
    )


def start_title_statistics(
    spark: SparkSession, source: Feed, rates: RateSnapshot, output_path: str
) -> StreamingQuery:
    """Upsert pay statistics for the titles updated in each batch, skipping low-support titles."""
    salaries_df = add_clean_title(_read_converted_stream(spark, source, rates))
    statistics_df = compute_target_statistics(salaries_df, "title", "salary_usd")

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(updates_df.sparkSession, output_path, ["title"])
        supported_df = updates_df.where(col("support") > LOW_SUPPORT_THRESHOLD)
        table.upsert(
            supported_df.withColumnsRenamed(PAY_STATISTIC_NAMES), batch=batch_id
        )

    return source.start(
        statistics_df.writeStream.outputMode("update").foreachBatch(write_batch)
    )


def start_top_industries(
    spark: SparkSession,
    source: Feed,
    output_path: str,
    top_n: int = RecodeSettings.industries,
) -> StreamingQuery:
    """Write the ``top_n`` most frequent industries, with exact counts, after each batch.

    Counts only increase, so the new top N can be computed from the previous top N and the
    industries updated in the batch. The long tail stays in the state store and is not read.
    """
    industries_df = source.read(spark, RESPONSES).select(
        normalize_industry(col("industry")).alias("industry")
    )
    counts_df = (
        industries_df.dropna().groupBy("industry").agg(count("*").alias("responses"))
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(updates_df.sparkSession, output_path, ["industry"])
        if table.properties().get("count", top_n) < top_n:
            raise ValueError(
                "A longer list needs a new checkpoint and a new output location"
            )
        previous_rows = table.read().collect() if table.exists() else []
        candidates = {row.industry: row.responses for row in previous_rows}
        candidates.update(
            updates_df.orderBy(desc("responses"), "industry").limit(top_n).collect()
        )
        ranked = sorted(candidates.items(), key=lambda item: (-item[1], item[0]))[
            :top_n
        ]
        rows = [(*item, rank) for rank, item in enumerate(ranked, start=1)]
        schema = "industry string, responses bigint, industry_rank int"
        table.replace(
            create_small_df(spark, rows, schema).coalesce(1),
            batch=batch_id,
            count=top_n,
        )

    return source.start(
        counts_df.writeStream.outputMode("update").foreachBatch(write_batch)
    )


def start_pay_quantiles(
    spark: SparkSession,
    source: Feed,
    rates: RateSnapshot,
    output_path: str,
    percentiles: Sequence[int] = (2, 50, 98),
    accuracy: int = 10_000,
) -> StreamingQuery:
    """Write approximate USD pay percentiles after each batch. The state is one mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = _read_converted_stream(spark, source, rates).agg(
        count("salary_usd").alias("n"),
        percentile_approx("salary_usd", probabilities, accuracy).alias("estimates"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.select(
            "*", posexplode(lit(list(percentiles))).alias("index", "pct")
        )
        estimates_df = exploded_df.select(
            "pct", "n", get("estimates", "index").alias("estimate")
        )
        KeyedTable(batch_df.sparkSession, output_path, ["pct"]).replace(
            estimates_df, batch=batch_id
        )

    return source.start(
        summary_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    )


def _read_converted_stream(
    spark: SparkSession, source: Feed, rates: RateSnapshot
) -> DataFrame:
    pinned_rates = RateSnapshot.from_document(
        source.pinned(spark, "rates", rates.as_document)
    )
    return clean_responses(source.read(spark, RESPONSES), pinned_rates)
