"""Streaming jobs that score and monitor incoming requests.

A request may be redelivered at any time, so its id is kept in the state store indefinitely.
High-volume streams should use the RocksDB state store, as configured in ``payloom.session``.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    pmod,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from payloom.learning.pay_model import ModelRegistry
from payloom.operators.requests import (
    BAD_JSON,
    BAD_NUMBER,
    parse_requests,
    get_rejected_requests,
    drop_valid_payloads,
)
from payloom.schemas import REQUESTS
from payloom.scratch import new_workspace
from payloom.sources.keyed_table import KeyedTable
from payloom.sources.tables import write_table
from payloom.streaming.feed import Feed

_RETRY_SALT_BUCKETS = 256


def start_scoring(
    spark: SparkSession,
    feed: Feed,
    registry_path: str,
    output: str,
    quarantine_path: str,
    version: int | None = None,
) -> StreamingQuery:
    """Score each request once, using the given model version or else the latest available.

    The version is resolved per micro-batch and recorded before scoring, and each batch has its own
    output directory. Retries are therefore idempotent: a batch replayed after a restart overwrites
    its output with the same predictions, even if a newer model has since been published.
    """
    registry = ModelRegistry(spark, registry_path)
    load_model = lru_cache(maxsize=1)(registry.load)
    staging_dir = new_workspace(spark, "scoring")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        model_version = feed.pinned(
            spark,
            f"model-of-batch-{batch_id}",
            lambda: registry.versions.require(version).number,
        )
        # Adaptive query execution is disabled in the micro-batch's session, so score a staged copy.
        write_table(drop_valid_payloads(batch_df), staging_dir)
        requests_df = spark.read.schema(batch_df.schema).parquet(staging_dir)
        scores_df = (
            load_model(model_version)
            .score(requests_df)
            .withColumn("model_version", lit(model_version))
        )
        write_table(
            get_rejected_requests(requests_df), f"{quarantine_path}/batch={batch_id}"
        )
        write_table(scores_df, f"{output}/batch={batch_id}")

    return feed.start(
        _deduplicate_and_parse_requests(
            feed.read(spark, REQUESTS)
        ).writeStream.foreachBatch(score_batch)
    )


def start_traffic_counts(
    spark: SparkSession, feed: Feed, output: str
) -> StreamingQuery:
    """Upsert counts of deliveries and of distinct, invalid and defaulted requests per UTC hour."""
    deliveries_df = feed.read(spark, REQUESTS)
    deduplicated_df = _deduplicate_and_parse_requests(deliveries_df).select(
        "sent_at", "error", "defaulted", lit(True).alias("is_new")
    )
    counts_df = (
        deduplicated_df.unionByName(
            deliveries_df.select("sent_at"), allowMissingColumns=True
        )
        .groupBy(
            to_date("sent_at").alias("sent_day"), hour("sent_at").alias("sent_hour")
        )
        .agg(
            count_if(isnull("is_new")).alias("deliveries"),
            count("is_new").alias("requests"),
            count_if(col("error") == BAD_JSON).alias(BAD_JSON),
            count_if(col("error") == BAD_NUMBER).alias(BAD_NUMBER),
            count_if("defaulted").alias("defaulted"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, output, ["sent_day", "sent_hour"])
        table.upsert(batch_df, batch=batch_id)

    return feed.start(
        counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def _deduplicate_and_parse_requests(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by request id and parse the requests.

    Streaming deduplication happens only after the shuffle, so a retry storm for one request would
    skew a single task. To avoid this, rows are first deduplicated on the request id plus a salt
    derived from their file path and row index, which leaves at most one copy per salt bucket.
    """
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    salted_df = deliveries_df.withColumn(
        "_salt", pmod(position_hash, lit(_RETRY_SALT_BUCKETS))
    )
    return parse_requests(
        salted_df.dropDuplicates(["request_id", "_salt"]).drop("_salt")
    )
