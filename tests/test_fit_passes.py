"""Tests that fitting avoids unnecessary scans, cleaning and shuffles of the responses."""

from pyspark.sql.functions import col, spark_partition_id
from payloom.operators import lookup
from payloom.schemas import CONVERTED


def test_rows_with_hot_keys_are_not_shuffled(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(lookup, "_MOST_FREQUENT_KEYS", 10)
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id", "nullif(if(id % 5 > 0, -1, id), 5) AS key"
    )
    key_counts_df = df.where("id != 10").groupBy("key").count()
    lookup_table = lookup.LookupTable.of(
        key_counts_df.withColumn("twice", col("key") * 2), "key"
    )
    joined_df = lookup_table.join_counted(df, "count")
    assert (
        joined_df.orderBy("id").collect()
        == lookup_table.join(df).drop("count").orderBy("id").collect()
    )
    rows = joined_df.select("key", "id", spark_partition_id()).collect()
    assert all(
        partition_id == row_id // 100 for key, row_id, partition_id in rows if key == -1
    )
