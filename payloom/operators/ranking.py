"""Row indices, running totals and top-N rows, without sending a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)

from payloom.functions.literals import collection_literal
from payloom.scratch import materialize_with_metrics
from payloom.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def with_row_index(
    df: DataFrame, key_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based index ordered by a unique, non-null numeric key; also return the row count.

    Two passes over the key column split it into ranges of similar size and count each range. The
    index is the range's offset plus the row's position within it, which takes one shuffle and no
    materialization.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    boundaries = df.approxQuantile(
        key_col, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(boundaries) or {0.0}), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol="_range"
    ).transform(df)
    bucketed_df = bucketed_df.withColumn("_range", col("_range").cast("int"))

    range_sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(len(splits))), initial=0)
    )
    local_index = F.row_number().over(Window.partitionBy("_range").orderBy(key_col)) - 1
    global_index = (
        collection_literal(offsets, "array<bigint>")[col("_range")] + local_index
    )
    return bucketed_df.withColumn(output_col, global_index).drop("_range"), offsets[-1]


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``before``, the summed weight of preceding rows in the group, and the group ``total``.

    Without ``weight`` every row counts as 1, which makes ``before`` a 0-based position. The
    ordering must have no ties within a group, and weights must be non-null and non-negative.

    Rows are range-partitioned, so a large group spans many ranges and each window covers only one.
    Range boundaries are sampled, so the data is materialized to keep both uses below consistent.
    """
    partitioned_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": struct(*group_cols) if group_cols else lit(0),
                "_range": spark_partition_id(),
                "_weight": col(weight) if weight else lit(1),
            }
        ),
        last_range=F.max("_range"),
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    preceding = _preceding_weight(range_window)
    total = _total_weight(range_window)
    if metrics["last_range"]:
        # Hash partitioning would assign several ranges to some tasks and leave others idle.
        repartitioned_df = partitioned_df.repartitionById(
            metrics["last_range"] + 1, "_range"
        )
        partitioned_df = repartitioned_df.join(
            broadcast(_compute_range_offsets(partitioned_df)),
            ["_group", "_range"],
            "left",
        )
        preceding = preceding + zeroifnull("_carry")
        total = coalesce("_total", total)
    return partitioned_df.select(
        *df.columns, preceding.alias("before"), total.alias("total")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the
    shuffle. For a larger ``n``, the same limit is first applied to hash buckets of each group.
    """

    def take_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).where(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df,
            *group_cols,
            pmod(F.hash(*df.columns), lit(get_shuffle_partitions(spark)))
        )
    return take_top_n(df, *group_cols)


def _compute_range_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Compute offsets and totals for groups spanning several ranges: at most two rows per range."""
    group_window = Window.partitionBy("_group").orderBy("_range")
    return (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {
                "_carry": _preceding_weight(group_window),
                "_total": _total_weight(group_window),
            }
        )
        .where(col("_total") != col("_weight"))
        .drop("_weight")
    )


def _preceding_weight(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(cumulative_window) - col("_weight")


def _total_weight(window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum("_weight").over(unbounded_window)
