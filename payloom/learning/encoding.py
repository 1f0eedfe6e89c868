"""One-hot encoding and standardisation, fitted on training rows only.

A slot is one position in the feature vector: numeric columns come first, then one indicator per
category of each text column, in code point order with null last. Slots are fitted with plain
aggregations because MLlib's indexer maps nulls and unseen values to the same slot and its scaler
uses the sample standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    ifnull,
    lit,
    nullifzero,
    size,
    sort_array,
    sqrt,
    struct,
)

from payloom.functions.literals import with_pushdown_barrier
from payloom.functions.numbers import stable_stddev, finite_or_null
from payloom.functions.text import to_label
from payloom.operators.lookup import LookupTable
from payloom.operators.ranking import with_running_total
from payloom.operators.reshape import split_columns_by_type, melt
from payloom.scratch import materialize
from payloom.sources.tables import create_small_df, write_table

# Slot metadata. The mean and population standard deviation are computed on the training rows.
SLOT_COLUMNS = (
    "column_name",
    "is_indicator",
    "category",
    "feature_name",
    "mean",
    "std",
)


def build_slot_table(features_df: DataFrame) -> DataFrame:
    """Return one row per encoded feature with its ``slot`` index. The table may be any size."""
    indexed_df = with_running_total(
        _compute_slot_statistics(features_df), _slot_sort_order()
    )
    return indexed_df.select(col("before").cast("int").alias("slot"), *SLOT_COLUMNS)


def lookup_one_hot_slots(
    df: DataFrame, slots_df: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Return the active one-hot ``slot`` per row and text column, or null for an unseen value."""
    # Null is a valid category, so join on a struct, whose null fields compare as equal.
    join_key = struct("column_name", "category").alias("_cell")
    lookup = LookupTable.of(slots_df.select(join_key, "slot", "feature_name"), "_cell")
    melted_df = melt(df, columns, [key_col], "category").select(
        key_col, "column_name", join_key
    )
    return lookup.join(melted_df).select(
        key_col, "column_name", "slot", "feature_name", lit(lookup.rows).alias("width")
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder for numeric and text columns. Slots stay in a DataFrame to allow any cardinality."""

    slots: DataFrame
    numeric: Sequence[str]
    text: Sequence[str]

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        """Fit on all columns, treating text columns as categorical and the rest as numeric."""
        text_cols, numeric_cols = split_columns_by_type(features_df)
        return cls(materialize(build_slot_table(features_df)), numeric_cols, text_cols)

    @property
    def sparse_columns(self) -> list[str]:
        """The columns that hold the encoded, unscaled features after ``with_hot_slots``."""
        return [*self.numeric, *(f"{name}_slot" for name in self.text)]

    def with_hot_slots(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_slot`` for each text column: its active slot, or null if unseen."""
        join_key = struct("column_name", "category").alias("_cell")
        lookup = LookupTable.of(
            self.slots.where("is_indicator").select(join_key, "slot"), "_cell"
        )
        for name in self.text:
            row_key = struct(
                lit(name).alias("column_name"), col(name).alias("category")
            )
            joined_df = lookup.join(df.withColumn("_cell", row_key))
            df = joined_df.drop("_cell").withColumnRenamed("slot", f"{name}_slot")
        return df

    def with_scaled(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column of standardised features in slot order. Null numbers stay null.

        Constant features are only centred. The scaled values of 0 and 1 for every slot are passed
        as a single-row scalar subquery, whose arrays are about as long as the output array. Each
        row's indicators are sliced from those arrays.
        """
        scale = ifnull(nullifzero("std"), lit(1.0))
        off, on = ((value - col("mean")) / scale for value in (0, 1))
        stats = struct(
            "slot", "mean", scale.alias("spread"), off.alias("off"), on.alias("on")
        )
        stats_df = self.slots.agg(sort_array(collect_list(stats)).alias("all"))
        fields = (
            col("all")[field].alias(field) for field in ("mean", "spread", "off", "on")
        )
        scaler = with_pushdown_barrier(stats_df.select(struct(*fields)).scalar())

        scaled_numeric = [
            (_to_finite_double(column) - get("_scaler.mean", slot))
            / get("_scaler.spread", slot)
            for slot, column in enumerate(self.numeric)
        ]
        parts = [array(*scaled_numeric)]
        offset = lit(len(self.numeric))
        for hot_slot in (col(f"{column}_slot") for column in self.text):
            inactive = F.slice("_scaler.off", offset + 1, hot_slot - offset)
            parts.append(
                ifnull(array_append(inactive, get("_scaler.on", hot_slot)), array())
            )
            offset = ifnull(hot_slot + 1, offset)
        scaled = concat(*parts, F.slice("_scaler.off", offset + 1, size("_scaler.off")))
        encoded_df = self.with_hot_slots(df).withColumn("_scaler", scaler)
        return encoded_df.select(*df.columns, scaled.alias(name))

    def save(self, path: str) -> None:
        """Write the categories and their statistics as a table."""
        write_table(self.slots, path)


def _to_finite_double(name: str) -> Column:
    return finite_or_null(col(name).cast("double"))


def _slot_sort_order() -> list[Column]:
    return [col("is_indicator"), col("column_no"), asc_nulls_last("category")]


def _compute_slot_statistics(features_df: DataFrame) -> DataFrame:
    """Return unindexed slots with their statistics, derived from category counts for indicators."""
    text_cols, numeric_cols = split_columns_by_type(features_df)
    values = map(_to_finite_double, numeric_cols)
    moments = [
        array(avg(value), stable_stddev(value, sample=False)) for value in values
    ]
    row_count, *stats = features_df.agg(count("*"), *moments).first()
    numeric_slots_df = create_small_df(
        features_df.sparkSession,
        [
            (index, name, False, None, name, *stats[index])
            for index, name in enumerate(numeric_cols)
        ],
        "column_no bigint, column_name string, is_indicator boolean, category string,"
        " feature_name string, mean double, std double",
    )
    if not text_cols:
        return numeric_slots_df
    frequency = col("count") / max(row_count, 1)
    counts_df = (
        melt(features_df, text_cols, value="category")
        .groupBy("column_name", "category")
        .count()
    )
    return numeric_slots_df.union(
        counts_df.select(
            array_position(lit(text_cols), col("column_name")),
            "column_name",
            lit(True),
            "category",
            concat_ws("_", "column_name", to_label(col("category"))),
            frequency,
            sqrt(frequency * (1 - frequency)),
        )
    )
