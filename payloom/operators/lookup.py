"""Skew-resistant joins against a lookup table with one row per join key."""

from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    ifnull,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from payloom.operators.frequencies import find_heavy_hitters
from payloom.scratch import materialize, materialize_with_metrics
from payloom.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.payloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

JoinType = Literal["left", "inner"]

_ROW_OVERHEAD_BYTES = 32
_HOT_KEY_PARTITION_FRACTION = 0.1
_MIN_HOT_KEY_FRACTION = 1e-4
_SALTS_PER_PARTITION = 32
_MOST_FREQUENT_KEYS = 250_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with unique join keys and an estimated size.

    Tables such as statistics per job title grow with the data. A table within the broadcast limit
    is broadcast to avoid a shuffle. Above the limit both sides are shuffled, and hot keys are
    salted to spread them across partitions.
    """

    table: DataFrame
    keys: tuple[str, ...]
    rows: int
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Self:
        """Materialize ``table`` and estimate its size once, for reuse across joins."""
        table, metrics = materialize_with_metrics(
            table, count=count("*"), size=F.sum(_estimate_row_bytes(table.schema))
        )
        return cls(table, keys, metrics["count"], metrics["size"] or 0)

    def join(self, rows: DataFrame, how: JoinType = "left") -> DataFrame:
        """Join ``rows`` to the table on its keys. Null keys never match."""
        if self._fits_broadcast(rows):
            return rows.join(broadcast(self.table), list(self.keys), how)
        return self._salted_join(rows, how)

    def join_unique(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` with unique keys, which need no salting. Supports any join type."""
        table = broadcast(self.table) if self._fits_broadcast(rows) else self.table
        return rows.join(table, list(self.keys), how)

    def join_counted(self, rows: DataFrame, count_col: str) -> DataFrame:
        """Left-join ``rows`` to a narrow table whose ``count_col`` holds their row count per key.

        However large the table, few keys can be frequent. These are broadcast, so only rows with
        rare keys are shuffled, and those need no salting. ``count_col`` is dropped from the result.
        """
        keys = list(self.keys)
        if self._fits_broadcast(rows):
            return rows.join(broadcast(self.table.drop(count_col)), keys, "left")
        total = self.table.agg(F.sum(count_col)).first()[0] or 0
        is_frequent = col(count_col) > total // _MOST_FREQUENT_KEYS
        frequent_df = materialize(self.table.where(is_frequent).drop(count_col))
        rare_df = self.table.where(~is_frequent).drop(count_col)
        remaining_df = rows.join(broadcast(frequent_df), keys, "anti")
        return rows.join(broadcast(frequent_df), keys).unionByName(
            remaining_df.join(rare_df.hint("merge"), keys, "left")
        )

    def _fits_broadcast(self, rows: DataFrame) -> bool:
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def _salted_join(self, rows: DataFrame, how: JoinType) -> DataFrame:
        key_hash = xxhash64(*self.keys).alias("_key_hash")
        # The broadcast side has at most 2 / _MIN_HOT_KEY_FRACTION rows and two numeric columns.
        hot_keys_df = broadcast(_compute_salt_counts(rows.select(key_hash)))
        num_salts = ifnull("_salts", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.select("*", key_hash).join(hot_keys_df, "_key_hash", "left")
            return joined_df.select(*df.columns, salt.alias("_salt"))

        # Derive the salt from the row's content so that it is deterministic across task retries.
        salted_df = with_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
        replicated_df = with_salt(self.table, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _compute_salt_counts(key_hashes_df: DataFrame) -> DataFrame:
    """Return the number of salts for each hot key, proportional to its frequency."""
    num_partitions = get_shuffle_partitions(key_hashes_df.sparkSession)
    min_fraction = max(
        _HOT_KEY_PARTITION_FRACTION / num_partitions, _MIN_HOT_KEY_FRACTION
    )
    hot_keys_df = find_heavy_hitters(
        key_hashes_df, "_key_hash", min_fraction, min_fraction / 2
    )
    num_salts = ceil(col("estimate") / col("n") * num_partitions * _SALTS_PER_PARTITION)
    # Materialize so that both sides of the join see the same estimates.
    return materialize(hot_keys_df.select("_key_hash", num_salts.alias("_salts")))


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | StructType):
            size += 2 * zeroifnull(octet_length(to_json(field.name)))
    return size
