"""A merge-on-read Parquet table whose upsert cost is proportional to the changed rows."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, min_by, struct, to_json
from pyspark.sql.types import StructType

from payloom.session import get_shuffle_partitions
from payloom.sources.files import to_absolute_path
from payloom.sources.tables import require_safe_to_overwrite, write_table
from payloom.sources.versions import Version, Versions

MAX_PENDING_BATCHES = 16
# Compaction rewrites the snapshot only if the changes reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A table with one row per key, stored as a base snapshot plus batches of changed rows.

    An upsert writes only the changed rows, and a read returns the latest row for each key. The
    snapshot is bucketed by key, so a read shuffles the changes but never shuffles or sorts the
    snapshot. After ``MAX_PENDING_BATCHES`` upserts, the batches are compacted into one batch, or
    into a new snapshot if they reach ``COMPACTION_THRESHOLD``. Data files are immutable, so
    readers are unaffected by compaction, whether or not it completes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.versions = Versions(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.find(1) is not None

    def properties(self) -> dict[str, Any]:
        """Return the table properties recorded by writers, as of the latest version."""
        latest = self.versions.latest()
        return latest.note["properties"] if latest else {}

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the latest."""
        version = self.versions.require(version_number)
        snapshot_df = self._snapshot(version)
        if not version.note["pending"]:
            return snapshot_df.drop("_key")
        changes_df = self._changes(version)
        unchanged_df = snapshot_df.join(
            changes_df.select(self._key()).hint("shuffle_hash"), "_key", "anti"
        )
        return changes_df.unionByName(unchanged_df.drop("_key"))

    def replace(self, rows: DataFrame, **properties: Any) -> Version:
        """Replace the table's contents with ``rows`` by writing a new snapshot."""
        spark = rows.sparkSession
        num_buckets = get_shuffle_partitions(self.spark)

        def write_snapshot(version_dir: str) -> dict[str, Any]:
            require_safe_to_overwrite(spark, version_dir)
            writer = (
                rows.select("*", self._key()).repartition(num_buckets, "_key").write
            )
            with _temporary_table_name(spark) as table_name:
                writer.bucketBy(num_buckets, "_key").saveAsTable(
                    table_name,
                    "parquet",
                    "overwrite",
                    path=to_absolute_path(spark, version_dir),
                )
            layout = {
                "buckets": num_buckets,
                "schema": rows.schema.toNullable().jsonValue(),
            }
            return {**layout, "pending": 0, "properties": properties}

        return self.versions.publish(write_snapshot)

    def upsert(self, rows: DataFrame, **properties: Any) -> Version:
        """Insert or update the given rows, which must have unique keys."""
        latest = self.versions.latest()
        if latest is None:
            return self.replace(rows, **properties)
        properties = {**latest.note["properties"], **properties}
        rows = rows.select(*_get_version_schema(latest).names)
        version = self._add_batch(rows, latest, latest.note["pending"] + 1, properties)
        if version.note["pending"] < MAX_PENDING_BATCHES:
            return version
        changes_df = self._changes(version)
        if changes_df.count() < COMPACTION_THRESHOLD * self._snapshot(version).count():
            return self._add_batch(changes_df, version, 1, properties)
        return self.replace(self.read(), **properties)

    def expired_folders(self, retained: int) -> list[str]:
        """List the directories whose data is not referenced by the last ``retained`` versions.

        Their Parquet files are safe to delete, but the version metadata files must be kept.
        """
        latest_number = self.versions.require().number
        oldest_retained = self.versions.require(
            max(latest_number - max(retained, 1) + 1, 1)
        )
        first_referenced = (
            oldest_retained.number + 1 - max(oldest_retained.note["pending"], 1)
        )
        return [
            self.versions.path(n)
            for n in range(1, first_referenced)
            if n != _get_snapshot_version(oldest_retained)
        ]

    def _key(self) -> Column:
        """Serialize the key columns into a single null-safe join key."""
        return to_json(array(*(col(key).cast("string") for key in self.keys))).alias(
            "_key"
        )

    def _add_batch(
        self,
        rows: DataFrame,
        parent_version: Version,
        pending: int,
        properties: dict[str, Any],
    ) -> Version:
        def write_batch(version_dir: str) -> dict[str, Any]:
            write_table(rows, version_dir)
            metadata_updates = {
                "base": _get_snapshot_version(parent_version),
                "pending": pending,
                "properties": properties,
            }
            return {**parent_version.note, **metadata_updates}

        return self.versions.publish(write_batch)

    def _snapshot(self, version: Version) -> DataFrame:
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_get_version_schema(version).toDDL()}, _key STRING) USING parquet"
                f" CLUSTERED BY (_key) INTO {version.note['buckets']} BUCKETS LOCATION :folder",
                {
                    "folder": to_absolute_path(
                        self.spark, self.versions.path(_get_snapshot_version(version))
                    )
                },
            )
            return self.spark.table(table_name)

    def _changes(self, version: Version) -> DataFrame:
        """Return the latest row for each key across the pending batches."""
        schema = _get_version_schema(version)
        batch_dfs = (
            self.spark.read.schema(schema)
            .parquet(self.versions.path(version.number - age))
            .withColumn("_age", lit(age))
            for age in range(version.note["pending"])
        )
        latest_row = min_by(struct(*schema.names), "_age").alias("_row")
        return (
            reduce(DataFrame.union, batch_dfs)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("_row.*")
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its files in place.

    Spark only supports bucketing for tables registered in the catalog.
    """
    table_name = f"payloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.note["schema"])


def _get_snapshot_version(version: Version) -> int:
    """Return the version number of the base snapshot for ``version``."""
    return version.note.get("base", version.number)
