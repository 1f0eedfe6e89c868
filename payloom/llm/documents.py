"""Input conventions and shared helpers for document tables.

Row-wise operators return one row per input row. Operators that compare documents use ``doc_id``
as the key: they drop rows with a null id and deduplicate rows that share an id, keeping the
lexicographically greatest text. All operators treat null text as empty and ignore columns they do
not reference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, lit, max_by, struct, to_json, xxhash64

from payloom.operators.lookup import LookupTable


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Texts are shuffled only if there are duplicates."""
    docs = docs.where(col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().where(col("count") > 1).count():
        return docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Return the non-null ``doc_id`` and ``text`` of each document, deduplicated by id."""
    doc_id = col("doc_id").cast("bigint")
    text = ifnull(col("text").cast("string"), lit(""))
    return deduplicate_by_id(docs.select(doc_id.alias("doc_id"), text.alias("text")))


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids`` on ``doc_id``, preserving the original columns."""
    filtered_docs = LookupTable.of(excluded_ids.select("doc_id"), "doc_id").join_unique(
        docs, "left_anti"
    )
    return filtered_docs.select(*map(column_named, docs.columns))


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return up to ``size`` rows, choosing those with the lowest key hashes.

    Rows are prefiltered by a hash threshold to keep the final sort small.
    """
    normalized_hash = xxhash64(*keys) / 2.0**64 + 0.5
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, *keys)
        .limit(size)
    )
