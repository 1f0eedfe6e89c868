"""Connected components of a graph given as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from payloom.operators.lookup import LookupTable
from payloom.scratch import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node it can reach, as ``component``.

    ``edges`` has two integer columns. Each iteration labels every node with the lowest-ranked of
    itself and its neighbours, then contracts the edges by label, until no edges remain. Ranking by
    id collapses stars in one iteration; alternate iterations rank by hash, which shortens chains
    by a constant factor. Aggregations are partial, and skewed nodes and labels are salted in
    shuffle joins, so no component ever has to fit in a single task.
    """
    edges = edges.toDF("node", "other")
    label_history = []
    for iteration in count():
        endpoints = [
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        ]
        canonical_edges = (
            edges.where(col("node") != col("other")).select(*endpoints).distinct()
        )
        # A checkpoint would keep Spark's size estimate, which each iteration raises to a power
        # until query planning stalls on the arithmetic. Writing to Parquet resets it to the
        # actual size.
        edges = materialize_to_parquet(canonical_edges, "links")
        if edges.isEmpty():
            break
        labels = LookupTable.of(
            _pick_min_rank_neighbours(edges, seed=iteration if iteration % 2 else None),
            "node",
        )
        label_history.append(labels.table)
        half_relabelled = (
            labels.join(edges, "inner").select("other", "name").toDF("node", "other")
        )
        edges = (
            labels.join(half_relabelled, "inner")
            .select("other", "name")
            .toDF("node", "other")
        )

    if not label_history:
        return edges.toDF("node", "component")
    final_labels = label_history[-1]
    for labels in reversed(label_history[:-1]):
        relabelled = LookupTable.of(final_labels.toDF("name", "later"), "name").join(
            labels
        )
        final_labels = relabelled.select(
            "node", coalesce("later", "name").alias("name")
        )
    if len(label_history) == 1:
        return final_labels.toDF("node", "component")
    final_labels = materialize(final_labels)
    component_ids = LookupTable.of(
        final_labels.groupBy("name").agg(F.min("node").alias("component")), "name"
    )
    return component_ids.join(final_labels, "inner").select("node", "component")


def _pick_min_rank_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    ranked_endpoints = [
        struct(
            (col(endpoint) if seed is None else xxhash64(endpoint, lit(seed))).alias(
                "rank"
            ),
            col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    ]
    candidates = edges.select(
        explode(array("node", "other")).alias("node"),
        least(*ranked_endpoints).alias("first"),
    )
    return candidates.groupBy("node").agg(
        min_by("first.name", "first.rank").alias("name")
    )
