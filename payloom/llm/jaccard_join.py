"""An exact Jaccard self-join on word shingles, implemented as a metric-space similarity join.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. ``assign_neighbourhoods`` prunes documents that cannot have a link and assigns the rest to the
   initial regions of the join.
3. Pivots partition each region into Voronoi cells, and the triangle inequality determines which
   members to replicate into the windows between cells. This recurses across the cluster while a
   region is too large for one task (``regions``), and then within the task (``voronoi``).
4. The leaf regions are compared exactly, using integer arithmetic.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    ifnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from payloom.arrays import RaggedArray
from payloom.llm.components import connected_components
from payloom.llm.documents import select_doc_texts
from payloom.llm.neighbourhoods import assign_neighbourhoods
from payloom.llm.regions import BOTH, OPPOSITE_SIDES, SIDES, RegionSplitter
from payloom.llm.texts import TextBuffer, iter_text_blocks, hash_word_ngrams
from payloom.llm.voronoi import (
    SimilarPairs,
    Region,
    join_region,
    compute_intersection_sizes,
)
from payloom.operators.lookup import LookupTable
from payloom.scratch import materialize, materialize_with_metrics
from payloom.tasks import Batches, map_batches, map_groups


@dataclass(frozen=True)
class JaccardSettings:
    """``width`` and ``similarity`` define a link. The other settings only affect performance."""

    width: int = 5
    similarity: float = 0.75
    pivots: int = 8
    region_documents: int = 1024
    region_shingles: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.width < 1 or self.pivots < 2:
            raise ValueError(
                "Need a similarity in (0, 1], a positive width and two pivots"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, to avoid rounding errors for pairs at the threshold."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def splitter(self) -> RegionSplitter:
        """The splitter that partitions regions until each fits in one task."""
        limits = self.region_documents, self.region_shingles
        return RegionSplitter(self.threshold, self.pivots, *limits)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted hashes of each text's distinct shingles.

        Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with
        fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        word_hashes = TextBuffer.of(pc.ascii_lower(texts)).words.hashes()
        return hash_word_ngrams(word_hashes, self.width, keep_short=True).counted()[0]


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus partitioned for the join, used to compute links (similar pairs) or groups.

    Null, empty and blank texts have an empty shingle set and match nothing, not even each other.
    Rows with a null id are dropped, rows with the same id count once, and empty input gives
    empty results. The threshold is inclusive.
    """

    settings: JaccardSettings
    membership: DataFrame
    """``doc_id``, ``n_shingles``, and the ``representative`` and ``copies`` of its shingle set."""
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, settings: JaccardSettings = JaccardSettings()) -> Self:
        """Assign the documents (``doc_id``, ``text``) to the initial regions of the join."""
        texts = select_doc_texts(docs)
        fingerprints, metrics = materialize_with_metrics(
            _fingerprint_documents(texts, settings), shingles=F.sum("n_shingles")
        )
        unique_sets = materialize(
            fingerprints.where(col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        duplicate_sets = unique_sets.where(col("copies") > 1).select(
            "fingerprint", col("doc_id").alias("first"), "copies"
        )
        with_copies = LookupTable.of(duplicate_sets, "fingerprint").join(fingerprints)
        membership = with_copies.select(
            "doc_id",
            "n_shingles",
            coalesce("first", "doc_id").alias("representative"),
            ifnull("copies", lit(1)).alias("copies"),
        )

        assignments = assign_neighbourhoods(
            texts,
            unique_sets.select("doc_id", "n_shingles"),
            settings.shingle_sets,
            settings.threshold,
            metrics["shingles"] or 0,
        )
        candidates = LookupTable.of(
            assignments.join(unique_sets.select("doc_id", "copies"), "doc_id"), "doc_id"
        )
        members = _explode_neighbourhoods(
            candidates.join_unique(texts, "inner"), settings
        )
        return cls(settings, membership, members)

    def links(self) -> DataFrame:
        """Return all links between representatives: ``doc_id`` < ``other_id``, and ``similarity``."""
        schema = "doc_id bigint, other_id bigint, similarity double"
        members = self.settings.splitter.split(self.members, lit(False)).to_compare
        return map_groups(
            members, "region", partial(_emit_link_batches, self.settings), schema
        )

    def groups(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the document's connected component, including its
        own. Each region emits only a spanning forest and link counts, so a large cluster of
        near-duplicates is never expanded into one row per pair.
        """
        schema = "representative bigint, root bigint, partners bigint"
        summarise = partial(_summarise_links, self.settings)
        regions = self.settings.splitter.split(self.members, size("earlier") == 0)
        link_summaries = map_groups(regions.to_compare, "region", summarise, schema)
        clique_summaries = map(_summarise_cliques, regions.all_linked)
        forest = materialize(reduce(DataFrame.union, clique_summaries, link_summaries))
        components = connected_components(forest.select("representative", "root"))
        link_counts = forest.groupBy("representative").agg(
            F.sum("partners").alias("partners")
        )
        linked = link_counts.join(
            components.toDF("representative", "component"), "representative"
        )
        with_components = LookupTable.of(linked, "representative").join(self.membership)
        return with_components.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative").alias("component_id"),
            (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
        )


def _fingerprint_documents(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    def compute_fingerprints(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            sets = settings.shingle_sets(block["text"])
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sets.lengths,
                    "fingerprint": digests,
                }
            )

    return map_batches(
        texts,
        compute_fingerprints,
        "doc_id bigint, n_shingles bigint, fingerprint binary",
    )


def _explode_neighbourhoods(
    candidates: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return one row per document and neighbourhood, with its preceding ones in ``earlier``."""

    def add_shingles(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            sets = settings.shingle_sets(block["text"]).to_binary()
            selected = block.select(["doc_id", "copies", "neighbourhoods"])
            yield selected.append_column("shingles", sets)

    schema = (
        "doc_id bigint, copies bigint, neighbourhoods array<bigint>, shingles binary"
    )
    shingled = materialize(map_batches(candidates, add_shingles, schema))
    return shingled.select(
        "*", posexplode("neighbourhoods").alias("place", "region")
    ).select(
        "region",
        lit(BOTH).alias("side"),
        "doc_id",
        "copies",
        F.slice("neighbourhoods", 1, col("place")).alias("earlier"),
        "shingles",
    )


def _find_region_links(settings: JaccardSettings, members: pa.Table) -> SimilarPairs:
    """Find a region's links, skipping pairs that an earlier shared neighbourhood reports."""
    sides = members["side"].to_numpy()
    both, left, right = (np.flatnonzero(sides == side) for side in SIDES)
    region = Region(both) if len(both) else Region(left, right)
    sets = RaggedArray.from_binary(members["shingles"], np.uint64)
    links = join_region(sets, region, settings.threshold, settings.pivots)
    earlier = RaggedArray.from_lists(members["earlier"].combine_chunks())
    if not len(earlier.values):
        return links
    is_first_occurrence = (
        compute_intersection_sizes(earlier, earlier)[links.left, links.right] == 0
    )
    return SimilarPairs(*(values[is_first_occurrence] for values in links))


def _emit_link_batches(settings: JaccardSettings, members: pa.Table) -> Batches:
    links = _find_region_links(settings, members)
    doc_ids = members["doc_id"].to_numpy()
    min_ids, max_ids = np.sort([doc_ids[links.left], doc_ids[links.right]], axis=0)
    yield pa.record_batch(
        {"doc_id": min_ids, "other_id": max_ids, "similarity": links.similarity}
    )


def _summarise_cliques(members: DataFrame) -> DataFrame:
    """Compute the spanning forest and link counts of fully linked regions by aggregation alone."""
    side, copies = col("side"), col("copies")
    opposite_counts = array(
        *(F.sum(when(side == opposite, copies)) for opposite in OPPOSITE_SIDES)
    )
    totals = members.groupBy("region").agg(
        F.min("doc_id").alias("root"), opposite_counts.alias("facing")
    )
    link_count = get("facing", side) - when(side == BOTH, copies).otherwise(0)
    vertices = members.select("region", "side", "doc_id", "copies")
    return (
        LookupTable.of(totals, "region")
        .join(vertices)
        .select("doc_id", "root", link_count)
    )


def _summarise_links(settings: JaccardSettings, members: pa.Table) -> Batches:
    members = members.sort_by("doc_id")
    links = _find_region_links(settings, members)
    doc_ids = members["doc_id"].to_numpy()
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    link_counts = np.bincount(
        src, members["copies"].to_numpy()[dst], len(members)
    ).astype(int)
    roots = np.arange(len(members))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "representative": doc_ids[has_links],
            "root": doc_ids[roots[has_links]],
            "partners": link_counts[has_links],
        }
    )
