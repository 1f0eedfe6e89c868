"""Splitting the regions of the metric-space join across the cluster until each fits a task.

A table of members has ``region``, ``side``, ``doc_id`` and ``shingles``; other columns are carried
along. Members on side ``BOTH`` are joined with each other, those on the ``LEFT`` with those on the
``RIGHT``. Every split keeps each pair that can be a link in exactly one region.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from payloom.arrays import RaggedArray, lengths_to_offsets
from payloom.llm.texts import iter_text_blocks
from payloom.llm.voronoi import (
    MAX_SPLIT_COST_RATIO,
    compute_jaccard_distances,
    assign_cells_with_cores,
)
from payloom.operators.lookup import LookupTable
from payloom.scratch import materialize, materialize_to_parquet
from payloom.tasks import Batches, map_batches

BOTH, LEFT, RIGHT = SIDES = 0, 1, 2
OPPOSITE_SIDES = BOTH, RIGHT, LEFT


class Regions(NamedTuple):
    """Members of regions that fit a task, and of regions in which every pair is surely a link."""

    to_compare: DataFrame
    all_linked: list[DataFrame]


@dataclass(frozen=True)
class RegionSplitter:
    """Splits regions of more than ``max_documents`` members or ``max_shingles`` shingles."""

    threshold: Fraction
    pivots: int
    max_documents: int
    max_shingles: int

    def split(self, members: DataFrame, may_skip_comparison: Column) -> Regions:
        """The members, copied as needed, in regions that need no further split.

        A crowded region is cut into Voronoi cells and windows, which are split again in turn.
        Members that ``may_skip_comparison`` can form a pivot's core, so a tight group of near
        copies costs no more than its size. If the windows hold nearly everyone, no pivot can
        help, and the region is cut into equal tiles instead.
        """
        columns = members.columns
        finished = []
        all_linked = []
        while (crowded := self._crowded(members)).rows:
            marked = crowded.join(members).withColumn("may_skip", may_skip_comparison)
            finished.append(marked.where(isnull("pairs")).select(columns))
            placed = materialize(self._placed(marked.where(col("pairs") > 0)))
            parts = self._parts(placed)
            pruned = LookupTable.of(_filter_effective_splits(parts.table), "region")
            judged = pruned.join(placed)
            finished.append(
                _replicate_to_regions(
                    _assign_hash_tiles(judged.where(isnull("pruned")))
                ).select(columns)
            )
            if not pruned.rows:
                break
            dealt = parts.join(
                _replicate_to_regions(judged.where("pruned")).select(columns), "inner"
            )
            # Unlike a checkpoint, a written table keeps size estimates from compounding by level.
            dealt = materialize_to_parquet(dealt.select(*columns, "is_core"), "regions")
            all_linked.append(dealt.where("is_core").select(columns))
            members = dealt.where("NOT is_core").select(columns)
        else:
            finished.append(members)
        return Regions(reduce(DataFrame.union, finished), all_linked)

    def _crowded(self, members: DataFrame) -> LookupTable:
        """The regions to split: their ``pairs``, ``tiles`` for each side and ``tiled_rows``."""
        shingles = length("shingles") / 8
        load = greatest(lit(1 / self.max_documents), shingles / self.max_shingles)
        tiles = [
            ceil(F.sum(_value_if_side(side, least(2 * load, lit(1))))) for side in SIDES
        ]
        rows = [
            count_if(col("side") == side) * tiles[OPPOSITE_SIDES[side]]
            for side in SIDES
        ]
        loads = members.groupBy("region").agg(
            _count_pairs().alias("pairs"),
            array(*tiles).alias("tiles"),
            sum(rows).alias("tiled_rows"),
            F.sum(load).alias("load"),
        )
        crowded = loads.where((F.round("load", 6) > 1) & (col("pairs") != 1))
        return LookupTable.of(crowded.drop("load"), "region")

    def _placed(self, members: DataFrame) -> DataFrame:
        """Add each member's ``home`` cell and the cells that it is ``near``."""
        draws = [
            min_by("shingles", xxhash64("doc_id", "region", lit(draw))).alias(
                f"pivot{draw}"
            )
            for draw in range(self.pivots)
        ]
        drawn = LookupTable.of(members.groupBy("region").agg(*draws), "region")
        added = StructType.fromDDL("home bigint, near array<bigint>")
        columns = members.columns
        pivot_columns = drawn.table.columns[1:]

        def locate(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, "shingles", 2**23):
                sets = RaggedArray.from_binary(block["shingles"], np.uint64)
                regions = block["region"].to_numpy()
                to_pivots = np.empty((len(block), self.pivots))
                for region in np.unique(regions):
                    rows = np.flatnonzero(regions == region)
                    cells = pa.array(
                        [block[name][rows[0]].as_py() for name in pivot_columns]
                    )
                    pivots = RaggedArray.from_binary(cells, np.uint64)
                    to_pivots[rows] = compute_jaccard_distances(sets.take(rows), pivots)
                may_skip = block["may_skip"].to_numpy(zero_copy_only=False)
                home, near = assign_cells_with_cores(
                    to_pivots, self.threshold, may_skip
                )
                windows = RaggedArray(
                    np.nonzero(near)[1].copy(), lengths_to_offsets(near.sum(axis=1))
                )
                located = block.select(columns).append_column("home", pa.array(home))
                yield located.append_column("near", windows.to_lists())

        schema = StructType([*members.schema, *added]).toNullable()
        return map_batches(drawn.join(members, "inner"), locate, schema)

    def _parts(self, placed: DataFrame) -> LookupTable:
        """The cells and windows that hold any pair, with their pairs as ``remaining``."""
        is_core = (col("home") == col("cell")) & (col("cell") >= self.pivots)
        parts = (
            _replicate_to_regions(placed.withColumn("whole", col("region")))
            .groupBy("whole", "pairs", "tiled_rows", "region", is_core.alias("is_core"))
            .agg(_count_pairs().alias("remaining"), count("*").alias("rows"))
        )
        return LookupTable.of(parts.where(col("remaining") > 0), "region")


def _value_if_side(side: int, value: Column) -> Column:
    return when(col("side") == side, value).otherwise(0)


def _count_pairs() -> Column:
    both, left, right = (F.sum(_value_if_side(side, lit(1.0))) for side in SIDES)
    return both * (both - 1) / 2 + left * right


def _filter_effective_splits(parts: DataFrame) -> DataFrame:
    """The regions whose parts leave clearly fewer pairs to compare, in no more rows than tiles."""
    to_compare = F.sum(when(col("is_core"), 0).otherwise(col("remaining")))
    return (
        parts.groupBy("whole", "pairs", "tiled_rows")
        .agg(to_compare.alias("remaining"), F.sum("rows").alias("rows"))
        .where(col("remaining") <= MAX_SPLIT_COST_RATIO * col("pairs"))
        .where(col("rows") <= col("tiled_rows"))
        .select(col("whole").alias("region"), lit(True).alias("pruned"))
    )


def _assign_hash_tiles(members: DataFrame) -> DataFrame:
    """Place each member in one of its side's cells by a hash, near all of the opposite side's."""
    own = get("tiles", "side")
    opposite = get("tiles", get(lit(list(OPPOSITE_SIDES)), "side"))
    home = pmod(xxhash64("doc_id", "region"), own)
    return members.withColumns({"home": home, "near": sequence(lit(0), opposite - 1)})


def _replicate_to_regions(placed: DataFrame) -> DataFrame:
    """Copy each member into the region that joins its home with each cell it is near."""
    side = col("side")
    home = col("home")
    cell = col("cell")
    new_side = when(side != BOTH, side).when(home < cell, LEFT).when(home > cell, RIGHT)
    copies = placed.withColumn("cell", explode("near"))
    copies = copies.withColumn("side", new_side.otherwise(BOTH))
    facing = when(side == RIGHT, array(cell, home)).otherwise(array(home, cell))
    return copies.withColumn("region", xxhash64("region", facing))
