"""Minimum covariance determinant (MCD) estimation for many arbitrarily large groups of vectors.

Follows the parallel scheme of De Ketelaere, Hubert, Raymaekers, Rousseeuw and Vranckx: each group
is randomly partitioned into blocks, FAST-MCD runs on each block, the best subsets are pooled, and
one reweighting step over the whole group produces the final estimate. Every vector is used, and no
task holds more than one block. Estimates stay in a table, so the number of groups is unbounded.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

from payloom.operators.lookup import LookupTable
from payloom.tasks import Batches, map_batches, map_groups

_REWEIGHTING_QUANTILE = 0.975
_SCREENING_STEPS = 2
_NUM_BEST_CANDIDATES = 3


def chi_squared_cdf(value: float, degrees: int) -> float:
    """Evaluate the chi-squared CDF at ``value`` using the incomplete gamma series."""
    if value <= 0:
        return 0.0
    half = value / 2
    powers = (degrees / 2 + n for n in range(int(value) + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


@cache
def chi_squared_quantile(share: float, degrees: int) -> float:
    """Return the chi-squared quantile for probability ``share``, to four decimal places."""
    grid = range((4 * degrees + 100) * 10**4)
    return (
        bisect_left(grid, share, key=lambda n: chi_squared_cdf(n / 10**4, degrees))
        / 10**4
    )


@dataclass(frozen=True)
class RobustCovariance:
    """Finds the ``support`` fraction of each group with the smallest covariance determinant.

    ``floors`` holds a minimum standard deviation for each dimension. Its square is added to the
    variance, since a feature that is 0 in most rows would make every covariance matrix singular.
    """

    floors: tuple[float, ...]
    support: float = 0.75
    starts: int = 16
    block_rows: int = 2048

    def fit(self, df: DataFrame) -> LookupTable:
        """Estimate the ``centre`` and ``precision`` matrix of each group.

        ``df`` must have the columns ``group``, ``size`` (of the group), ``vector`` and ``draw``,
        a row hash used to assign the row to a block.
        """

        def compute_subset_moments(block: pa.Table) -> Batches:
            vectors = (
                block.sort_by("draw")["vector"].combine_chunks().flatten().to_numpy()
            )
            subset = self.concentrate(vectors.reshape(len(block), -1))
            augmented = np.column_stack([np.ones(len(subset)), subset])
            moments = (augmented.T @ augmented)[np.triu_indices(augmented.shape[1])]
            yield pa.record_batch({"group": [block["group"][0]], "moments": [moments]})

        block_id = xxhash64("group", pmod("draw", ceil(col("size") / self.block_rows)))
        blocks = df.select(block_id.alias("block"), "group", "draw", "vector")
        subset_moments = map_groups(
            blocks,
            "block",
            compute_subset_moments,
            "group bigint, moments array<double>",
        )
        raw_estimates = self._estimates(subset_moments, self.support)

        cutoff = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self.floors))
        inliers = raw_estimates.join(df, "inner").where(
            squared_mahalanobis_distance() <= cutoff
        )
        augmented = ["1D", *(f"vector[{i}]" for i in range(len(self.floors)))]
        products = ", ".join(
            map(" * ".join, combinations_with_replacement(augmented, 2))
        )
        moments = inliers.select("group", expr(f"array({products})").alias("moments"))
        return self._estimates(moments, _REWEIGHTING_QUANTILE)

    def concentrate(self, vectors: np.ndarray) -> np.ndarray:
        """Run FAST-MCD on one block and return the subset with the smallest determinant found.

        Each concentration step (C-step) replaces a subset with the vectors closest to it by
        Mahalanobis distance, which never increases the determinant.
        """
        num_rows, num_dims = vectors.shape
        subset_size = math.ceil(self.support * num_rows)
        rng = np.random.default_rng(0)
        ridge = np.diag(np.square(self.floors)) / self._inflation(self.support)

        def covariance(subset: np.ndarray) -> np.ndarray:
            centred = subset - subset.mean(axis=0)
            return centred.T @ centred / len(subset) + ridge

        def log_det(subset: np.ndarray) -> float:
            return np.linalg.slogdet(covariance(subset)).logabsdet

        def c_step(subset: np.ndarray) -> np.ndarray:
            centred = vectors - subset.mean(axis=0)
            distances = np.einsum(
                "ij,ij->i", centred @ np.linalg.inv(covariance(subset)), centred
            )
            return vectors[
                np.sort(np.argpartition(distances, subset_size - 1)[:subset_size])
            ]

        def converge(subset: np.ndarray) -> np.ndarray:
            while log_det(candidate := c_step(subset)) < log_det(subset):
                subset = candidate
            return subset

        subsets = [rng.choice(vectors, num_dims + 1) for _ in range(self.starts - 1)]
        subsets.append(np.median(vectors, axis=0, keepdims=True))
        for _ in range(_SCREENING_STEPS + 1):
            subsets = list(map(c_step, subsets))
        return min(
            map(converge, sorted(subsets, key=log_det)[:_NUM_BEST_CANDIDATES]),
            key=log_det,
        )

    def _inflation(self, share: float) -> float:
        """Return the covariance consistency factor for normal data trimmed to its central ``share``."""
        num_dims = len(self.floors)
        return share / chi_squared_cdf(
            chi_squared_quantile(share, num_dims), num_dims + 2
        )

    def _estimates(self, moments: DataFrame, share: float) -> LookupTable:
        """Sum ``moments`` per group and derive each group's centre and precision matrix.

        Each row holds the upper triangle of a sum of outer products ``(1, x)(1, x)'``.
        """
        triu = np.triu_indices(len(self.floors) + 1)
        consistency_factor = self._inflation(share)
        ridge = np.diag(np.square(self.floors))

        def compute_estimates(batches: Batches) -> Batches:
            for batch in batches:
                packed = batch["moments"].flatten().to_numpy().reshape(len(batch), -1)
                means = np.empty((len(batch), len(ridge) + 1, len(ridge) + 1))
                means[:, *triu] = means[:, *triu[::-1]] = packed / packed[:, :1]
                centres = means[:, 0, 1:]
                covariances = (
                    means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
                )
                precisions = np.linalg.inv(consistency_factor * covariances + ridge)
                estimates = {
                    "centre": centres.tolist(),
                    "precision": precisions.tolist(),
                }
                yield pa.record_batch({"group": batch["group"], **estimates})

        sums = ", ".join(f"sum(moments[{i}])" for i in range(len(triu[0])))
        totals = moments.groupBy("group").agg(expr(f"array({sums})").alias("moments"))
        schema = "group bigint, centre array<double>, precision array<array<double>>"
        return LookupTable.of(map_batches(totals, compute_estimates, schema), "group")


def squared_mahalanobis_distance() -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre`` given ``precision``."""

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def quadratic_form(centred: Column) -> Column:
        return dot(transform("precision", lambda row: dot(row, centred)), centred)

    centred = zip_with("vector", "centre", lambda value, centre: value - centre)
    return transform(array(centred), quadratic_form)[0]
