"""Distributed gradient-boosted trees with squared-error loss, trained sequentially on all rows."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    isnotnull,
    lit,
    xxhash64,
)

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranked,
    find_runs,
    build_sort_keys,
)
from payloom.functions.numbers import finite_or_null
from payloom.learning.cohorts import Cohorts
from payloom.learning.lockstep import WorkerFitState, grow_in_step
from payloom.learning.routing import RowRouter
from payloom.learning.tally import HistogramBuilder
from payloom.learning.trees import (
    NODE_DTYPE,
    FeatureBins,
    TreeGrower,
    BinnedRows,
    TreeSettings,
    number_codes,
)
from payloom.operators.reshape import split_columns_by_type
from payloom.schemas import INPUTS, LABEL
from payloom.scratch import materialize, materialize_with_metrics
from payloom.sources.files import read_json, write_json
from payloom.sources.tables import write_table
from payloom.tasks import Batches, map_batches, prepare_workers, release_memory
from payloom.team import Team, run_worker_group, choose_worker_count

_TREES_PER_CHECKPOINT = 50
# The ensemble is collected and broadcast, so cap its size, which depends on depth and tree count.
_MAX_NODES = 2**24
# Number of rows a task processes at a time when grouping identical feature vectors.
_ROWS_AT_ONCE = 200_000
_LIST_COLUMNS = (("id", "long"), (LABEL, "double"))


def labelled(features: DataFrame) -> DataFrame:
    """Return the feature rows that have a finite label."""
    return features.where(isnotnull(LABEL) & isnotnull(finite_or_null(col(LABEL))))


@dataclass(frozen=True)
class FeatureColumns:
    """Names of the numeric and text feature columns used by the trees."""

    numeric: Sequence[str]
    text: Sequence[str]

    @property
    def names(self) -> list[str]:
        """All feature names, in feature index order."""
        return [*self.numeric, *self.text]

    def columns(self) -> list[Column]:
        """Return the columns to encode: numeric features cast to double, text features hashed."""
        numeric_columns = [
            col(name).cast("double").alias(name) for name in self.numeric
        ]
        return [*numeric_columns, *(xxhash64(name).alias(name) for name in self.text)]

    def codes(self, columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
        """Encode ``columns`` as an int64 matrix with one row per feature."""
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        num_numeric = len(self.numeric)
        return np.array(
            [*map(number_codes, values[:num_numeric]), *values[num_numeric:]], np.int64
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """A boosted ensemble: a base prediction plus the sum of the tree outputs."""

    inputs: FeatureColumns
    settings: TreeSettings
    start: float
    trees: list[np.ndarray]

    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column, which is finite even for null and unseen feature values."""
        prepare_workers(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)
        has_multiple_features = len(self.inputs.names) > 1

        def predict_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            model = broadcast_model.value
            buffer = []
            buffered_rows = 0
            for columns in batches:
                buffer.append(
                    model.inputs.codes(columns if has_multiple_features else [columns])
                )
                if (
                    buffered_rows := buffered_rows + buffer[-1].shape[1]
                ) >= _ROWS_AT_ONCE:
                    yield pa.array(model.values(np.hstack(buffer)))
                    buffer, buffered_rows = [], 0
            if buffer:
                yield pa.array(model.values(np.hstack(buffer)))

        return rows.withColumn(
            output_col, arrow_udf(predict_batches, "double")(*self.inputs.columns())
        )

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Predict from encoded features, evaluating each distinct feature vector only once."""
        unique_keys, inverse = ranked(build_sort_keys(codes))
        unique_indices = np.zeros(len(unique_keys), np.intp)
        unique_indices[inverse] = np.arange(len(inverse))
        router = RowRouter(codes.take(unique_indices, axis=1))
        predictions = np.full(len(unique_indices), self.start)
        for tree in self.trees:
            router.follow(tree)
            router.add_values(tree, predictions)
        return predictions.take(inverse)

    def swapped_values(
        self, codes: np.ndarray, replacement_codes: np.ndarray
    ) -> np.ndarray:
        """Return a row of baseline predictions, then one row per feature with it replaced."""
        feature_indices, row_indices = np.nonzero(codes != replacement_codes)
        num_rows = codes.shape[1]
        variants = codes.take(
            np.concatenate([np.arange(num_rows), row_indices]), axis=1
        )
        variants[feature_indices, num_rows + np.arange(len(row_indices))] = (
            replacement_codes[feature_indices, row_indices]
        )
        predictions = self.values(variants)
        result = np.tile(predictions[:num_rows], (len(codes) + 1, 1))
        result[feature_indices + 1, row_indices] = predictions[num_rows:]
        return result

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the nodes as a table, and the base prediction, settings and feature names as JSON."""
        nodes = np.concatenate(self.trees, dtype=NODE_DTYPE)
        tree_ids = np.repeat(np.arange(len(self.trees)), list(map(len, self.trees)))
        table = pa.table(
            {
                "tree": tree_ids,
                **{name: nodes[name].copy() for name in NODE_DTYPE.names},
            }
        )
        write_table(spark.createDataFrame(table), f"{path}/trees")
        metadata = {"inputs": asdict(self.inputs), "settings": asdict(self.settings)}
        write_json(spark, f"{path}/regressor.json", {**metadata, "start": self.start})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the ensemble saved at ``path``."""
        metadata = read_json(spark, f"{path}/regressor.json")
        table = spark.read.parquet(f"{path}/trees").toArrow()
        table = table.sort_by([("tree", "ascending"), ("number", "ascending")])
        nodes = np.empty(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        trees = np.split(nodes, np.flatnonzero(nodes["number"] == 1)[1:])
        inputs = FeatureColumns(**metadata["inputs"])
        settings = TreeSettings(**metadata["settings"])
        return cls(inputs, settings, metadata["start"], trees)


@dataclass
class ErrorCurves:
    """Training and validation MAE for the base prediction and after each boosting round."""

    fitted: list[float] = field(default_factory=list)
    held_out: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The earliest round, starting from 1, with the lowest validation error."""
        return 1 + int(np.argmin(self.held_out[1:]))

    def has_stalled(self, patience: int) -> bool:
        """Return whether the validation error has not improved for ``patience`` rounds."""
        num_rounds = len(self.held_out) - 1
        return num_rounds > 0 and num_rounds - self.best_round >= patience


@dataclass(frozen=True)
class TrainValidationRows:
    """Input rows for a worker group, each flagged as training or validation."""

    inputs: FeatureColumns
    rows: DataFrame
    dealt_by: Column
    members: int

    def stored(self) -> Self:
        """Return a copy with the rows materialized for reuse across fits."""
        return replace(self, rows=materialize(self.rows))

    def boost(
        self,
        settings: TreeSettings,
        patience: int | None = None,
        fitted_errors: bool = True,
    ) -> tuple[TreeEnsemble, ErrorCurves]:
        """Run boosting. Keep only the error curves if ``patience`` is set, else only the trees."""
        worker_fn = partial(
            _fit_on_worker, self.inputs, settings, patience, fitted_errors=fitted_errors
        )
        return run_worker_group(self.rows, self.dealt_by, self.members, worker_fn)

    def compare(
        self,
        candidates: Mapping[int, TreeSettings],
        patience: int,
        on_complete: Callable[[int, ErrorCurves], None],
    ) -> None:
        """Fit all candidates in one worker group, reporting validation errors as each finishes."""
        worker_fn = partial(
            _evaluate_candidates_on_worker, self.inputs, candidates, patience
        )
        run_worker_group(
            self.rows,
            self.dealt_by,
            self.members,
            worker_fn,
            lambda result: on_complete(*result),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with an ``id``, materialized once for reuse across fits.

    Row subsampling depends only on the seed, the tree number and the row ids.
    """

    inputs: FeatureColumns
    rows: DataFrame
    count: int
    fits: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        inputs: Sequence[str] = INPUTS,
        keep: Sequence[str] = (),
        fits: int = 1,
    ) -> Self:
        """Materialize the id, label and features, plus the ``keep`` columns used for filtering.

        When several ``fits`` run concurrently, each gets fewer workers, which reduces waiting.
        """
        text_columns, numeric_columns = split_columns_by_type(rows.select(*inputs))
        rows, metrics = materialize_with_metrics(
            rows.select("id", LABEL, *inputs, *keep), n=F.count("*")
        )
        if not metrics["n"]:
            raise ValueError("There are no labelled rows to learn from")
        feature_columns = FeatureColumns(numeric_columns, text_columns)
        if fits > 1 and metrics["n"] > _ROWS_AT_ONCE:
            rows = materialize(
                _repartition_by_features(rows, feature_columns, metrics["n"])
            )
        return cls(feature_columns, rows, metrics["n"], fits)

    def fit(
        self, settings: TreeSettings, row_filter: Column | None = None
    ) -> TreeEnsemble:
        """Train on the rows matching ``row_filter`` (default: all). Other rows have no effect."""
        return self.marked(lit(True), row_filter).boost(settings)[0]

    def watch(
        self, settings: TreeSettings, is_train: Column, patience: int
    ) -> ErrorCurves:
        """Train on ``is_train`` rows with early stopping on the rest; return the error curves."""
        return self.marked(is_train).boost(settings, patience)[1]

    def marked(
        self, is_train: Column, row_filter: Column | None = None
    ) -> TrainValidationRows:
        """Filter and flag rows for a worker group, grouping identical features in large datasets."""
        inputs = self.inputs
        rows = self.rows if row_filter is None else self.rows.where(row_filter)
        rows = rows.select(*inputs.columns(), "id", LABEL, is_train.alias("_fitted"))
        num_workers = choose_worker_count(rows.sparkSession, self.count, self.fits)
        if self.count <= _ROWS_AT_ONCE:
            return TrainValidationRows(inputs, rows, col("id"), num_workers)

        def group_partition(batches: Batches) -> Batches:
            if partition_batches := list(batches):
                yield from _group_identical_rows(
                    pa.Table.from_batches(partition_batches), inputs
                ).to_batches()

        schema_df = rows.withColumns(
            {name: array(lit(None).cast(dtype)) for name, dtype in _LIST_COLUMNS}
        )
        partitioned_df = (
            rows
            if self.fits > 1
            else _repartition_by_features(rows, inputs, self.count)
        )
        grouped_df = map_batches(partitioned_df, group_partition, schema_df.schema)
        return TrainValidationRows(inputs, grouped_df, array_min("id"), num_workers)


def _repartition_by_features(
    rows: DataFrame, inputs: FeatureColumns, count: int
) -> DataFrame:
    """Co-locate identical feature vectors in balanced partitions, splitting skewed keys by id."""
    return rows.repartitionByRange(
        count // _ROWS_AT_ONCE + 1, xxhash64(*inputs.names), "id"
    )


def _group_identical_rows(rows: pa.Table, inputs: FeatureColumns) -> pa.Table:
    """Group rows by encoded features and training flag, collecting ids and labels into lists."""
    codes = inputs.codes(rows.select(inputs.names).columns)
    keys = build_sort_keys(np.vstack([codes, rows["_fitted"].to_numpy()]))
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    grouped = rows.take(order[starts])
    for name, dtype in _LIST_COLUMNS:
        lists = RaggedArray(
            rows[name].to_numpy().astype(dtype)[order], lengths_to_offsets(lengths)
        ).to_lists()
        grouped = grouped.set_column(rows.column_names.index(name), name, lists)
    return grouped


def _fit_on_worker(
    inputs: FeatureColumns,
    settings: TreeSettings,
    patience: int | None,
    rows: pa.Table,
    team: Team,
    fitted_errors: bool = True,
) -> tuple[TreeEnsemble, ErrorCurves]:
    """Run one worker's part of a fit. Keep the errors if ``patience`` is set, else the trees."""
    (train, validation), counts, units = _split_train_validation(rows, inputs, team)
    bins, histogram_builder = _build_global_bins(train.codes, len(inputs.numeric), team)
    release_memory()

    def compute_global_means(*sums: float) -> list[float]:
        return (
            team.combined(np.array(sums), np.add) * units / np.maximum(counts, 1)
        ).tolist()

    def record_errors() -> None:
        errors = compute_global_means(
            train.error_sum() if fitted_errors else 0, validation.error_sum()
        )
        if fitted_errors:
            curves.fitted.append(errors[0])
        curves.held_out.append(errors[1])

    train.predicted[:] = validation.predicted[:] = base_prediction = (
        compute_global_means(train.label_sum(), 0)[0]
    )
    grower = TreeGrower(
        settings, bins, units[0], partial(team.combined, combine=np.add)
    )
    num_rounds, trees, curves = 0, [], ErrorCurves()
    record_errors()
    if state := team.restore():
        num_rounds, train.predicted, validation.predicted, trees, curves = state
    while num_rounds < settings.trees and not curves.has_stalled(patience or math.inf):
        num_rounds += 1
        tree = grower.grow(
            num_rounds,
            BinnedRows(train.router, histogram_builder),
            train.drawn(settings, num_rounds),
        )
        train.router.add_values(tree, train.predicted)
        if patience:
            validation.router.follow(tree)
            validation.router.add_values(tree, validation.predicted)
            record_errors()
        elif team.member == 0:
            trees.append(tree)
        if num_rounds % _TREES_PER_CHECKPOINT == 0:
            if sum(map(len, trees)) > _MAX_NODES:
                raise ValueError(
                    f"Over {_MAX_NODES:,} nodes; grow fewer or shallower trees"
                )
            team.checkpoint(
                (num_rounds, train.predicted, validation.predicted, trees, curves)
            )
    return TreeEnsemble(inputs, settings, base_prediction, trees), curves


def _evaluate_candidates_on_worker(
    inputs: FeatureColumns,
    candidates: Mapping[int, TreeSettings],
    patience: int,
    rows: pa.Table,
    team: Team,
) -> None:
    """Run one worker's part of several fits with early stopping, reporting each as it finishes."""
    (train, validation), counts, units = _split_train_validation(rows, inputs, team)
    bins, histogram_builder = _build_global_bins(train.codes, len(inputs.numeric), team)
    release_memory()
    all_reduce_sum = partial(team.combined, combine=np.add)

    def compute_global_means(split_index: int, *sums: float) -> list[float]:
        return (
            all_reduce_sum(np.array(sums))
            * units[split_index]
            / max(counts[split_index], 1)
        ).tolist()

    train.predicted[:] = validation.predicted[:] = compute_global_means(
        0, train.label_sum()
    )[0]
    initial_state = (
        train.predicted,
        validation.predicted,
        compute_global_means(1, validation.error_sum()),
    )
    num_rounds, states = team.restore() or (0, dict.fromkeys(candidates, initial_state))
    active_fits: dict[int, WorkerFitState] = {}
    for key, state in states.items():
        grower = TreeGrower(candidates[key], bins, units[0], all_reduce_sum)
        fit = active_fits[key] = WorkerFitState(
            grower, train.fork(), validation.fork(), []
        )
        fit.fitted.predicted[:], fit.held_out.predicted[:], fit.errors[:] = state
    while active_fits:
        num_rounds += 1
        errors = compute_global_means(
            1,
            *grow_in_step(
                list(active_fits.values()), num_rounds, histogram_builder, team
            ),
        )
        for (key, fit), error in zip(list(active_fits.items()), errors):
            fit.errors.append(error)
            curves = ErrorCurves(held_out=fit.errors)
            if num_rounds == candidates[key].trees or curves.has_stalled(patience):
                team.report(len(candidates) - len(active_fits), (key, curves))
                del active_fits[key]
        if num_rounds % _TREES_PER_CHECKPOINT == 0:
            team.checkpoint(
                (num_rounds, {key: fit.state for key, fit in active_fits.items()})
            )


def _split_train_validation(
    rows: pa.Table, inputs: FeatureColumns, team: Team
) -> tuple[list[Cohorts], np.ndarray, np.ndarray]:
    """Return this worker's train/validation splits, with global row counts and fixed-point units."""
    if not pa.types.is_list(rows["id"].type):
        rows = _group_identical_rows(rows, inputs)
    masks = rows["_fitted"], pc.invert(rows["_fitted"])
    labels = [pc.list_flatten(rows[LABEL].filter(mask)).to_numpy() for mask in masks]
    counts = team.combined(np.array(list(map(len, labels))), np.add)
    if not counts[0]:
        raise ValueError("There are no labelled rows to learn from")
    # Sums are exact up to 2 ** 53 units. Scaling labels to 2 ** 50 leaves 8x headroom for residuals.
    max_abs_labels = [np.abs(split_labels).max(initial=0) for split_labels in labels]
    units = np.ldexp(
        1.0, np.frexp(counts * team.combined(max_abs_labels, np.maximum))[1] - 50
    )

    def build_split(mask: pa.ChunkedArray, labels: np.ndarray, unit: float) -> Cohorts:
        codes = inputs.codes([rows[name].filter(mask) for name in inputs.names])
        ids = RaggedArray.from_lists(rows["id"].filter(mask).combine_chunks())
        return Cohorts(codes, ids, labels, unit)

    return list(map(build_split, masks, labels, units)), counts, units


def _build_global_bins(
    codes: np.ndarray, num_numeric: int, team: Team
) -> tuple[FeatureBins, HistogramBuilder]:
    """Build feature bins from all workers' training rows, and a histogram builder for local rows."""
    distinct_codes = team.combined(
        list(map(np.unique, codes)),
        lambda left, right: list(map(np.union1d, left, right)),
    )
    offsets = lengths_to_offsets(list(map(len, distinct_codes)))
    bin_indices = np.empty(codes.shape, np.int32)
    for feature_index, bin_codes in enumerate(distinct_codes):
        bin_indices[feature_index] = (
            np.searchsorted(bin_codes, codes[feature_index]) + offsets[feature_index]
        )
    return FeatureBins.of(distinct_codes, num_numeric), HistogramBuilder(
        bin_indices, int(offsets[-1])
    )
