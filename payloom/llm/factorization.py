"""A second-order factorization machine for binary classification on sparse features."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from payloom.arrays import RaggedArray

# Row 0 of the parameter matrix holds the linear weights; the other rows hold the latent factors.
_LINEAR, _FACTORS = 0, slice(1, None)


@dataclass(frozen=True)
class SparseRows:
    """The nonzero feature indices and values of each row. Rows must not be empty."""

    features: RaggedArray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        values = self.features.with_values(self.values).take(indices).values
        return type(self)(self.features.take(indices), values)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. Its last axis must be aligned with ``values``."""
        return np.add.reduceat(terms, self.features.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """``sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. A constant feature serves as the bias."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, features: int, rank: int) -> Self:
        """Initialize a model with zero weights and small random factors to break symmetry."""
        parameters = np.random.default_rng(0).normal(0, 0.01, (1 + rank, features))
        parameters[_LINEAR] = 0
        return cls(parameters.astype(np.float32))

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the logit of each row, in time linear in its number of nonzero features."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.logits(rows).astype(np.float64))

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        batches: np.ndarray,
        learning_rates: np.ndarray,
        penalty: float,
    ) -> Self:
        """Return a copy trained with one AdaGrad step on logistic loss per batch of row indices.

        ``learning_rates`` has one rate per feature; ``penalty`` is the L2 regularization strength.
        """
        model = type(self)(self.parameters.copy())
        grad_squares = np.full_like(model.parameters, 1e-3)
        for batch in batches:
            batch_rows = rows.take(batch)
            logits, terms, sums = model._forward(batch_rows)
            row_ids = batch_rows.features.owners
            term_grads = sums[:, row_ids] - terms
            term_grads[_LINEAR] = 1
            term_grads *= ((sigmoid(logits) - labels[batch]) / len(batch))[
                row_ids
            ] * batch_rows.values
            active, inverse = np.unique(batch_rows.features.values, return_inverse=True)
            gradient = np.array(
                [np.bincount(inverse, grad) for grad in term_grads], np.float32
            )
            gradient += penalty * model.parameters[:, active]
            grad_squares[:, active] = accumulated = (
                grad_squares[:, active] + gradient * gradient
            )
            model.parameters[:, active] -= (
                learning_rates[active] * gradient / np.sqrt(accumulated)
            )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Per factor, interactions are (square of sum - sum of squares) / 2."""
        terms = self.parameters.take(rows.features.values, axis=1) * rows.values
        sums = rows.row_sums(terms)
        square_of_sum = np.square(sums[_FACTORS]).sum(axis=0)
        sum_of_squares = rows.row_sums(np.square(terms[_FACTORS]).sum(axis=0))
        return sums[_LINEAR] + (square_of_sum - sum_of_squares) / 2, terms, sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-x))`` without overflow."""
    return (1 + np.tanh(logits / 2)) / 2
