"""Factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a small vector of latent factors. The interaction between two
features is the dot product of their vectors. Pairs are never enumerated: for each factor, they sum
to (square of the sum - sum of the squares) / 2, so scoring is linear in the number of features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import offsets_to_parent_indices
from starmart.llm.quality.features import SparseRows

BATCH_SIZE = 64
LEARNING_RATE = 0.1
# L2 regularization of the weights and factors, applied only to the features present in a batch.
WEIGHT_DECAY, FACTOR_DECAY = 1e-4, 1e-2


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``parameters`` column per feature: its weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, num_factors: int, seed: int) -> Self:
        """Initialize a model with zero weights and small random factors to break symmetry."""
        parameters = np.random.default_rng(seed).normal(
            0, 0.01, (1 + num_factors, num_features)
        )
        parameters[0] = 0
        return cls(parameters.astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def trained(
        self, rows: pa.StructArray, labels: np.ndarray, steps: int, seed: int
    ) -> Self:
        """Return a copy after ``steps`` Adagrad updates on the log loss of random mini-batches."""
        model = type(self)(self.parameters.copy())
        grad_sq_sums = np.full_like(model.parameters, 1e-3)
        decay = np.full((len(grad_sq_sums), 1), FACTOR_DECAY)
        decay[0] = WEIGHT_DECAY
        for batch in np.random.default_rng(seed).integers(
            len(rows), size=(steps, BATCH_SIZE)
        ):
            feature_ids, grads = model.gradient(
                SparseRows.from_arrow(rows.take(batch)), labels[batch]
            )
            grads += decay * model.parameters[:, feature_ids]
            grad_sq_sums[:, feature_ids] += np.square(grads)
            model.parameters[:, feature_ids] -= (
                LEARNING_RATE * grads / np.sqrt(grad_sq_sums[:, feature_ids])
            )
        return model

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature IDs and the mean log loss gradient for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        row_ids = offsets_to_parent_indices(rows.bounds)
        grads = sums[:, row_ids] - terms
        grads[0] = 1
        grads *= ((probabilities - labels) / len(labels))[row_ids] * rows.values
        feature_ids, inverse_indices = np.unique(rows.features, return_inverse=True)
        return feature_ids, np.array(
            [np.bincount(inverse_indices, grad) for grad in grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = rows.bounds[:-1]
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1, dtype=np.float64)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), starts, dtype=np.float64
        )
        logits = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
