"""Sparse multinomial logistic regression and probability calibration."""

from typing import NamedTuple

import numpy as np

from seatledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    ragged_row_indices,
    row_sums,
    run_lengths,
)


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: column indices, values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, which has shape (classes, features)."""
        class_scores = [
            row_sums(row.take(self.columns) * self.values, self.bounds)
            for row in weights
        ]
        return np.stack(class_scores, axis=1)


class FtrlConfig(NamedTuple):
    """Hyperparameters for follow-the-regularised-leader (FTRL) with elastic-net penalties.

    ``alpha`` and ``beta`` set the per-coordinate learning rate, as in McMahan et al., "Ad Click
    Prediction: a View from the Trenches" (2013). ``l1`` keeps a weight at exactly zero until the
    magnitude of its accumulated linear term exceeds it, and ``l2`` shrinks the nonzero weights.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    batch_rows: int = 128

    def fit(
        self, features: SparseRows, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit weights of shape (classes, features), skipping rows with a negative label."""
        linear_term = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            shuffled_indices = rng.permutation(np.flatnonzero(labels >= 0))
            for start in range(0, len(shuffled_indices), self.batch_rows):
                batch_indices = shuffled_indices[start : start + self.batch_rows]
                self._step(
                    features.take(batch_indices),
                    labels[batch_indices],
                    linear_term,
                    grad_sq_sum,
                )
        return self._leader(linear_term, grad_sq_sum)

    def _leader(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the penalties."""
        soft_thresholded = np.sign(linear_term) * np.maximum(
            abs(linear_term) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def _step(
        self,
        batch: SparseRows,
        labels: np.ndarray,
        linear_term: np.ndarray,
        grad_sq_sum: np.ndarray,
    ) -> None:
        """Update the accumulators in place, only for the columns that occur in the batch."""
        active_cols, _ = run_lengths(np.sort(batch.columns))
        local_indices = np.zeros(linear_term.shape[1], np.intp)
        local_indices[active_cols] = np.arange(len(active_cols))
        batch = batch._replace(columns=local_indices.take(batch.columns))

        weights = self._leader(linear_term[:, active_cols], grad_sq_sum[:, active_cols])
        errors = softmax(batch.times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        row_indices = ragged_row_indices(np.diff(batch.bounds))
        gradient = np.stack(
            [
                np.bincount(batch.columns, error[row_indices] * batch.values)
                for error in errors.T
            ]
        )
        new_grad_sq_sum = grad_sq_sum[:, active_cols] + gradient**2
        inverse_lr_delta = (
            np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[:, active_cols])
        ) / self.alpha
        linear_term[:, active_cols] += gradient - inverse_lr_delta * weights
        grad_sq_sum[:, active_cols] = new_grad_sq_sum


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that best fits the held-out labels, or 1 if there are none.

    The log temperature has a standard normal prior. Without it, a perfectly classified sample would
    drive the temperature to zero.
    """

    def loss(temperature: float) -> float:
        label_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return np.log(temperature) ** 2 / 2 - np.log(label_probs + 1e-300).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))
