"""Logistic regression over sparse term counts, used for each link of a classifier chain."""

from dataclasses import dataclass, replace

import numpy as np

from wardway.llm.arrays import Ragged
from wardway.llm.boosted_trees import logistic
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

_FITTING_STEPS = 300


@dataclass(frozen=True)
class Design:
    """A sparse design matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @staticmethod
    def of_terms(terms: Ragged, counts: np.ndarray, n_features: int) -> "Design":
        """Build a sublinear term frequency matrix, so a term's first occurrence weighs most."""
        return Design(
            terms.owners(), terms.values, 1 + np.log(counts), (len(terms), n_features)
        )

    def with_column(self, values: np.ndarray) -> "Design":
        """Append a dense column."""
        n_rows, n_cols = self.shape
        return Design(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
            (n_rows, n_cols + 1),
        )

    def scaled(self, factors: np.ndarray) -> "Design":
        """Multiply the stored entries element-wise by ``factors``."""
        return replace(self, values=self.values * factors)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, design: Design) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return logistic(design.times(self.weights) + self.intercept)


def predict_out_of_fold(
    design: Design,
    target: np.ndarray,
    sample_weight: np.ndarray,
    fold_ids: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Predict each row with a model fitted only on the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        model = fit_logistic_model(
            design, target, sample_weight * (fold_ids != fold), l2_penalty
        )
        predictions[fold_ids == fold] = model.probabilities(design)[fold_ids == fold]
    return predictions


def fit_logistic_model(
    design: Design, target: np.ndarray, sample_weight: np.ndarray, l2_penalty: float
) -> LogisticModel:
    """Fit a sample-weighted logistic regression by accelerated proximal gradient descent.

    Coefficients are non-negative, so padding abusive text with benign text cannot lower its score.
    """
    augmented = design.with_column(np.ones(len(target)))
    n_cols = augmented.shape[1]
    # Derive per-coordinate step sizes from a bound on the curvature of the loss.
    step_sizes = 4 / np.maximum(
        augmented.transposed_times(sample_weight * augmented.times(np.ones(n_cols))), 1
    )
    shrinkage = 1 + step_sizes[:-1] * l2_penalty
    weights = lookahead = np.zeros(n_cols)
    for iteration in range(_FITTING_STEPS):
        residuals = sample_weight * (logistic(augmented.times(lookahead)) - target)
        updated = lookahead - step_sizes * augmented.transposed_times(residuals)
        updated[:-1] = np.maximum(updated[:-1] / shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return LogisticModel(weights[:-1], float(weights[-1]))
