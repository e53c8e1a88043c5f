"""Small logistic regression models over a few numeric and categorical features."""

from dataclasses import dataclass

import numpy as np

_QUANTILES = (0.1, 0.5, 0.9)
_EVEN_KNOTS = 5
_INTERCEPT_RIDGE = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: np.ndarray

    def __call__(self, design: np.ndarray) -> np.ndarray:
        return self.intercept + design @ self.weights


def fit_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    ridge: float = 1.0,
) -> LinearModel:
    """Fit ridge logistic regression by Newton's method. With no examples, all log-odds are 0."""
    design = np.column_stack([np.ones(len(design)), design])
    penalty = np.array([_INTERCEPT_RIDGE] + [ridge] * (design.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return np.sum(sample_weight * log_loss) + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weight * (probs - labels)) + penalty * weights
        weighted_design = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return LinearModel(float(weights[0]), weights[1:])


@dataclass(frozen=True)
class Basis:
    """One-hot encodes the leading categorical features and expands numeric ones to ramp functions.

    A linear model over this basis is piecewise linear in each numeric feature, and constant
    outside the range of the training data.
    """

    categories: list[np.ndarray]
    knots: list[np.ndarray]

    @classmethod
    def of(cls, examples: np.ndarray, n_categories: int) -> "Basis":
        def compute_knots(values: np.ndarray) -> np.ndarray:
            if not len(values):
                return values
            uniform_knots = np.linspace(values.min(), values.max(), _EVEN_KNOTS)
            return np.union1d(uniform_knots, np.quantile(values, _QUANTILES))

        categorical = examples.T[:n_categories]
        numeric = examples.T[n_categories:]
        return cls(list(map(np.unique, categorical)), list(map(compute_knots, numeric)))

    def __call__(self, examples: np.ndarray) -> np.ndarray:
        columns = examples.T[:, :, None]
        indicators = [
            column == categories for column, categories in zip(columns, self.categories)
        ]
        ramps = [
            np.clip((column - knots[:-1]) / np.diff(knots), 0, 1)
            for column, knots in zip(columns[len(indicators) :], self.knots)
        ]
        return np.hstack(indicators + ramps)
