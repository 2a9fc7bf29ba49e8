"""Online logistic regression with FTRL-Proximal (McMahan et al., KDD 2013)."""

import numpy as np


def logistic(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class FtrlProximal:
    """Optimizer with per-coordinate learning rate decay. A weight is zero until its summed gradient exceeds `l1`."""

    def __init__(
        self,
        num_features: int,
        intercept: float = 0.0,
        alpha: float = 0.3,
        beta: float = 1.0,
        l1: float = 2.0,
        l2: float = 1.0,
    ):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._first_intercept = intercept
        # The last coordinate is a bias term, active in every example, that adjusts the initial intercept.
        self._gradients = np.zeros(num_features + 1)
        self._squares = np.zeros(num_features + 1)

    def _weights(self, coordinates: np.ndarray | slice) -> np.ndarray:
        gradients = self._gradients[coordinates]
        thresholded = np.clip(gradients, -self._l1, self._l1) - gradients
        return thresholded / (
            (self._beta + np.sqrt(self._squares[coordinates])) / self._alpha + self._l2
        )

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the model on one sparse example, given as distinct feature indices and their values."""
        coordinates = np.append(feature_indices, -1)
        values = np.append(values, 1.0)
        weights = self._weights(coordinates)
        squares = self._squares[coordinates]
        gradient = (logistic(self._first_intercept + weights @ values) - label) * values
        self._squares[coordinates] = new_squares = squares + gradient**2
        self._gradients[coordinates] += (
            gradient - weights * (np.sqrt(new_squares) - np.sqrt(squares)) / self._alpha
        )

    def model(self) -> tuple[np.ndarray, float]:
        """Return the feature weights and the intercept."""
        weights = self._weights(slice(None))
        return weights[:-1], self._first_intercept + float(weights[-1])
