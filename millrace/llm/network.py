"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from millrace.llm.training import sigmoid

_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.0005
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999
_TEMPERATURE_GRID = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        hidden = (
            inputs - self.centre
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    calibration_share: float,
    feature_scales: np.ndarray | float = 1.0,
) -> Network:
    """Train on pre-shuffled rows, holding out the first ``calibration_share`` for calibration.

    Features are scaled to the standard deviations in ``feature_scales``. A smaller value reduces
    a feature's influence.
    """
    n_holdout = int(len(labels) * calibration_share)
    network = _train(
        inputs[n_holdout:], labels[n_holdout:], hidden_units, feature_scales
    )
    temperature = calibrate_temperature(
        network.logits(inputs[:n_holdout]), labels[:n_holdout]
    )
    return replace(network, temperature=temperature)


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 for empty input.

    Platt's label smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled = logits / _TEMPERATURE_GRID[:, None]
    losses = (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1)
    return float(_TEMPERATURE_GRID[losses.argmin()])


def _train(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    feature_scales: np.ndarray | float,
) -> Network:
    """Minimise the log loss with Adam. With no training rows, the network's logits are zero."""
    rng = np.random.default_rng(0)
    n_features = inputs.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), *parameters)
    centre = inputs.mean(axis=0)
    scale = (inputs.std(axis=0) + 1e-3) / feature_scales
    standardised = (inputs - centre) / scale
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = _compute_gradients(parameters, standardised[batch], labels[batch])
        bias_correction = (1 - _SQUARES_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        learning_rate = _LEARNING_RATE * bias_correction * (1 - step / _TRAINING_STEPS)
        for parameter, gradient, (mean, mean_square) in zip(
            parameters, gradients, moments
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            mean_square += (1 - _SQUARES_MOMENTUM) * (gradient**2 - mean_square)
            parameter -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
    return Network(centre, scale, *parameters)


def _compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]
