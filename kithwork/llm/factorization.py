"""A second-order factorization machine for binary classification.

See Rendle, "Factorization machines", 2010.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FeatureLoader = Callable[[np.ndarray], np.ndarray]

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.999


class Regularization(NamedTuple):
    """The L2 penalty on the factors and the feature dropout rate for each training step.

    When predictive features usually co-occur, each learns only part of the weight, and an example
    with just one of them is missed. Dropout makes each feature predictive on its own (Wager, Wang
    and Liang, "Dropout training as adaptive regularization", 2013).
    """

    factor_l2: float
    dropout: float


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are relative to the loss summed over all examples.

    Unregularized factors overfit when interactions do not matter, and dropout disrupts interactions
    when they do. Each regularization setting in ``restraints`` is therefore evaluated on a 20%
    validation split, and the best is used for the final fit.
    """

    n_factors: int = 8
    n_steps: int = 600
    batch_size: int = 256
    rate: float = 0.1
    factor_rate: float = 0.05
    weight_l1: float = 0.05
    restraints: tuple[Regularization, ...] = (
        Regularization(10.0, 0.3),
        Regularization(0.05, 0.0),
    )
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose log-odds are the sum of ``bias``, linear ``weights`` and pairwise interactions.

    An interaction is the dot product of two features' ``factors``. Linear and interaction terms
    are scaled by their feature values.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        factor_sums = features @ self.factors
        self_interactions = np.square(features) @ np.square(self.factors).sum(axis=1)
        interactions = (np.square(factor_sums).sum(axis=1) - self_interactions) / 2
        return (
            1
            + np.tanh(
                (self.bias + features @ self.weights + interactions).astype(float) / 2
            )
        ) / 2

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean logistic loss gradients for ``bias``, ``weights`` and ``factors``."""
        errors = ((self.probability(features) - labels) / len(labels)).astype(
            features.dtype
        )
        factor_grad = features.T @ (errors[:, None] * (features @ self.factors))
        factor_grad -= (errors @ np.square(features))[:, None] * self.factors
        return [errors.sum(keepdims=True), errors @ features, factor_grad]


def fit_factorization_machine(
    load_features: FeatureLoader, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model to boolean ``labels``. ``load_features`` maps example indices to feature rows."""
    indices = np.arange(len(labels))
    val_indices = indices[indices % 5 == 0]
    train_indices = indices[indices % 5 != 0]

    def validation_error(regularization: Regularization) -> float:
        model = _fit_with_adam(
            load_features, labels, train_indices, regularization, config
        )
        batches = np.array_split(val_indices, len(val_indices) // config.batch_size + 1)
        return sum(
            np.square(model.probability(load_features(b)) - labels[b]).sum()
            for b in batches
        )

    return _fit_with_adam(
        load_features,
        labels,
        indices,
        min(config.restraints, key=validation_error),
        config,
    )


def _fit_with_adam(
    load_features: FeatureLoader,
    labels: np.ndarray,
    indices: np.ndarray,
    regularization: Regularization,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the regularized logistic loss on the examples at ``indices`` using Adam."""
    rng = np.random.default_rng(config.seed)
    n_features = load_features(indices[:0]).shape[1]
    n_positive = labels[indices].sum()
    bias = np.log(
        [(n_positive + 0.1) / (len(indices) - n_positive + 1)], dtype=np.float32
    )
    weights = np.zeros(n_features, np.float32)
    factors = rng.normal(0, 0.01, (n_features, config.n_factors)).astype(np.float32)
    if n_positive in (0, len(indices)):
        return FactorizationMachine(bias, weights, 0 * factors)

    model = FactorizationMachine(bias, weights, factors)
    params = (bias, weights, factors)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    learning_rates = (config.rate, config.rate, config.factor_rate)
    for step, batch in zip(
        range(1, config.n_steps + 1), _iter_minibatches(indices, config.batch_size, rng)
    ):
        keep_mask = rng.random(n_features) >= regularization.dropout
        grads = model.gradient(load_features(batch) * keep_mask, labels[batch])
        grads[1] += config.weight_l1 / len(indices) * np.sign(weights)
        grads[2] += regularization.factor_l2 / len(indices) * factors
        lr_scale = (
            (1 - step / config.n_steps)
            * (1 - _MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, grad, m, v, lr in zip(
            params, grads, first_moments, second_moments, learning_rates
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _MEMORY) * (grad**2 - v)
            param -= lr * lr_scale * m / (np.sqrt(v) + 1e-8)
    return model


def _iter_minibatches(
    indices: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(indices), math.ceil(len(indices) / batch_size)
        )
