"""A factorization machine for sparse binary features (Rendle, 2010).

Each feature has a weight and a low-dimensional vector of latent factors. A sample's logit is the
bias, plus the weights of its features, plus the dot products of the factors of all its feature
pairs, which can be summed in linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketline.llm.batches import get_list_offsets

_BATCH_SIZE = 1024
_LEARNING_RATE = 0.5
_INIT_SCALE = 0.05


class SparseFeatureMatrix:
    """A sparse binary matrix with one row per set of feature indices."""

    def __init__(self, feature_sets: pa.ListArray):
        self.sizes = np.diff(get_list_offsets(feature_sets))
        self.rows = np.arange(len(feature_sets)).repeat(self.sizes)
        self.features = feature_sets.flatten().to_numpy().astype(np.int64)

    def sum_by_row(self, per_feature: np.ndarray) -> np.ndarray:
        """Sum each vector of per-feature values over the features present in each row."""
        entries = (vector[self.features] for vector in per_feature)
        return np.stack(
            [np.bincount(self.rows, vector, len(self.sizes)) for vector in entries]
        )

    def sum_by_feature(self, per_row: np.ndarray, feature_count: int) -> np.ndarray:
        """Sum each vector of per-row values over the rows that contain each feature."""
        return np.stack(
            [
                np.bincount(self.features, vector[self.rows], feature_count)
                for vector in per_row
            ]
        )


@dataclass
class FactorizationMachine:
    """A binary classifier: ``bias``, ``weights[feature]`` and ``factors[dimension, feature]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseFeatureMatrix) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(features)[0]

    def _forward(
        self, features: SparseFeatureMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        squared_norms = (self.factors**2).sum(axis=0)
        sums = features.sum_by_row(
            np.vstack([self.weights, squared_norms, self.factors])
        )
        linear = sums[0]
        self_interactions = sums[1]
        factor_sums = sums[2:]
        # Pairs grow quadratically with the feature count, so unscaled interactions would dominate
        # the linear term for long texts.
        scale = 1 / np.maximum(features.sizes - 1, 1)
        logits = (
            self.bias
            + linear
            + scale * ((factor_sums**2).sum(axis=0) - self_interactions) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums, scale

    def _gradients(
        self, features: SparseFeatureMatrix, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean log loss gradients for the bias and the stacked weights and factors."""
        predictions, factor_sums, scale = self._forward(features)
        errors = (predictions - labels) / len(labels)
        per_row = np.vstack([errors, errors * scale, errors * scale * factor_sums])
        sums = features.sum_by_feature(per_row, len(self.weights))
        return errors.sum(), np.vstack([sums[0], sums[2:] - sums[1] * self.factors])

    @classmethod
    def fit(
        cls,
        feature_sets: pa.ListArray,
        labels: np.ndarray,
        feature_count: int,
        rank: int,
        steps: int = 500,
        weight_penalty: float = 0.1,
        factor_penalty: float = 0.1,
    ) -> "FactorizationMachine":
        """Fit a model by minimizing log loss with proximal AdaGrad. Training is deterministic.

        An L1 penalty on the weights and a group lasso penalty on the factor vectors shrink
        uninformative features to zero, so they cannot accumulate in long texts.
        """
        rng = np.random.default_rng(0)
        parameters = rng.normal(0, _INIT_SCALE, (1 + rank, feature_count))
        prior_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)
        model = cls(np.log(prior_odds), parameters[0], parameters[1:])
        bias_accumulator = 1e-12
        accumulators = np.full((2, feature_count), 1e-12)
        penalties = np.array([[weight_penalty], [factor_penalty]]) / max(len(labels), 1)
        group_index = np.minimum(np.arange(1 + rank), 1)

        def group_squared_norms(values: np.ndarray) -> np.ndarray:
            return np.stack([values[0] ** 2, (values[1:] ** 2).sum(axis=0)])

        for _ in range(steps if feature_count else 0):
            batch = rng.choice(
                len(labels), min(len(labels), _BATCH_SIZE), replace=False
            )
            bias_gradient, gradients = model._gradients(
                SparseFeatureMatrix(feature_sets.take(batch)), labels[batch]
            )
            bias_accumulator += bias_gradient**2
            model.bias -= _LEARNING_RATE * bias_gradient / np.sqrt(bias_accumulator)
            accumulators += group_squared_norms(gradients)
            learning_rates = _LEARNING_RATE / np.sqrt(accumulators)
            parameters -= learning_rates[group_index] * gradients
            shrinkage = (
                learning_rates
                * penalties
                / np.sqrt(group_squared_norms(parameters) + 1e-24)
            )
            parameters *= np.maximum(1 - shrinkage, 0)[group_index]
        return model
