"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A *bag* has one label and one or more instances. Bags are represented by a feature matrix with one row
per instance, and an array giving the number of consecutive rows in each bag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stagebook.llm.arrays import lengths_to_offsets, local_indices

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 600, 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 2e-5


class _ForwardPass(NamedTuple):
    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Gated attention model that weights each encoded instance h by a per-bag softmax of ``focus @ (tanh(Vh) * sigmoid(Uh))``."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight within its bag."""
        result = self._forward(features, bag_sizes)
        return result.scores, result.weights

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each parameter."""
        hidden, signal, gate, weights, pooled, scores = self._forward(
            features, bag_sizes
        )
        d_logit = (scores - labels) / len(bag_sizes)
        d_instance_logit = np.repeat(d_logit, bag_sizes) * weights
        d_attention = d_instance_logit * (
            hidden @ self.output - np.repeat(pooled @ self.output, bag_sizes)
        )
        d_product = np.outer(d_attention, self.focus)
        d_signal = d_product * gate * (1 - signal**2)
        d_gate = d_product * signal * gate * (1 - gate)
        d_hidden = (
            np.outer(d_instance_logit, self.output)
            + d_signal @ self.signal.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_hidden * (1 - hidden**2)
        return AttentionModel(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            signal=hidden.T @ d_signal,
            gate=hidden.T @ d_gate,
            focus=d_attention @ (signal * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(features @ self.encoder + self.encoder_bias)
        signal = np.tanh(hidden @ self.signal)
        gate = _sigmoid(hidden @ self.gate)
        attention = (signal * gate) @ self.focus
        weights = np.exp(
            attention - np.repeat(np.maximum.reduceat(attention, bag_starts), bag_sizes)
        )
        weights /= np.repeat(np.add.reduceat(weights, bag_starts), bag_sizes)
        pooled = np.add.reduceat(weights[:, None] * hidden, bag_starts)
        return _ForwardPass(
            hidden,
            signal,
            gate,
            weights,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )


def init_random_model(num_features: int, rng: np.random.Generator) -> AttentionModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return AttentionModel(
        encoder=init_weights(num_features, _HIDDEN),
        encoder_bias=np.zeros(_HIDDEN, np.float32),
        signal=init_weights(_HIDDEN, _ATTENTION),
        gate=init_weights(_HIDDEN, _ATTENTION),
        focus=init_weights(_ATTENTION),
        output=init_weights(_HIDDEN),
        output_bias=np.zeros(1, np.float32),
    )


def fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train the model end to end on bag labels, using mini-batch Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    labels = labels.astype(np.float32)
    model = init_random_model(features.shape[1], rng)
    feature_mean = features.mean(axis=0, dtype=np.float32)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        bags = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        rows = np.repeat(bag_starts[bags], bag_sizes[bags]) + local_indices(
            bag_sizes[bags]
        )
        gradients = model.gradients(
            features[rows] - feature_mean, bag_sizes[bags], labels[bags]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_mean @ model.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
