"""A multiple instance learning classifier, trained on bags of feature vectors with one label each.

See Ilse et al., "Attention-based Deep Multiple Instance Learning" (ICML 2018). Each instance ``x``
is encoded as ``h = tanh(x E + b)``, with gated attention logit ``(tanh(h V) * sigmoid(h U)) w``.
A softmax over each bag turns the logits into weights, and a logistic unit scores the weighted mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from rowtide.llm.batches import lengths_to_offsets

type Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for the optimiser (Adam with L2 regularisation)."""

    encoding_size: int = 16
    attention_size: int = 8
    steps: int = 800
    batch_bags: int = 128
    learning_rate: float = 0.01
    penalty: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class GatedAttentionModel:
    """A fitted model: its ``weights`` and the ``centre`` subtracted from every instance."""

    centre: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> Self:
        """Train on ``bags``, each with one row per instance. With no bags, every score is 0.5."""
        rng = np.random.default_rng(config.seed)
        weights = init_weights(n_features, config, rng)
        if not len(bags):
            return cls(np.zeros(n_features), weights)

        centre = sum(bag.mean(axis=0, dtype=np.float64) for bag in bags) / len(bags)
        first_moments = dict.fromkeys(weights, 0.0)
        second_moments = dict.fromkeys(weights, 0.0)
        for step in range(1, config.steps + 1):
            batch = rng.choice(
                len(bags), min(len(bags), config.batch_bags), replace=False
            )
            instances = np.concatenate([bags[i] for i in batch]) - centre
            forward = ForwardPass(
                weights, instances, np.array([len(bags[i]) for i in batch])
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, grad in forward.gradient(labels[batch]).items():
                if not name.endswith("bias"):
                    grad = grad + config.penalty * weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                denom = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                weights[name] = (
                    weights[name] - lr * first_moments[name] / (1 - 0.9**step) / denom
                )
        return cls(centre, weights)

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Score bags given their concatenated ``instances`` and ``bag_sizes``. No bag may be empty."""
        return ForwardPass(self.weights, instances - self.centre, bag_sizes)


class ForwardPass:
    """The result of a forward pass: ``attention`` per instance and ``scores`` per bag."""

    def __init__(
        self, weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self._weights = weights
        self._instances = instances
        starts = lengths_to_offsets(bag_sizes)[:-1]
        self._bag = np.repeat(np.arange(len(bag_sizes)), bag_sizes)

        self._encoded = np.tanh(
            instances @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[self._bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy between the scores and ``labels``."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        grad_logits = (self.scores - labels) / len(labels)
        weighted_grad = grad_logits[self._bag] * self.attention
        grad_attn_logits = weighted_grad * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_product = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_grad, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": self._instances.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": (content * gate).T @ grad_attn_logits,
            "output": self._pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def init_weights(
    n_features: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    encoding_size = config.encoding_size
    attention_size = config.attention_size
    return {
        "encoder": sample_normal(n_features, encoding_size),
        "encoder_bias": np.zeros(encoding_size),
        "content": sample_normal(encoding_size, attention_size),
        "gate": sample_normal(encoding_size, attention_size),
        "attention": sample_normal(attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
