"""Multiple-instance learning with a leaky noisy-or: only bags have labels, and one instance can make a bag positive.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. A bag is positive unless
all of its instances and the *leak* are negative. The leak models causes that no feature captures. Weights are
non-negative, so benign features can't cancel out a predictive one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_log = logging.getLogger(__name__)

# L1 and L2 regularisation strengths. The L1 penalty keeps the weights sparse.
_L1, _L2 = 0.5, 0.005
# Initial log-odds of the bias and leak, and the strength of their regularisation towards that value.
_START, _ANCHOR = -4.0, 0.5
_MAX_STEPS = 2000
_CONVERGENCE_TOLERANCE = 1e-2


class Bags(NamedTuple):
    """Sparse bag data: ``features[i]`` occurs in ``instances[i]``, and instance ``j`` belongs to ``bags[j]``."""

    features: np.ndarray
    instances: np.ndarray
    bags: np.ndarray
    n_bags: int


@dataclass(frozen=True)
class NoisyOr:
    """A leaky noisy-or model. ``bias`` and ``leak`` are log-odds."""

    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray, n_features: int
    ) -> NoisyOr:
        """Maximise the penalised likelihood of the bag labels with Rprop (sign-based updates, adaptive step sizes).

        ``sample_weights`` gives the weight of each bag in the likelihood.
        """
        params = np.concatenate((np.ones(n_features), [_START, _START]))
        step_sizes = np.full(len(params), 0.1)
        signs = np.zeros(len(params))
        for _ in range(_MAX_STEPS):
            gradient = cls(params[:-2], *params[-2:])._gradient(
                bags, labels, sample_weights
            )
            if np.abs(gradient).max() < _CONVERGENCE_TOLERANCE:
                break
            sign_product = np.sign(gradient) * signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
                0.5,
            )
            signs = np.sign(gradient) * (sign_product >= 0)
            params = params - signs * step_sizes
            params[:-2] = np.maximum(params[:-2], 0)
            # Cap the bias, or it would substitute for the weights and zero-weight features could not be pruned.
            params[-2] = min(params[-2], _START)
        else:
            _log.warning("The noisy-or model still changed after %d steps.", _MAX_STEPS)
        return cls(params[:-2], *params[-2:].tolist())

    def scores(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability of each instance and each bag."""
        instance_hazards, bag_hazards = self._hazards(bags)
        return -np.expm1(-instance_hazards), -np.expm1(-bag_hazards)

    def _hazards(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the hazard, ``-log P(negative)``, of each instance and each bag. Hazards are additive within a bag."""
        logits = self.bias + np.bincount(
            bags.instances, self.weights[bags.features], len(bags.bags)
        )
        hazards = np.logaddexp(0, logits)
        return hazards, np.logaddexp(0, self.leak) + np.bincount(
            bags.bags, hazards, bags.n_bags
        )

    def _gradient(
        self, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the loss gradient for the weights, bias and leak. It is zero for weights clipped at their bound."""
        instance_scores, bag_scores = self.scores(bags)
        grad_hazards = sample_weights * (1 - labels / bag_scores)
        grad_logits = grad_hazards[bags.bags] * instance_scores
        grad_weights = np.bincount(
            bags.features, grad_logits[bags.instances], len(self.weights)
        )
        grad_weights = grad_weights + _L1 + 2 * _L2 * self.weights
        grad_weights[(self.weights == 0) & (grad_weights > 0)] = 0
        grad_bias = grad_logits.sum() + _ANCHOR * (self.bias - _START)
        grad_leak = grad_hazards.sum() / (1 + np.exp(-self.leak)) + _ANCHOR * (
            self.leak - _START
        )
        return np.concatenate((grad_weights, [grad_bias, grad_leak]))
