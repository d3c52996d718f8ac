"""A factorization machine (Rendle, 2010) over binary term features.

The margin is the sum of a bias, a weight for each present term, and the dot product of the factors
of each pair of present terms. Pairwise interactions take time linear in the number of terms.
"""

from dataclasses import dataclass
from itertools import cycle

import numpy as np

_LEARNING_RATE = 0.5
# Scale down the learning rate for factors, since they affect all pairwise interactions at once.
_FACTOR_RATE = 0.1
_BATCH_SIZE = 4096
_DROPOUT = 0.3


@dataclass(frozen=True)
class Examples:
    """A sparse COO matrix of ``count`` examples: example ``rows[i]`` contains term ``terms[i]``."""

    count: int
    rows: np.ndarray
    terms: np.ndarray

    def total(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms of each example."""
        return np.bincount(self.rows, term_values[self.terms], self.count)

    def batch(self, batch_index: int, n_batches: int) -> "Examples":
        """Return one of ``n_batches`` mini-batches, with examples assigned round-robin."""
        in_batch = self.rows % n_batches == batch_index
        count = len(range(batch_index, self.count, n_batches))
        return Examples(count, self.rows[in_batch] // n_batches, self.terms[in_batch])

    def thinned(self, rng: np.random.Generator) -> "Examples":
        """Return the examples with random dropout applied to their terms."""
        keep_mask = rng.random(len(self.rows)) >= _DROPOUT
        return Examples(self.count, self.rows[keep_mask], self.terms[keep_mask])


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with ``weights`` of shape (n_terms,) and ``factors`` of shape (rank, n_terms)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0]

    def gradients(self, examples: Examples, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the total logistic loss with respect to bias, weights and factors."""
        probabilities, sums = self._forward(examples)
        errors = probabilities - labels

        def sum_by_term(example_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                examples.terms, example_values[examples.rows], len(self.weights)
            )

        weight_grad = sum_by_term(errors)
        factor_grad = np.reshape(
            [sum_by_term(errors * total) for total in sums], self.factors.shape
        )
        return [
            errors.sum(keepdims=True),
            weight_grad,
            factor_grad - self.factors * weight_grad,
        ]

    def _forward(self, examples: Examples) -> tuple[np.ndarray, list[np.ndarray]]:
        sums = [examples.total(dimension) for dimension in self.factors]
        margins = self.bias + examples.total(
            self.weights - (self.factors**2).sum(axis=0) / 2
        )
        margins += sum(total**2 for total in sums) / 2
        return np.exp(-np.logaddexp(0, -margins)), sums


def fit_factorization_machine(
    examples: Examples,
    labels: np.ndarray,
    weight_penalties: np.ndarray,
    rank: int = 4,
    factor_penalty: float = 1.0,
    steps: int = 300,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam and a fixed seed. With no examples, it favours class 0.

    L1 regularization sets most weights to exactly zero, so irrelevant terms do not accumulate in
    long texts. The L2 penalty on a term's factors grows with the noise from its examples. Dropout
    at each step lets a term that only co-occurred with others also contribute on its own.
    """
    n_terms = len(weight_penalties)
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    rng = np.random.default_rng(0)
    n_batches = examples.count // _BATCH_SIZE + 1
    batches = cycle(
        [(examples.batch(i, n_batches), labels[i::n_batches]) for i in range(n_batches)]
    )
    factors = rng.normal(0, 0.01, (rank, n_terms))
    model = FactorizationMachine(bias, weights := np.zeros(n_terms), factors)
    decay = factor_penalty * np.sqrt(1 + np.bincount(examples.terms, minlength=n_terms))
    bias_opt = _AdamOptimizer(bias)
    weight_opt = _AdamOptimizer(weights)
    factor_opt = _AdamOptimizer(factors)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        batch, batch_labels = next(batches)
        gradients = model.gradients(batch.thinned(rng), batch_labels)
        bias_grad, weight_grad, factor_grad = (
            n_batches * gradient for gradient in gradients
        )
        bias_opt.step(bias_grad, learning_rate)
        factor_opt.step(factor_grad + decay * factors, learning_rate * _FACTOR_RATE)
        shrinkage = weight_penalties * weight_opt.step(weight_grad, learning_rate)
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return model


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._mean = 0
        self._square = 0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        """Apply one update and return the effective step size for each parameter."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.95 * self._square + 0.05 * gradient**2
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - 0.95**self._steps)) + 1
        )
        self._values -= step_size * self._mean / (1 - 0.9**self._steps)
        return step_size
