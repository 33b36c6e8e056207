"""Learned weights for the tokens in an element's `class`, `id` and `role` attributes.

The vocabulary is far too large for the trees to split on individual tokens. Two logistic
regressions therefore reduce an element's tokens to two log-odds, which are used as its features.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEWTON_STEPS, _RIDGE = 100, 0.5


class Lexicon(NamedTuple):
    """Per-token log-odds weights for containing main text, and for containing little else."""

    weights: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, token_lists: pa.ListArray, has_main: np.ndarray, is_mostly_main: np.ndarray
    ) -> "Lexicon":
        """Fit the weights from each element's token list and two labels."""
        tokens = token_lists.flatten().dictionary_encode()
        entries = (
            pc.list_parent_indices(token_lists).to_numpy(),
            tokens.indices.to_numpy(),
        )
        weights = (
            _fit_regression(*entries, labels).tolist()
            for labels in (has_main, is_mostly_main)
        )
        return cls(dict(zip(tokens.dictionary.to_pylist(), zip(*weights))))

    def log_odds(self, tokens: Iterable[str]) -> tuple[float, float]:
        """Sum each of the two weights over `tokens`, ignoring out-of-vocabulary tokens."""
        weights = [self.weights[token] for token in tokens if token in self.weights]
        return sum(main for main, _ in weights), sum(
            mostly_main for _, mostly_main in weights
        )


def _fit_regression(
    element_ids: np.ndarray, token_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by diagonal Newton steps, damped by tokens per element."""
    weights = np.zeros(token_ids.max(initial=-1) + 1)
    damping = np.bincount(element_ids)[element_ids]
    for _ in range(_NEWTON_STEPS):
        probs = (0.5 + np.tanh(np.bincount(element_ids, weights[token_ids]) / 2) / 2)[
            element_ids
        ]
        gradient = (
            np.bincount(token_ids, labels[element_ids] - probs) - _RIDGE * weights
        )
        weights += gradient / (
            np.bincount(token_ids, damping * probs * (1 - probs)) + _RIDGE
        )
    return weights
