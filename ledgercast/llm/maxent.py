"""Scoring and training for the hashed maximum-entropy model, run on batches of encoded tokens within a task.

The model predicts a token's *slot* with a two-level hierarchical softmax: first its class, then its index within the
class. Each level is a softmax over the unigram prior plus one weight row per context feature. Feature hashing keeps
the table at a fixed size regardless of how many contexts the corpus contains (Goodman, 2001; Mikolov et al., 2011).
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

from ledgercast.llm.arrays import mix64

# Lookback offsets of each feature's context tokens: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))
CONTEXT_LENGTH = max(max(feature) for feature in FEATURES)
BOUNDARY = np.iinfo(
    np.uint16
).max  # padding code for the context before a text's first token
BATCH_TOKENS = 2048


@dataclass(frozen=True)
class MaxEnt:
    """``state`` has one row per hash bucket: a weight per softmax output, then AdaGrad's sum of squared gradients."""

    slot_of: np.ndarray  # indexed by token code
    slot_mass: (
        np.ndarray
    )  # smoothed token counts per slot, indexed by class and index within the class
    state: np.ndarray

    @cached_property
    def _weights(self) -> np.ndarray:
        return _copy_with_builtin_dtype(self.state[:, :-1])

    @cached_property
    def _priors(self) -> np.ndarray:
        """Unnormalized priors: one row of within-class priors per class, then a final row of class priors."""
        return _copy_with_builtin_dtype(
            np.vstack([self.slot_mass, self.slot_mass.sum(axis=1)])
        )

    def log10_slot_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding tokens."""
        positions = np.flatnonzero(codes != BOUNDARY)
        scores = np.zeros(len(positions))
        for start in range(0, len(positions), BATCH_TOKENS):
            _, probs, target_indices = self._predict(
                self._weights, codes, positions[start : start + BATCH_TOKENS]
            )
            scores[start : start + BATCH_TOKENS] = (
                np.log10(probs.take(target_indices)).reshape(2, -1).sum(axis=0)
            )
        return scores

    def trained_on(
        self, codes: np.ndarray, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Return the state after one AdaGrad epoch over ``codes``, with the minibatch order shuffled by ``seed``."""
        weights = _copy_with_builtin_dtype(self.state[:, :-1])
        grad_sq_sums = _copy_with_builtin_dtype(self.state[:, -1])
        # View the weights as complex numbers to update two at a time.
        weight_pairs = weights.view(np.complex64).reshape(-1)
        width = weights.shape[1] // 2
        col_offsets = np.tile(np.arange(width), 2 * BATCH_TOKENS)
        positions = np.flatnonzero(codes != BOUNDARY)
        for start in np.random.default_rng(seed).permutation(
            range(0, len(positions), BATCH_TOKENS)
        ):
            rows_by_feature, grads, target_indices = self._predict(
                weights, codes, positions[start : start + BATCH_TOKENS]
            )
            grads.reshape(-1)[target_indices] -= 1
            squared_norms = np.einsum("ij,ij->i", grads, grads)
            for rows in rows_by_feature:
                np.add.at(grad_sq_sums, rows, squared_norms)
                updates = grads.ravel() * (
                    -learning_rate / np.sqrt(grad_sq_sums.take(rows))
                ).repeat(2 * width)
                np.add.at(
                    weight_pairs,
                    (rows * width).repeat(width) + col_offsets[: len(updates) // 2],
                    updates.view(np.complex64),
                )
        return np.column_stack([weights, grad_sq_sums])

    def _predict(
        self, weights: np.ndarray, codes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return weight row indices, softmax probabilities and flat target indices: class level, then within-class."""
        n_classes = len(self.slot_mass)
        class_ids, member_ids = np.divmod(
            self.slot_of.take(codes.take(positions)), n_classes
        )
        contexts = np.empty((len(FEATURES), len(positions)), np.uint64)
        for i, feature in enumerate(FEATURES):
            contexts[i] = i + 1
            for lag in feature:
                contexts[i] = contexts[i] << np.uint64(16) | codes.take(positions - lag)
        base_rows = mix64(contexts).view(np.int64)
        rows_by_feature = np.concatenate(
            [base_rows, base_rows + class_ids + 1], axis=1
        ) & (len(weights) - 1)

        probs = np.exp(
            reduce(np.add, (weights.take(rows, axis=0) for rows in rows_by_feature))
        )
        probs *= self._priors.take(
            np.concatenate([np.full_like(class_ids, n_classes), class_ids]), axis=0
        )
        probs /= np.einsum("ij->i", probs).repeat(n_classes).reshape(probs.shape)
        return (
            rows_by_feature,
            probs,
            np.arange(len(probs)) * n_classes + np.concatenate([class_ids, member_ids]),
        )


def _copy_with_builtin_dtype(values: np.ndarray) -> np.ndarray:
    """Copy to built-in float32. A deserialized array has its own dtype object, which makes ``np.add.at`` 10x slower."""
    copy = np.empty(values.shape, np.float32)
    copy[:] = values
    return copy
