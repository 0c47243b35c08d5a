"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

A tag sequence's score is the sum of the feature weights of its positive tokens, plus a coupling
weight for each adjacent positive pair; with two tags, any transition matrix reduces to that single
parameter. The forward and backward recursions are evaluated by recursive doubling, so the cost per
token is the same for one long sequence as for many short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.batches import to_byte_buffer, iter_slices
from reelrank.llm.descent import minimize

FEATURE_DTYPE = np.dtype("<u4")

# Maximum number of tasks that send a partial gradient to the driver.
MAX_PARTIAL_GRADIENTS = 64

# Probabilities saturate in double precision beyond this; clipping keeps products of odds finite.
_MAX_LOG_ODDS = 100.0
_TOKENS_PER_SLICE = 2**15


class Posterior(NamedTuple):
    """Per-token marginals and the log partition function.

    ``marked`` is the probability that a token is positive, and ``with_previous`` the probability
    that both it and the previous token are.
    """

    marked: np.ndarray
    with_previous: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF whose ``weights`` are one per feature, then 0 for unknown features, bias and coupling.

    Sequences are passed as a matrix with one row of feature IDs per token, plus their ``offsets``.
    """

    weights: np.ndarray

    def posterior(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Compute exact marginals with the forward-backward algorithm."""
        bias, coupling = self.weights[-2:]
        scores = bias + sum(self.weights.take(column) for column in features.T)
        odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        within_sequence = _within_sequence_mask(offsets)
        transitions = np.where(within_sequence, np.exp(coupling), 1.0)
        forward = _forward_odds(odds, transitions[:-1])
        backward = _forward_odds(odds[::-1], transitions[:0:-1])[::-1]
        posterior_odds = forward * backward / odds
        marginals = posterior_odds / (1 + posterior_odds)
        previous_odds = (transitions * within_sequence)[:-1] * np.roll(forward, 1)
        return Posterior(
            marginals,
            marginals * previous_odds / (1 + previous_odds),
            np.log1p(forward).sum(),
        )


def train_crf(
    sequences: DataFrame,
    n_features: int,
    l2_penalty: float,
    max_passes: int,
    tolerance: float,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood on persisted rows of packed ``features`` and one-byte ``tags``.

    Each pass runs forward-backward on the executors and sums the expected feature counts.
    ``l2_penalty`` is the precision of a Gaussian prior on the weights.
    """
    n_weights = n_features + 3
    sequences = sequences.coalesce(MAX_PARTIAL_GRADIENTS)
    n_tokens, observed = _aggregate_counts(sequences, None, n_weights)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = _aggregate_counts(
            sequences, LinearChainCRF(weights), n_weights
        )
        loss = log_partition - weights @ observed + l2_penalty / 2 * (weights @ weights)
        return loss, expected - observed + l2_penalty * weights

    initial_weights = np.zeros(n_weights)
    initial_weights[-2] = np.log((observed[-2] + 0.5) / (n_tokens - observed[-2] + 1))
    if not observed.any():
        return LinearChainCRF(initial_weights)
    return LinearChainCRF(
        minimize(
            loss_and_gradient,
            initial_weights,
            observed / 4 + l2_penalty,
            max_passes,
            tolerance,
        )
    )


def _aggregate_counts(
    sequences: DataFrame, model: LinearChainCRF | None, n_weights: int
) -> tuple[float, np.ndarray]:
    """Return the log partition function and expected feature counts.

    If ``model`` is None, return the token count and observed feature counts instead.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_weights)
        for batch in batches:
            for row_slice in iter_slices(batch["tags"], _TOKENS_PER_SLICE):
                _add_counts(sums, batch[row_slice], model)
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sequences.mapInArrow(sum_partition, "sums binary").collect()
    sums = sum(
        (np.frombuffer(row.sums) for row in partial_sums), np.zeros(1 + n_weights)
    )
    sums[-3] = 0
    return sums[0], sums[1:]


def _add_counts(
    sums: np.ndarray, batch: pa.RecordBatch, model: LinearChainCRF | None
) -> None:
    tags, offsets = to_byte_buffer(batch["tags"])
    if not len(tags):
        return
    features = (
        to_byte_buffer(batch["features"])[0]
        .view(FEATURE_DTYPE)
        .astype(np.intp)
        .reshape(len(tags), -1)
    )
    if model:
        marginals, pair_marginals, total = model.posterior(features, offsets)
    else:
        marginals, total = tags.astype(float), len(tags)
        pair_marginals = (
            marginals * np.roll(marginals, 1) * _within_sequence_mask(offsets)[:-1]
        )
    for column in features.T:
        np.add.at(sums[1:], column, marginals)
    sums[[0, -2, -1]] += total, marginals.sum(), pair_marginals.sum()


def _within_sequence_mask(offsets: np.ndarray) -> np.ndarray:
    """Return whether each gap (before every token and after the last) is inside a sequence."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each token's odds of being positive, given the tokens up to and including it."""
    return _solve_recurrence(odds * transitions, odds, np.ones(len(odds)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return all iterates of ``x = (a * x + b) / (c * x + 1)``, starting from 0.

    Two consecutive steps compose into one of the same form, which allows recursive doubling.
    """
    if len(a) < 2:
        return b
    (a1, a2), (b1, b2), (c1, c2) = (
        (coeffs[:-1:2], coeffs[1::2]) for coeffs in (a, b, c)
    )
    d, values = c2 * b1 + 1, b.copy()
    values[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) / d, (a2 * b1 + b2) / d, (c2 * a1 + c1) / d
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
