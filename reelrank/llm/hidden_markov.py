"""Hidden Markov models over integer symbols: exact likelihoods and distributed Baum-Welch.

Uses the scaled forward-backward recursions of Rabiner (1989). Each matrix product advances many
sequences by one time step, which keeps the per-step overhead low even for short sequences.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    range_sums,
    iter_slices,
    sum_over_partitions,
)
from reelrank.operators.tiles import expand_ranges

SLICE_BYTES = 2**20

# Favor self-transitions at initialization, so states first learn features that persist in a text.
INITIAL_SELF_TRANSITION_PROB = 0.95

# Total pseudocount that smooths each state's emissions towards the symbol frequencies.
PRIOR_TOKENS = 500.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each non-empty sequence, summed over all state paths."""
        positions, steps = _time_major_layout(offsets)
        _, scales = self._forward(
            self.emission.take(_reorder_symbols(symbols, positions), axis=0), steps
        )
        return range_sums(np.log10(scales[positions], dtype=np.float64), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return stacked rows: natural log-likelihood, then start, transition and emission counts."""
        positions, steps = _time_major_layout(offsets)
        symbols = _reorder_symbols(symbols, positions)
        weighted_emissions = self.emission.take(symbols, axis=0)
        posterior, scales = self._forward(weighted_emissions, steps)
        weighted_emissions /= scales[:, None]
        transition_sums = np.zeros(self.transition.shape)
        transition_t = self.transition.T.copy()
        for step, previous in pairwise(reversed(steps)):
            active = slice(previous.start, previous.start + step.stop - step.start)
            transition_sums += np.dot(posterior[active].T, weighted_emissions[step])
            beta = np.dot(weighted_emissions[step], transition_t)
            weighted_emissions[active] *= beta
            posterior[active] *= beta
        log_likelihood = np.full(len(self.start), np.log(scales).sum(dtype=np.float64))
        start_counts = posterior[steps[0]].sum(axis=0, dtype=np.float64)
        emission_counts = _sum_by_symbol(posterior, symbols, len(self.emission))
        return np.vstack(
            [
                log_likelihood,
                start_counts,
                transition_sums * self.transition,
                emission_counts,
            ]
        )

    def _forward(
        self, emission_probs: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's filtered state distribution and probability given earlier tokens."""
        alpha = np.empty_like(emission_probs)
        scales = np.empty((len(emission_probs), 1), emission_probs.dtype)
        ones = np.ones((len(self.start), 1), emission_probs.dtype)
        predicted = np.tile(self.start, (steps[0].stop, 1))
        for step in steps:
            current, scale = alpha[step], scales[step]
            np.multiply(predicted[: len(current)], emission_probs[step], out=current)
            current /= np.dot(current, ones, out=scale)
            predicted = np.dot(current, self.transition)
        return alpha, scales[:, 0]


def get_symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the integer dtype used to pack sequences over a vocabulary of ``n_symbols``."""
    return np.dtype("<u2" if n_symbols <= 2**16 else "<u4")


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    max_iterations: int,
    tolerance: float,
    seed: int,
) -> tuple[HiddenMarkovModel, list[float]]:
    """Fit a model to a binary column of non-empty sequences packed as ``get_symbol_dtype``.

    Each iteration sums the expected counts of all sequences across partitions. Training stops when
    the gain in per-token log-likelihood is decreasing and below ``tolerance`` nats. Returns the
    model and the per-token log-likelihood of each iteration. If there are no sequences, every state
    uses ``frequencies`` as its emission distribution.
    """
    model = _init_model(frequencies, n_states, seed)
    history = []
    for _ in range(max_iterations):
        counts = _compute_expected_counts(sequences, model)
        log_likelihood, starts, transitions, emissions = np.split(
            counts, [1, 2, 2 + n_states]
        )
        model = _normalize_counts(
            starts[0] + 1,
            transitions + 1,
            emissions + PRIOR_TOKENS * frequencies[:, None],
        )
        if not emissions.any():
            break
        history.append(float(log_likelihood[0, 0] / emissions.sum()))
        gains = np.diff(history)
        if len(gains) > 1 and gains[-1] < min(tolerance, gains[-2]):
            break
    return model, history


def _init_model(frequencies: np.ndarray, n_states: int, seed: int) -> HiddenMarkovModel:
    noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), n_states))
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return _normalize_counts(
        np.ones(n_states), transitions, frequencies[:, None] * noise
    )


def _normalize_counts(
    starts: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> HiddenMarkovModel:
    tables = zip((starts, transitions, emissions), (0, 1, 0))
    return HiddenMarkovModel(
        *(
            (table / table.sum(axis, keepdims=True)).astype(np.float32)
            for table, axis in tables
        )
    )


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in iter_slices(batch[0], SLICE_BYTES):
            data, offsets = to_byte_buffer(batch[0][rows])
            counts += model.expected_counts(data.view(dtype), offsets // dtype.itemsize)

    n_symbols, n_states = model.emission.shape
    dtype = get_symbol_dtype(n_symbols)
    return sum_over_partitions(
        sequences, accumulate, (2 + n_states + n_symbols, n_states)
    )


def _time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Compute a layout that orders tokens by time step, then by descending sequence length.

    Returns each token's position in the layout and the slice for each time step. The sequences that
    continue to the next step form a prefix of each slice.
    """
    lengths = np.diff(offsets)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    bounds = lengths_to_offsets(len(lengths) - np.bincount(lengths).cumsum()[:-1])
    positions = bounds[expand_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        rank, lengths
    )
    return positions, [slice(start, end) for start, end in pairwise(bounds.tolist())]


def _reorder_symbols(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    reordered = np.empty(len(symbols), np.intp)
    reordered[positions] = symbols
    return reordered


def _sum_by_symbol(
    posterior: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum the posterior rows by symbol, in blocks that fit in the CPU cache."""
    sums = np.zeros((posterior.shape[1], n_symbols))
    n_blocks = len(symbols) // 16_384 + 1
    for rows, keys in zip(
        np.array_split(posterior, n_blocks), np.array_split(symbols, n_blocks)
    ):
        for state_sums, weights in zip(sums, rows.T):
            state_sums += np.bincount(keys, weights, n_symbols)
    return sums.T
