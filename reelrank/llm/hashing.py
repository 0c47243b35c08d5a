"""Vectorized tokenization and hashing for batches of UTF-8 texts."""

import string

import numpy as np

# Odd multipliers: the 64-bit golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FINALIZER_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The class of each byte value. A token is a run of bytes of one class; class 0 separates tokens.
WORD_BYTE_CLASSES = np.array(
    [chr(byte) not in string.whitespace for byte in range(256)], np.uint8
)
WORD_PUNCTUATION_BYTE_CLASSES = WORD_BYTE_CLASSES + np.array(
    [chr(byte) in string.punctuation for byte in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in zip((30, 27), _FINALIZER_MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def find_tokens(
    data: np.ndarray,
    text_offsets: np.ndarray,
    byte_classes: np.ndarray = WORD_BYTE_CLASSES,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token start and end positions in ``data``, and each text's token offsets."""
    classes = byte_classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    return starts, ends, np.searchsorted(starts, text_offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, using differences of polynomial prefix hashes."""
    powers = np.full(len(data), GOLDEN_RATIO_64).cumprod()
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[::-1] * (data + np.uint8(1)), out=prefix_hashes[1:])
    inverse_power = np.uint64(pow(int(GOLDEN_RATIO_64), -len(data), 2**64))
    return mix64(
        (prefix_hashes[ends] - prefix_hashes[starts]) * powers[starts] * inverse_power
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + n_windows]
    return windows
