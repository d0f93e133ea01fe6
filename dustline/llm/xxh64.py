"""Vectorized XXH64 over many short byte ranges of one buffer, where per-call overhead would otherwise dominate."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# XXH64 processes inputs of at least this length in stripes; these are delegated to the xxhash library.
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of ``data[start:end]`` for each (start, end) pair."""
    buffer = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data), "<u8", buffer, strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    indices_by_length = np.split(
        np.argsort(lengths, kind="stable"), np.bincount(lengths).cumsum()[:-1]
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(indices_by_length):
        if length == _STRIPE_BYTES:
            spans = zip(starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.fromiter(
                (
                    xxhash.xxh64_intdigest(buffer[start:end], seed)
                    for start, end in spans
                ),
                np.uint64,
            )
        elif len(indices):
            hashes[indices] = _hash_short_inputs(
                uint64_windows, starts[indices], length, seed
            )
    return hashes


def _hash_short_inputs(
    uint64_windows: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), seed + length, np.uint64) + _PRIME_5
    for offset in range(0, length - 7, 8):
        lane = _rotate_left(uint64_windows[starts + offset] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state ^ lane, 27) * _PRIME_1 + _PRIME_4
    if length & 4:
        lane = (uint64_windows[starts + (length & ~7)] & 0xFFFFFFFF) * _PRIME_1
        state = _rotate_left(state ^ lane, 23) * _PRIME_2 + _PRIME_3
    for offset in range(length & ~3, length):
        state = (
            _rotate_left(
                state ^ (uint64_windows[starts + offset] & 0xFF) * _PRIME_5, 11
            )
            * _PRIME_1
        )
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
