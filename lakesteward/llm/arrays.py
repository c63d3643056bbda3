"""Small numpy building blocks for the work inside a task."""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A pseudo-random but one-to-one image of 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


_ROUND_FACTORS = mix64(np.arange(64)) | 1


def hash_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` codes, in the order of their starts."""
    hashes = codes.astype(np.uint64)
    for step, factor in zip(_doubling_steps(length), _ROUND_FACTORS):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of ``length`` values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end, each item's group and its place in it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs in any column from the one before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of equal rows."""
    firsts = np.flatnonzero(is_run_start(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that can't overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Descend by Adam with a falling step size, keeping the weights at or above ``lowest``."""
    weights = start
    momentum = np.zeros_like(start)
    energy = np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        momentum += 0.1 * (slope - momentum)
        energy += (slope**2 - energy) / min(step, 100)
        move = rate * (1 - step / steps) * momentum / (np.sqrt(energy) + 1e-12)
        weights = np.maximum(weights - move, lowest)
    return weights


def _doubling_steps(length: int) -> list[int]:
    """The shifts that grow runs of one into runs of ``length``, at most doubling each time."""
    return [min(1 << k, length - (1 << k)) for k in range((length - 1).bit_length())]
