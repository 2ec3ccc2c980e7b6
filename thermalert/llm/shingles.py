"""Hashes of word shingles, computed on the bytes of many texts at once."""

import numpy as np

WORDS = 5

# Bytes as they count for words: A-Z lower-cased; white space separates.
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A fixed random number for each byte, and an odd multiplier for its place in a word.
_BYTE = np.random.default_rng(20_240_501).integers(0, 2**64, 256, np.uint64)[_LOWERED]
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the multiplier, and of its inverse; kept for the next text."""
    if len(_tables[0]) < n:
        inverse = np.uint64(pow(int(_PLACE), -1, 1 << 64))
        for i, base in enumerate((_PLACE, inverse)):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            _tables[i] = np.multiply.accumulate(steps)
    return _tables


def word_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every word in the bytes of a text.

    Each is a sum over the word's bytes of their numbers times powers of the
    multiplier, taken from running sums over the whole text.
    """
    size = len(data)
    inside = np.zeros(size + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_set(data: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text given as UTF-8 bytes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    out = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        out = out * _NEXT + hashes[i : i + len(out)]
    out = np.sort(mix(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
