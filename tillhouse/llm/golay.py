"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. Its
nearby codewords are those within distance 4: either the nearest alone, or the nearest and five more.
Equivalently, they are the nearest codewords of the word and of all words at distance 1. Words at
distance 1 therefore each have the other's nearest codeword nearby, and words at distance 2 share
the nearest codeword of an intermediate word.

A fingerprint is split into segments of 23, 23 and 18 bits. Three differing bits fall into one of two
cases, each covered by its own keys of at least 30 bits:

* One segment matches and the next one (cyclically) differs in at most two bits. The keys combine
  each segment's bits with the nearby codewords of the next.
* Each segment differs in one bit. Then one half of the last segment matches, and both fingerprints
  generate the pair of nearest codewords for one's first segment and the other's second segment.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
WORD_BITS, CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

_INDEX_BITS = WORD_BITS - CHECK_BITS
_MAX_NEARBY_CODEWORDS = 6
_HALF_BITS = (64 - 2 * WORD_BITS) // 2


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_patterns() -> np.ndarray:
    """List each syndrome's error patterns of up to four bits by weight, padded with the first."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    syndrome_table = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns.tolist(), compute_syndromes(patterns).tolist()
    ):
        syndrome_table[syndrome].append(pattern)
    return np.array(
        [row + row[:1] * (_MAX_NEARBY_CODEWORDS - len(row)) for row in syndrome_table],
        np.int32,
    )


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word; the nearest comes first and is used as padding."""
    return (words[:, None] ^ _ERROR_PATTERNS[compute_syndromes(words)]) >> CHECK_BITS


def compute_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys; int64 fingerprints within `MAX_DISTANCE` bits share a key."""
    unsigned = fingerprints.view(np.uint64)
    segments = [
        (unsigned >> WORD_BITS * n).astype(np.int64) % (1 << WORD_BITS)
        for n in range(3)
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    tables = [
        segments[n][:, None] << _INDEX_BITS | codewords[(n + 1) % 3] for n in range(3)
    ]

    first = codewords[0] << _INDEX_BITS
    second = codewords[1]
    codeword_pairs = np.hstack([first | second[:, :1], first[:, :1] | second])
    for half in divmod(segments[2], 1 << _HALF_BITS):
        tables.append(codeword_pairs << _HALF_BITS | half[:, None])

    keys = np.sort(
        np.hstack([keys * len(tables) + n for n, keys in enumerate(tables)]), axis=1
    )
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], keys[is_first_occurrence]
