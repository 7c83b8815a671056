"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. For two words within distance 2, some intermediate word is within distance 1 of each, and
its codeword is within distance 4 of both. The codewords within distance 4 of a word (either one or
six) therefore serve as hash keys, and any such pair is guaranteed to share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

# The [23, 12, 7] code and its generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
WORD_BITS, INDEX_BITS, PARITY_BITS = 23, 12, 11
GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# Bit offset and width of each fingerprint segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Largest Hamming distance that guarantees at least two segments differ by at most two bits each.
MAX_DISTANCE = 5

_LIST_RADIUS, _LIST_LENGTH = 4, 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. A codeword's syndrome is zero."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (PARITY_BITS + shift) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    weights = range(_LIST_RADIUS + 1)
    bit_combinations = (
        bits for weight in weights for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    patterns = patterns[np.argsort(compute_syndromes(patterns), kind="stable")]
    syndromes = compute_syndromes(patterns)
    table = np.full((1 << PARITY_BITS, _LIST_LENGTH), -1)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


def find_nearby_codeword_indices(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within distance 4 of each word, padded with -1."""
    patterns = errors[compute_syndromes(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> PARITY_BITS)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int, errors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``fingerprints`` and their hash keys, one pair of arrays per segment.

    Fingerprints within Hamming distance ``max_distance`` share at least one key. Each key combines
    a segment with the decoded next segment. Up to distance 2, at least one segment matches exactly,
    so the leading segment is used as is, giving about 16 keys of 33 bits. Up to distance 5, two
    segments differ by at most two bits each, so both are decoded, giving about 85 keys of 24 bits.
    """
    words = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    decoded = [find_nearby_codeword_indices(segment, errors) for segment in words]
    for segment_index, segment in enumerate(words):
        leading = (segment[:, None] if max_distance <= 2 else decoded[segment_index])[
            :, :, None
        ]
        following = decoded[(segment_index + 1) % len(SEGMENTS)][:, None, :]
        is_valid = (leading >= 0) & (following >= 0)
        keys = (segment_index << WORD_BITS | leading) << INDEX_BITS | following
        yield np.nonzero(is_valid)[0], keys[is_valid]
