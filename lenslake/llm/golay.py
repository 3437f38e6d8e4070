"""Fuzzy join keys for 64-bit fingerprints, using the perfect (23, 12) Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose index is the word's
*primary* index. Its *nearby* indices are the primary indices of all words within distance 1; there are one or six.
Words at distance 1 have each other's primary index nearby, and words at distance 2 share a nearby index.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then either

- no segment differs in more than two bits. One segment is then equal, or two differ in one bit, so the
  fingerprints share three nearby indices, at least one of which is primary for each fingerprint; or
- one segment differs in three or four bits. Another is then equal, and the third shares a nearby index.

Each fingerprint has about a hundred keys. Both key types have over 30 bits, so unrelated fingerprints rarely collide.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np

MAX_DISTANCE = 4

_GENERATOR_POLYNOMIAL = 0b1100_0111_0101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_WORD_BITS = 23
_INDEX_BITS = 12
_CHECK_BITS = _WORD_BITS - _INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (bit offset, width) of each segment.


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word: its primary index, then its other nearby indices, padded with -1."""
    errors = _build_error_pattern_table()[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and join keys such that fingerprints within `MAX_DISTANCE` bits share at least one key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [nearby_indices(segment) for segment in segments]

    combos = np.array(
        [
            combo
            for combo in itertools.product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in combo
        ]
    )
    first, second, third = (
        nearby[:, columns] for nearby, columns in zip(indices, combos.T)
    )
    keys_by_type = [(first << 2 * _INDEX_BITS) | (second << _INDEX_BITS) | third]
    for exact_segment, fuzzy_segment in itertools.permutations(range(3), 2):
        keys_by_type.append(
            (segments[exact_segment][:, None] << _INDEX_BITS) | indices[fuzzy_segment]
        )

    keys = np.hstack(
        [
            keys | (key_type << 3 * _INDEX_BITS)
            for key_type, keys in enumerate(keys_by_type)
        ]
    )
    is_valid = keys >= 0
    return np.nonzero(is_valid)[0], keys[is_valid]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@functools.cache
def _build_error_pattern_table() -> np.ndarray:
    """Build a lookup table from each syndrome to the error patterns of its primary and other nearby codewords."""
    bits = [1 << position for position in range(_WORD_BITS)]
    errors = np.array(
        [
            sum(flipped)
            for weight in range(4)
            for flipped in itertools.combinations(bits, weight)
        ]
    )
    primary_errors = errors[np.argsort(_syndromes(errors))]
    bit_masks = np.array(bits)
    nearby_errors = (
        primary_errors[np.arange(len(primary_errors))[:, None] ^ _syndromes(bit_masks)]
        ^ bit_masks
    )

    table = np.full((len(primary_errors), _MAX_NEARBY_CODEWORDS), -1)
    for syndrome, error in enumerate(primary_errors):
        patterns = list(dict.fromkeys([error, *nearby_errors[syndrome]]))
        table[syndrome, : len(patterns)] = patterns
    return table
