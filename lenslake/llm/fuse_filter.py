"""A static binary fuse filter over 64-bit keys (Graf and Lemire, 2022).

It has no false negatives and a false positive rate of 1 in 65,536, and uses about 18 bits per key.
"""

from __future__ import annotations

import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np

from lenslake.llm.hashing import scale_to_range, mix64

_HEADER = struct.Struct("<II")
_CELL_DTYPE = np.dtype("<u2")
_ARITY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """Maps each key to one cell in each of three consecutive segments. The XOR of those cells is its fingerprint."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from `keys`, which may contain duplicates."""
        keys = np.unique(keys)
        n_keys = max(len(keys), 2)
        # Segment length and size factor from the paper, for arity 3.
        segment_length = 1 << min(int(math.log(n_keys, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        n_cells = max(_ARITY, math.ceil(capacity / segment_length)) * segment_length
        attempts = (
            cls(seed, segment_length, np.zeros(n_cells, _CELL_DTYPE))
            for seed in itertools.count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        return cls(
            *_HEADER.unpack_from(data),
            np.frombuffer(data, _CELL_DTYPE, offset=_HEADER.size),
        )

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.seed, self.segment_length) + self.cells.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape (3, len(keys)), and their fingerprints."""
        hashes = mix64(keys, self.seed)
        first_segment = scale_to_range(
            hashes, len(self.cells) // self.segment_length - _ARITY + 1
        )
        steps = np.arange(_ARITY)[:, None]
        offsets = (mix64(hashes).view(np.int64) >> (steps * _MAX_SEGMENT_BITS)) & (
            self.segment_length - 1
        )
        return (first_segment + steps) * self.segment_length + offsets, hashes.astype(
            _CELL_DTYPE
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton (degree-one) cells layer by layer, then assign those cells in reverse order.

        Returns False if some keys can't be peeled with this seed.
        """
        cell_indices, fingerprints = self._locate(keys)
        degrees = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), _ARITY)
        )

        layers, frontier = [], np.arange(len(self.cells))
        while len(singletons := frontier[degrees[frontier] == 1]):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            frontier = cell_indices[:, peeled].ravel()
            np.subtract.at(degrees, frontier, 1)
            np.subtract.at(key_index_sums, frontier, np.tile(peeled, _ARITY))
        if degrees.any():
            return False
        for peeled, target_cells in reversed(layers):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[:, peeled]]
            )
        return True
