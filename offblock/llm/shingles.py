"""Text shingling and set sketches: circulant MinHash signatures and parity bitmaps."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from offblock.llm.words import (
    Words,
    ngram_hashes,
    positions_within_groups,
    run_starts,
    mix64,
)

_UNIVERSE_BITS = 20
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set ``i`` is the sorted slice ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build word shingles, splitting on ASCII whitespace and ignoring ASCII case.

        A text with at least one word but fewer than ``shingle_size`` becomes a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        counts = words.counts
        text_indices = words.owners()
        is_complete = (
            positions_within_groups(counts)
            >= np.minimum(counts, shingle_size)[text_indices] - 1
        )
        hashes = ngram_hashes(words.hashes(), counts, shingle_size)[is_complete]
        text_indices = text_indices[is_complete]
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for start, end in itertools.pairwise(bounds.tolist()):
            hashes[start:end].sort()
        unique_indices = run_starts(text_indices, hashes)
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, bounds))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit checksums that together fingerprint each set."""
        prefix_sums = (
            np.cumsum(np.append(np.uint64(0), terms))
            for terms in (self.hashes, mix64(self.hashes))
        )
        return [np.diff(sums[self.bounds]).view(np.int64) for sums in prefix_sums]

    def parity_bitmaps(self) -> pa.Array:
        """Return a bitmap per set in which each shingle toggles one bit.

        The width is a power of two, with at least two bits per shingle. Shared shingles cancel out, so the Hamming
        distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
        """
        widths = 1 << np.ceil(np.log2(np.maximum(2 * self.sizes, 512))).astype(np.int64)
        offsets = np.append(0, np.cumsum(widths))
        bit_indices = np.repeat(offsets[:-1], self.sizes) + (
            self.hashes.view(np.int64) & np.repeat(widths - 1, self.sizes)
        )
        packed = np.packbits(
            np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
        )
        buffers = [
            None,
            pa.py_buffer((offsets // 8).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        return pa.Array.from_buffers(pa.binary(), len(widths), buffers)


class CirculantMinHash:
    """C-MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022).

    The first permutation, sigma, shuffles the universe into which shingles are hashed. The second, pi, is reused for
    every coordinate: coordinate k is the minimum over the set of pi circularly shifted by k positions. All of a
    shingle's values are therefore contiguous in pi and can be read with a single lookup.
    """

    def __init__(self, coordinates: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        self.sigma, self.pi = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        self._shifted = sliding_window_view(
            np.append(self.pi[-coordinates:], self.pi), coordinates
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set, with coordinates ordered by shift (1, 2, 3, ...)."""
        permuted = self.sigma[
            (sets.hashes >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        signatures = np.full(
            (len(sets.sizes), self._shifted.shape[1]), len(self.pi), np.int32
        )
        for signature, (start, end) in zip(
            signatures, itertools.pairwise(sets.bounds.tolist()), strict=True
        ):
            for chunk_start in range(start, end, _SHINGLES_PER_STEP):
                values = self._shifted[
                    permuted[chunk_start : min(chunk_start + _SHINGLES_PER_STEP, end)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures[:, ::-1]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band together with its index."""
    keys = np.arange(num_bands, dtype=np.uint64) << np.uint64(32)
    for coordinate in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + coordinate.astype(np.uint64))
    return keys.view(np.int64)
