"""MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014) for shingle sets.

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel in the XOR of their bitmaps,
so its popcount depends only on the samples that differ. The estimate is therefore most accurate for similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from sensorloom.llm.arrays import GOLDEN_RATIO_64, mix64

# A candidate pair is pruned only if its estimate is this many standard deviations below the threshold.
_SAFETY_DEVIATIONS = 6


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH band keys and odd sketches. The defaults miss about 1 in 8 million pairs at similarity 0.8."""

    bands: int = 40
    band_samples: int = 5
    sketch_words: int = 8
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1.5e-7, max_bands: int = 48
    ) -> "Sketcher":
        """Choose the largest band size that meets ``miss_rate`` at this similarity with at most ``max_bands`` bands."""
        for band_samples in range(8, 0, -1):
            band_miss_rate = max(1 - similarity**band_samples, miss_rate)
            bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
            if bands <= max_bands:
                break
        return cls(bands, band_samples)

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_samples

    @property
    def bits(self) -> int:
        """The size of an odd sketch in bits."""
        return 64 * self.sketch_words

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketches as 64-bit words, each with one row per set."""
        n_sets = len(offsets) - 1
        samples = mix64(
            self._minima(shingles, offsets)
            + GOLDEN_RATIO_64 * np.arange(self.samples, dtype=np.uint64)
        )
        band_keys = samples.reshape(n_sets, self.bands, self.band_samples).sum(axis=2)
        bit_indices = (samples % np.uint64(self.bits)).astype(
            np.int64
        ) + self.bits * np.arange(n_sets)[:, None]
        parity = np.packbits(
            np.bincount(bit_indices.ravel(), minlength=n_sets * self.bits) & 1
        )
        return band_keys.astype(np.int64), parity.view(np.int64).reshape(
            n_sets, self.sketch_words
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature. Shingles are hashes, so multiplication suffices as a permutation."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.samples, len(non_empty)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        signatures[non_empty] = min_hashes.T
        return signatures

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of sketch rows."""
        odd_bits = np.bitwise_count((left ^ right).view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        parity_bias = np.maximum(1 - 2 * np.arange(self.bits + 1) / self.bits, 1e-300)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)[
            odd_bits
        ]

    def least_estimate(self, similarity: float) -> float:
        """Return a lower confidence bound on the estimate for a pair with this true similarity."""
        expected_mismatches = self.samples * (1 - similarity)
        load = 8 * expected_mismatches / self.bits
        variance = (
            expected_mismatches * similarity
            + self.bits * (math.expm1(load) - load) / 16
        )
        return (
            similarity - (_SAFETY_DEVIATIONS * math.sqrt(variance) + 1) / self.samples
        )
