"""MinHash signatures, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014) for word shingles."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tideloom.llm.words import Words, distinct, counts_to_offsets, splitmix64


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold, LSH parameters and sketching operations for near-duplicate detection.

    With the defaults, a pair with a Jaccard similarity of exactly 0.85 shares no band with probability 3e-7, and one
    at 0.8 with probability 6e-5. The false negative rate of the sketch filter is below ``sketch_miss``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 6
    sketch_bits: int = 512
    sketch_miss: float = 1e-8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.sketch_bits % 64:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sketch a multiple of 64 bits"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lower-casing.

        A text with fewer than ``shingle_words`` words yields a single shingle; a text without words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = words.windows(self.shingle_words, hashes)[2]
        offsets = counts_to_offsets(
            np.maximum(words.counts - self.shingle_words + 1, 0)
        )
        shingle_sets = [
            distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            shingle_sets[text_idx] = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum hash of each set under each permutation, or zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint32)
        if sizes.any():
            values = np.concatenate(shingle_sets).astype(np.uint32)
            non_empty = np.flatnonzero(sizes)
            starts = counts_to_offsets(sizes)[non_empty]
            permuted = np.empty_like(values)
            for sample, (multiplier, xor_mask) in enumerate(
                splitmix64(np.arange(self.samples)).view(np.uint32).reshape(-1, 2)
            ):
                np.multiply(
                    np.bitwise_xor(values, xor_mask, out=permuted),
                    multiplier | 1,
                    out=permuted,
                )
                signatures[non_empty, sample] = np.minimum.reduceat(permuted, starts)
        return signatures

    def _numbered(self, signatures: np.ndarray) -> np.ndarray:
        return splitmix64(np.arange(self.samples, dtype=np.uint64) << 32 | signatures)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            self._numbered(signatures)
            .reshape(-1, self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build odd sketches: each sample flips one bit, so shared samples cancel when two sketches are XORed."""
        bit_positions = (
            self._numbered(signatures) % np.uint64(self.sketch_bits)
        ).astype(np.int64)
        flat_positions = (
            np.arange(len(signatures))[:, None] * self.sketch_bits + bit_positions
        )
        flip_counts = np.bincount(
            flat_positions.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return (
            np.packbits(flip_counts & 1)
            .view(np.uint64)
            .reshape(-1, self.sketch_bits // 64)
        )

    def estimate(self, hamming_distance: np.ndarray | int) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * np.asarray(hamming_distance, float) / self.sketch_bits, 1e-300
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability below ``sketch_miss``.

        The number of differing samples is binomially distributed, and each one sets at most two bits in the XOR.
        """
        tail_prob, match_prob = 0.0, self.threshold
        for mismatches in range(self.samples, 0, -1):
            tail_prob += (
                math.comb(self.samples, mismatches)
                * (1 - match_prob) ** mismatches
                * match_prob ** (self.samples - mismatches)
            )
            if tail_prob >= self.sketch_miss:
                return float(self.estimate(2 * mismatches))
        return 1.0

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold in exact integer arithmetic, given intersection sizes and summed set sizes."""
        ratio = Fraction(str(self.threshold)).limit_denominator(1_000_000)
        return (
            intersection_sizes * ratio.denominator
            >= (size_sums - intersection_sizes) * ratio.numerator
        )
