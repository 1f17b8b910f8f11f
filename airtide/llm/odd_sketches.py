"""Shingle sets, their MinHash bands and their odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples shared by two sets
cancel when their sketches are XORed, so the remaining bits reflect only the samples that differ.
Similar sets differ in few samples, so a short bitmap estimates that count almost exactly.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtide.llm.batches import sizes_to_offsets, find_run_starts, splitmix64

# Shingles hashed per block, small enough to stay in the CPU cache across all samples.
_BLOCK_SIZE = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    produces one shingle, and a null text or one without words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text so that a short text still fills a shingle without overlapping the next.
    offsets = sizes_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * width] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        hashes = splitmix64(hashes + padded[step : step + len(hashes)])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size].view(np.int64))
        for start, size in zip(offsets, sizes)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between two arrays of sketches."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


@dataclass(frozen=True)
class MinHashSketcher:
    """MinHash with ``bands`` bands of ``band_rows`` samples and an odd sketch of ``bits`` bits.

    With the defaults, two sets with similarity 0.75 share no band with probability about 2e-6.
    """

    bands: int = 48
    band_rows: int = 5
    bits: int = 1024
    seed: int = 42

    def __post_init__(self):
        if min(self.bands, self.band_rows, self.bits) < 1 or self.bits % 64:
            raise ValueError(
                "bands and band_rows must be positive, and bits a multiple of 64"
            )

    @property
    def samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.bands * self.band_rows

    def sign(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and odd sketches (as 64-bit words), each with one row per set."""
        sample_tags = np.arange(self.samples, dtype=np.uint64) << 32
        samples = splitmix64(self._minima(sets) | sample_tags)
        band_keys = samples.reshape(len(sets), self.bands, self.band_rows).sum(axis=2)
        bit_indices = (samples % self.bits).astype(np.intp) + self.bits * np.arange(
            len(sets)
        )[:, None]
        parity = np.zeros(len(sets) * self.bits, np.uint8)
        np.bitwise_xor.at(parity, bit_indices.ravel(), np.uint8(1))
        return band_keys.view(np.int64), np.packbits(parity).view(np.int64).reshape(
            len(sets), -1
        )

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming ``distance`` between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, 1e-300)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def max_distance(self, similarity: float, z_score: float = 5) -> int:
        """Return the distance cutoff for ``similarity``, allowing ``z_score`` standard errors."""
        differing_samples = 2 * self.samples * (1 - similarity)
        decay = math.exp(-4 * differing_samples / self.bits)
        sampling_variance = similarity * (1 - similarity) / self.samples
        sketch_variance = (self.bits * (1 / decay - 1) / 4 - differing_samples) / (
            2 * self.samples
        ) ** 2
        lower_bound = similarity - z_score * math.sqrt(
            sampling_variance + max(sketch_variance, 0)
        )
        return int(
            np.flatnonzero(self.estimate(np.arange(self.bits + 1)) >= lower_bound)[-1]
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit hashes."""
        seeds = np.arange(self.samples, dtype=np.uint64) + np.uint64(self.seed << 32)
        return splitmix64(seeds).astype(np.uint32) | 1

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(sets).astype(np.uint32) | 1
        set_indices = np.repeat(
            np.arange(len(sets), dtype=np.int32),
            [len(shingle_set) for shingle_set in sets],
        )
        minima = np.full((len(sets), self.samples), 0xFFFFFFFF, np.uint32)
        for pos in range(0, len(values), _BLOCK_SIZE):
            block, starts = values[pos : pos + _BLOCK_SIZE], find_run_starts(
                set_indices[pos : pos + _BLOCK_SIZE]
            )
            block_minima = [
                np.minimum.reduceat(block * factor, starts)
                for factor in self._multipliers
            ]
            rows = set_indices[pos + starts]
            minima[rows] = np.minimum(minima[rows], np.stack(block_minima, axis=1))
        return minima
