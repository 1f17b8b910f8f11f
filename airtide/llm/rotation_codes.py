"""Binary quantization of randomly rotated vectors, with correction factors (Gao and Long, 2024).

A unit vector is randomly rotated and quantized to the signs of its coordinates. Its correction
factor is the cosine similarity between the vector and its code. Dividing the code by this factor
gives the vector plus orthogonal noise with a uniformly random direction and a known norm, so inner
product estimates are unbiased and have a confidence bound.

Each vector is encoded under two independent rotations. A pair's similarity is estimated from the
first code of one vector and the second code of the other, so their quantization errors are also
independent and the original vectors are not needed.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for vectors of length ``dims``, with at least ``min_bits`` per rotation."""

    dims: int
    min_bits: int = 256
    seed: int = 42

    @property
    def bits(self) -> int:
        """Number of bits in each of a vector's two codes. Exceeding ``dims`` reduces the error."""
        return 64 * math.ceil(max(self.dims, self.min_bits) / 64)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes as a row of 64-bit words, and their correction factors."""
        rotated = np.hstack(
            [
                unit_vectors @ _rotation_matrix(self, rotation_index)[: self.dims]
                for rotation_index in (0, 1)
            ]
        )
        factors = np.abs(rotated).reshape(len(unit_vectors), 2, -1).sum(
            axis=2
        ) / math.sqrt(self.bits)
        return np.packbits(rotated > 0, axis=1).view(np.int64), factors.astype(
            np.float32
        )

    def estimate(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        other_codes: np.ndarray,
        other_factors: np.ndarray,
    ) -> np.ndarray:
        """Return unbiased estimates of pairwise cosine similarity between two sets of vectors."""

        def dequantize(
            codes: np.ndarray, factors: np.ndarray, rotation_index: int
        ) -> np.ndarray:
            signs = unpack_bits(codes)[
                :, rotation_index * self.bits : (rotation_index + 1) * self.bits
            ] - np.float32(0.5)
            return signs * (2 / math.sqrt(self.bits) / factors[:, rotation_index, None])

        left = dequantize(codes, factors, 0)
        right = dequantize(other_codes, other_factors, 1)
        return left @ _relative_rotation(self) @ right.T

    def error(
        self, factors: np.ndarray, other_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard error of each :meth:`estimate` at a true similarity of ``cosine``."""
        left_noise_sq = factors[:, 0, None] ** -2 - 1
        right_noise_sq = other_factors[:, 1] ** -2 - 1
        variance = (
            (left_noise_sq + right_noise_sq) * (1 - cosine**2)
            + left_noise_sq * right_noise_sq
        ) / (self.bits - 1)
        return np.sqrt(np.maximum(variance, 0))


@dataclass(frozen=True)
class Banding:
    """Bit-sampling LSH: each of the ``bands`` bucket keys samples ``band_bits`` bits of a code."""

    bands: int
    band_bits: int
    seed: int = 42

    @classmethod
    def reaching(
        cls, cosine: float, miss_rate: float, band_bits: int, code_bits: int, seed: int
    ) -> "Banding":
        """Choose the fewest bands whose false negative rate at ``cosine`` is at most ``miss_rate``.

        Each bit differs with probability angle / pi. All bands sample from the same ``code_bits``.
        """
        flip_prob = math.acos(cosine) / math.pi
        distance_probs = np.ones(1)
        for _ in range(code_bits):
            distance_probs = np.convolve(distance_probs, [1 - flip_prob, flip_prob])
        band_miss_probs = 1 - (1 - np.arange(code_bits + 1) / code_bits) ** band_bits
        num_bands = 1
        while (distance_probs := distance_probs * band_miss_probs).sum() > miss_rate:
            num_bands += 1
        return cls(num_bands, band_bits, seed)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in every band."""
        bits = unpack_bits(codes)
        rng = np.random.default_rng(self.seed)
        sampled_positions = rng.integers(
            bits.shape[1], size=(self.band_bits, self.bands)
        )
        keys = np.zeros((len(codes), self.bands), np.int64)
        for positions in sampled_positions:
            keys = keys << 1 | bits[:, positions]
        return keys


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack rows of 64-bit words into rows of bits."""
    return np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)


@lru_cache(maxsize=8)
def _rotation_matrix(quantizer: Quantizer, rotation_index: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix, seeded to be identical in every task."""
    gaussian = np.random.default_rng([quantizer.seed, rotation_index]).standard_normal(
        (quantizer.bits,) * 2
    )
    q, r = np.linalg.qr(gaussian)
    return q * np.sign(np.diag(r))


@lru_cache(maxsize=4)
def _relative_rotation(quantizer: Quantizer) -> np.ndarray:
    return (_rotation_matrix(quantizer, 0).T @ _rotation_matrix(quantizer, 1)).astype(
        np.float32
    )
