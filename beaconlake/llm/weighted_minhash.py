"""MinHash and Jaccard similarity for weighted sets, given as distinct keys and positive weights."""

from functools import cache

import numpy as np

from beaconlake.llm.tasks import mix64

_KEYS_PER_BATCH = 128
_UINT32_TO_UNIT_SCALE = np.float32(2.0**-32 * (1 - 2.0**-22))


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of per-key minimum weights divided by the sum of per-key maximum weights."""
    _, indices, other_indices = np.intersect1d(
        keys, other_keys, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(weights[indices], other_weights[other_indices]).sum(
        dtype=float
    )
    return intersection / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - intersection
    )


def compute_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` hashed samples using improved consistent weighted sampling (Ioffe, 2010).

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity. The
    random variates are hashed from the key and sample index, so no lookup table is needed.
    """
    key_hashes = mix64(keys.astype(np.uint64))
    log_weights = np.log(weights, dtype=np.float32)
    min_log_a = np.full(count, np.inf, np.float32)
    signature = np.zeros(count, np.uint64)
    sample_indices = np.arange(count)
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        batch_slice = slice(start, start + _KEYS_PER_BATCH)
        u1, u2, u3, u4, beta = _generate_uniforms(key_hashes[batch_slice], count)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[batch_slice, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=0)
        candidates = key_hashes[batch_slice][min_indices] + t[
            min_indices, sample_indices
        ].astype(np.int64).astype(np.uint64)
        signature = np.where(
            log_a[min_indices, sample_indices] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(log_a[min_indices, sample_indices], min_log_a)
    return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash ``num_bands`` equal LSH bands, salted by position so different bands do not match."""
    salted_hashes = mix64(signature ^ _generate_seeds(len(signature)))
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).astype(np.int64)


def _generate_uniforms(key_hashes: np.ndarray, count: int) -> np.ndarray:
    """Return five matrices of Uniform(0, 1) variates, with a row per key and ``count`` columns."""
    bits = mix64(key_hashes[:, None] + _generate_seeds((5 * count + 1) // 2)).view(
        np.uint32
    )[:, : 5 * count]
    variates = (
        bits.reshape(len(key_hashes), 5, count)
        .transpose(1, 0, 2)
        .astype(np.float32, order="C")
    )
    variates += 0.5
    variates *= _UINT32_TO_UNIT_SCALE
    return variates


@cache
def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64))
