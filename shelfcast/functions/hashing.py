"""NumPy integer hashing for random draws that are reproducible across tasks."""

import numpy as np

# SplitMix64 constants (Steele et al., 2014). All three are odd.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def hash_combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine hashes with integer values element-wise to produce new hashes."""
    return mix64(hashes + np.atleast_1d(values).astype(np.uint64) * GOLDEN)
