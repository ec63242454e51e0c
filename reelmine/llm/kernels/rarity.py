"""Order 64-bit hashes by ascending frequency, estimated from a fixed-size table of bucket counts."""

import numpy as np

N_BUCKETS = 1 << 20

_BUCKET_SHIFT = np.uint64(65 - N_BUCKETS.bit_length())


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Return the bucket index of each hash, taken from its high bits."""
    return (hashes >> _BUCKET_SHIFT).view(np.int64)


class RarestFirstOrder:
    """Maps hashes one-to-one to sort keys by replacing the bucket bits with the bucket's rank in ``counts``."""

    def __init__(self, counts: np.ndarray) -> None:
        self._flips = (
            np.argsort(np.argsort(counts, kind="stable")) ^ np.arange(N_BUCKETS)
        ).astype(np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return hashes ^ self._flips[buckets(hashes)] << _BUCKET_SHIFT
