"""64-bit hashes of word shingles (n-grams)."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def shingle_hashes(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Hash each shingle in order, as the sum of its word hashes weighted by an odd multiplier per position."""
    if not 0 < shingle_size <= len(words):
        return np.empty(0, np.int64)
    multipliers = _hash_values(b"%d" % position for position in range(shingle_size)) | 1
    return np.correlate(_hash_values(words), multipliers)


def _hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, values)), "<i8")
