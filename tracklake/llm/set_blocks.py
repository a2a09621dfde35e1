"""Blocking for set similarity joins: every pair that meets the Jaccard threshold is guaranteed to share a block.

Similar sets differ in few elements. If the elements are hashed into more partitions than there are differences,
some partitions of the two sets must be identical (Deng, Li, Wen and Feng, 2015). Partition hashes are fewer and far
more selective than individual elements, so they are the keys shuffled for every set. Similarity thresholds are
integer percentages, which keeps all bounds exact.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.scratch import materialize

_PARTITION_HASH_FACTOR = 0x2545F4914F6CDD1D


def compute_blocking_keys(
    elements: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, int]:
    """Return a set's `(keys, spare)`. Any non-identical set that meets `threshold_pct` shares more than `spare` keys.

    The partition count depends on the next power of two above the larger set's size, so a set near a boundary
    generates keys for both sides of it. The largest partitions are used because they are the most selective.
    """
    size = len(elements)
    if not _max_differences(size, threshold_pct):
        return np.empty(0, np.int64), 0
    keys = []
    for exponent in range(
        size.bit_length(), (100 * size // threshold_pct).bit_length() + 1
    ):
        num_partitions = _num_required_keys(1 << exponent, threshold_pct)
        partition_ids = elements % num_partitions
        hashes = (np.arange(num_partitions) * 64 + exponent) * _PARTITION_HASH_FACTOR
        np.add.at(hashes, partition_ids, elements)
        largest_first = np.lexsort(
            (hashes, -np.bincount(partition_ids, minlength=num_partitions))
        )
        keys.append(hashes[largest_first[: _num_required_keys(size, threshold_pct)]])
    return np.concatenate(keys), _num_spare_keys(
        threshold_pct * size // 100, threshold_pct
    )


def assign_blocks(keyed_sets: DataFrame) -> DataFrame:
    """Map (`set_id`, `keys`, `spare`) to (`set_id`, `block`). Sets sharing more than `spare` keys share a block.

    Each set can drop its `spare` most frequent keys, which prevents boilerplate from forming blocks.
    All sets that retain a key are assigned to one block, identified by the minimum set ID within two hops. A cluster
    of near-duplicates thus forms one block rather than one per key, while spurious matches do not merge transitively.
    """
    postings = keyed_sets.select("set_id", "spare", F.explode("keys").alias("key"))
    shared_keys = materialize(
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("first_holder"))
        .filter(F.col("holders") > 1)
    )
    rarest_keys = F.slice(
        "shared", 1, F.greatest(F.size("shared") - F.col("spare"), F.lit(0))
    )
    pruned_postings = materialize(
        postings.join(shared_keys, "key")
        .groupBy("set_id", "spare")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("holders", "key", "first_holder"))
            ).alias("shared")
        )
        .select(
            "set_id",
            rarest_keys["key"].alias("keys"),
            F.array_min(rarest_keys["first_holder"]).alias("neighbour"),
        )
        .select("set_id", "neighbour", F.explode("keys").alias("key"))
    )
    key_blocks = pruned_postings.groupBy("key").agg(
        F.min("neighbour").alias("block"), F.count("*").alias("holders")
    )
    return (
        pruned_postings.join(
            materialize(key_blocks.filter(F.col("holders") > 1)), "key"
        )
        .select("set_id", "block")
        .distinct()
    )


def _max_differences(size: int, threshold_pct: int) -> int:
    return size * (100 - threshold_pct) // threshold_pct


def _num_spare_keys(size: int, threshold_pct: int) -> int:
    return _max_differences(size, threshold_pct) // 4 + 2


def _num_required_keys(size: int, threshold_pct: int) -> int:
    return (
        _max_differences(size, threshold_pct) + 1 + _num_spare_keys(size, threshold_pct)
    )
