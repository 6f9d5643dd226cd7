"""Small sets of hashes that tasks can ask before a shuffle: blocked Bloom filters, built by Spark.

A filter never misses a hash that it was given. It may hold others by chance, so an exact join has to
follow. Its size has an upper bound: beyond it, more hashes only make it less selective.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each hash, of which HASH_BITS are set inside one block of 64, and bits of all filters made together (128 MB).
BITS_EACH, HASH_BITS, MOST_BITS = 32, 5, 1 << 30


class HashFilter:
    """A broadcast filter that answers for whole arrays of well-mixed 64-bit hashes."""

    def __init__(self, blocks: Broadcast):
        self.blocks = blocks

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.blocks.value
        mask = np.zeros(hashes.shape, np.uint64)
        for i in range(HASH_BITS):
            mask |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
        return blocks[(hashes >> np.uint64(32)) * np.uint64(len(blocks)) >> np.uint64(32)] & mask == mask


def hash_filters(hashes: DataFrame, shard: Column | None = None) -> dict[int, HashFilter]:
    """One filter of the column `hash` for each value of `shard`, a small whole number with few values."""
    rows = hashes.select(F.col("hash"), (F.lit(0) if shard is None else shard).cast("int").alias("shard"))
    sizes = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    each = min(BITS_EACH, MOST_BITS / max(1, sum(sizes.values())))
    blocks = {s: max(1, round(n * each / 64)) for s, n in sizes.items()}
    if not sizes:
        return {}
    count = F.element_at(F.create_map(*(F.lit(x).cast(kind) for pair in blocks.items() for x, kind in zip(pair, ("int", "long")))), F.col("shard"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("hash", 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    mask = reduce(Column.bitwiseOR, map(bit, range(HASH_BITS)))
    slots = rows.select("shard", F.shiftright(F.shiftrightunsigned("hash", 32) * count, 32).alias("slot"), mask.alias("mask"))
    table = slots.groupBy("shard", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()  # MOST_BITS / 64 rows at most
    of, slot, masks = (table.column(c).to_numpy() for c in ("shard", "slot", "mask"))
    filters = {}
    for number, n in blocks.items():
        held = np.zeros(n, np.uint64)
        held[slot[of == number]] = masks[of == number].view(np.uint64)
        filters[number] = HashFilter(hashes.sparkSession.sparkContext.broadcast(held))
    return filters
