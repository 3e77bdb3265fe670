"""Place rows on shards with a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. Shards take
turns, each claiming the first free slot it prefers, until the table is full. Slots end
up even to within one per shard, and most keep their shard when one is added or removed.
Placing a row is one look-up by the hash of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Shard number of every slot. `size` must be prime, so that stepping by any skip
    visits every slot, and at least the number of shards."""
    if not shards or size < len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("need at least one shard and a prime table size that is no smaller than their number")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table = np.full(size, -1, np.int32)
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + skip[shard]) % size
        table[at[shard]] = shard
    return table


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """`rows` with `shard`, the name of the shard that the `keys` columns hash to. Equal
    keys share a shard; null keys count as one more key. An existing `shard` column is
    replaced. The broadcast table has `size` rows, whatever the input."""
    spark = rows.sparkSession
    named = [(slot, shards[s]) for slot, s in enumerate(lookup_table(shards, size).tolist())]
    table = F.broadcast(spark.createDataFrame(named, "slot int, shard string"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    return rows.select(F.struct(*[rows[c] for c in rows.columns if c != "shard"]).alias("row"), slot.alias("slot")).join(table, "slot").select("row.*", "shard")
