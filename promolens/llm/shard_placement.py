"""Placing rows on shards through a permutation-filled lookup table.

Each shard orders the slots of a prime-sized table in its own way; shards
take turns claiming their next free slot until the table is full.  A row's
key is hashed to a slot, and the slot names the shard.  Every shard holds
nearly the same number of slots, and taking a shard away moves few other
rows.  The table has a fixed size, whatever the number of rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime; at least 100 slots a shard keep loads within 1 %


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) of every slot."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, and fewer than the slots of the table")
    if any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table's size must be prime, so that each shard's steps reach every slot")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1))
    table, turns, left = [-1] * size, [0] * len(shards), size
    while left:
        for shard, (first, step) in enumerate(steps):
            while table[slot := (first + turns[shard] * step) % size] >= 0:
                turns[shard] += 1
            table[slot] = shard
            left -= 1
            if not left:
                break
    return table


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE, shard: str = "shard",
          slot: str = "slot") -> DataFrame:
    """``rows`` with each row's ``slot`` and ``shard`` (columns of those
    names are replaced).  Equal keys share a slot; null is a key like any
    other.  Rows stay where they are: the table, whose size is fixed, is
    broadcast to them.
    """
    spark: SparkSession = rows.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))],
                                  f"`{slot}` int, `{shard}` string")
    placed = rows.withColumn("slot of the key", F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")).drop(slot, shard)
    return placed.withColumnRenamed("slot of the key", slot).join(F.broadcast(table), slot).select(
        *[c for c in rows.columns if c not in (slot, shard)], slot, shard)
