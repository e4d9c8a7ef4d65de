"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.
The shards take turns, each claiming the first slot on its list that is still
free, until the table is full. Shards so own the same number of slots, give or
take one, and few slots change hands when a shard is added or removed. A document
goes to the slot of its key's hash: one lookup in a small table that every task
holds, whatever the number of documents.

Rows with equal keys, repeated rows included, go to the same shard; a missing key
is a value like any other. Other columns are not read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime. The table stays below one megabyte, however many documents there are.
SLOTS = 65_537
MOST_SHARDS = 4_096


def fill_table(orders: Sequence[tuple[int, int]], slots: int = SLOTS) -> list[int]:
    """The shard of each slot, from each shard's ``(offset, skip)``.

    Shard i prefers the slots ``offset + k * skip`` modulo the size, which for a prime
    size and a skip between 1 and size - 1 is a permutation of all slots.
    """
    table = [-1] * slots
    places = [offset % slots for offset, _ in orders]
    left = slots
    while left:
        for shard, (_, skip) in enumerate(orders):
            at = places[shard]
            while table[at] >= 0:
                at = (at + skip) % slots
            table[at] = shard
            places[shard] = (at + skip) % slots
            left -= 1
            if not left:
                break
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)`` for the named shards, whose preferences follow from hashes of their names."""
    names = list(dict.fromkeys(shards))
    if not 0 < len(names) <= min(MOST_SHARDS, slots):
        raise ValueError(f"between 1 and {min(MOST_SHARDS, slots)} shards are needed")
    listed = spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(names)), "array<string>")).alias("i", "name"))
    orders = listed.select(
        "i",
        F.pmod(F.xxhash64(F.lit("offset"), "name"), F.lit(slots)).alias("offset"),
        (F.pmod(F.xxhash64(F.lit("skip"), "name"), F.lit(slots - 1)) + 1).alias("skip"),
    )
    table = fill_table([(r.offset, r.skip) for r in orders.orderBy("i").collect()], slots)
    owners = spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(table)), "array<int>")).alias("slot", "i"))
    return owners.join(F.broadcast(listed), "i").select("slot", F.col("name").alias("shard"))


def place(documents: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Per row: its key, the ``slot`` of the key's hash and the ``shard`` that owns it."""
    table = lookup_table(documents.sparkSession, shards, slots)
    hashed = documents.select(key, F.pmod(F.xxhash64(F.lit("place"), F.col(key)), F.lit(slots)).cast("int").alias("slot"))
    # The table has one row per slot: its size is fixed by ``slots``, not by the data.
    return hashed.join(F.broadcast(table), "slot").select(key, "slot", "shard")
