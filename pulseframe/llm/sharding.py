"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns, each claiming its next free slot, until the table is
full, so all own nearly the same number of slots, and adding or removing a shard
moves little besides the slots it gains or loses. Placing a row is one hash and
one lookup in the broadcast table, whose size is fixed by its parameter.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.tables import table_path

TABLE_SIZE = 65_537
SHARD_COUNT = 256


def _preference(name: str, size: int) -> tuple[int, int]:
    """First slot and step of a shard's walk over the table; a prime size makes it visit all slots."""
    digest = blake2b(name.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for each slot. ``size`` must be prime and exceed the shard count."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct and at least one")
    if size <= len(shards) or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size must be a prime above the number of shards, got {size}")
    owner = [-1] * size
    walks = [_preference(name, size) for name in shards]
    at = [first for first, _ in walks]
    free = size
    while True:
        for shard, (_, step) in enumerate(walks):
            slot = at[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot] = shard
            at[shard] = (slot + step) % size
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``(slot, shard)`` for all slots."""
    names = json.dumps([shards[owner] for owner in fill_slots(shards, size)])
    return spark.range(1).select(F.posexplode(F.from_json(F.lit(names), "array<string>")).alias("slot", "shard"))


def place(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` and ``shard`` columns, replacing any of those names.

    Equal keys share a shard, so repeated rows stay together; a null key has a slot like any other
    value. Placement depends on the key and the shard names only, never on partitioning.
    """
    slots = F.broadcast(slot_table(df.sparkSession, shards, size))
    hashed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int")).drop("shard")
    return hashed.join(slots, "slot", "left").select(*hashed.columns, "shard")


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and shard of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id")
    return place(documents, "doc_id", [f"shard-{n:03d}" for n in range(SHARD_COUNT)])
