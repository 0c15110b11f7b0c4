"""Stable placement of documents on shards through a filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own,
a permutation given by an offset and a step.  The shards take turns to claim
their next free slot until the table is full.  A document's id hashes to a
slot, and the slot names its shard: one lookup per document, almost equal
shards, and few moves when a shard is added or removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.store import read

#: A prime, at least a hundred times the number of shards for shares within 1%.
TABLE_SLOTS = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(128))


def lookup_table(shards: tuple[str, ...] | list[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard of every slot.  ``slots`` must be prime, so that any step visits every slot."""
    names = sorted(set(shards))
    if not names or slots < len(names) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("a lookup table needs shards and a prime number of slots, as many as there are shards at least")
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    places = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for k, name in enumerate(names):
            while table[places[k]] is not None:
                places[k] = (places[k] + steps[k]) % slots
            table[places[k]] = name
            free -= 1
            if not free:
                break
    return table


def place_on_shards(rows: DataFrame, shards: tuple[str, ...] | list[str] = SHARDS, key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, in place of any columns of these names.

    The table of ``slots`` rows is broadcast; its size doesn't depend on the
    data.  Rows of equal keys share a shard; a null key has one too.
    """
    spark = rows.sparkSession
    table = F.broadcast(spark.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot long, shard string"))
    return rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots))).join(table, "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The slot and shard of every document of the corpus."""
    return place_on_shards(read(spark, folder, "documents").select("doc_id")).select("doc_id", "slot", "shard")
