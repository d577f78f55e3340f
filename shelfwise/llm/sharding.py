"""Stable shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead from shard to shard by random steps that depend on the key alone; the last
shard it reaches before the shard count is its own. One more shard can only be the next jump of a key, so rows move
into the new shard and nowhere else. No table of ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.numbering import numbered


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at, ahead = state["at"], state["ahead"]
        # A random number above 0 and up to 1 for this key at this shard.
        r = (F.shiftrightunsigned(F.xxhash64(key, ahead), 33).cast("double") + 1) / F.lit(float(1 << 31))
        step = F.least(F.floor((ahead + 1) / r), F.lit(shards)).cast("int")
        return F.when(ahead < shards, F.struct(ahead.alias("at"), step.alias("ahead"))) \
            .otherwise(F.struct(at.alias("at"), ahead.alias("ahead")))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"])


def shards(docs: DataFrame, count: int = 16, parts: int = 64) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    A null text has size 1 and the checksum of an empty text. Slots number the rows of a shard from 0 without gaps;
    ``parts`` is how many tasks share the numbering of one shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col("doc_id"), count).alias("shard"),
        jump_shard(F.col("doc_id"), count + 1).alias("grown_shard"))
    return numbered(rows, "shard", "slot", ["doc_id", "text_crc32", "size"], parts) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
