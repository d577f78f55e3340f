"""SimHash near-duplicates with multi-index hashing.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most ``d`` bits, one segment differs
in few: by the pigeonhole principle it is enough to look up a small Hamming ball in each segment. What meets under one
segment value is compared in full. Equal fingerprints are one entry throughout, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.stages import cut
from shelfwise.session import ship_package

SEGMENTS = ((0, 21), (21, 21), (42, 22))
SEED = 42
BLOCK = 8192
SMALL = 48
# Ids from here on are made up for rows without one; real ids are smaller.
NO_ID = 1 << 62


def simhash(text: str, shingle: int = 4) -> int:
    """Fingerprint of the text's word shingles; 0 without words, one shingle if the words are fewer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    found = np.array([digest(line[a:b], SEED) for a, b in
                      zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(found), 1 << 14):
        bits = np.unpackbits(found[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(found), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column = "text", shingle: int = 4) -> Column:
    """``simhash`` of each text as a long; a null text has no words."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x.as_py() or "", shingle) for x in texts], np.uint64).view(np.int64))

    return hashed.asNondeterministic()(text)


def _segment_keys(print_: str, distance: int) -> Column:
    """The values under which a fingerprint can meet all others within ``distance`` bits, one number per segment value.

    Values one bit apart differ in parity, so only even values need to look around.
    """
    around = distance - len(SEGMENTS) * (distance // len(SEGMENTS)) + 1
    if not 0 <= distance <= 5:
        raise ValueError("distances of 0 to 5 bits are supported")
    keys = []
    for i, (low, width) in enumerate(SEGMENTS):
        radius = distance // len(SEGMENTS) - (i >= around)
        if radius < 0:
            continue
        value = F.shiftrightunsigned(print_, low).bitwiseAND((1 << width) - 1)
        tag = F.lit(i << 32)
        keys.append(F.array(value.bitwiseOR(tag)))
        if radius:
            flips = F.array(*[value.bitwiseXOR(1 << b).bitwiseOR(tag) for b in range(width)])
            keys.append(F.when(F.bit_count(value) % 2 == 0, flips).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*keys)


def _spanning(x: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one large group, fewer than it has members."""
    left, out = np.arange(len(x)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            u = reached.pop()
            near = np.bitwise_count(x[left] ^ x[u]) <= distance
            if near.any():
                found, left = left[near], left[~near]
                out.append((np.full(len(found), u), found))
                reached.extend(found)
    return out


def _links(group: np.ndarray, x: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints among rows sorted by group."""
    edges = np.flatnonzero(np.diff(group, prepend=group[:1] - 1, append=group[-1:] + 1))
    size = np.diff(edges)
    large = np.repeat(size > SMALL, size)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(1, min(SMALL, int(size.max(initial=1)))):
        near = (group[step:] == group[:-step]) & ~large[step:] & (np.bitwise_count(x[step:] ^ x[:-step]) <= distance)
        at = np.flatnonzero(near)
        out.append((at, at + step))
    for k in np.flatnonzero(size > SMALL):
        out += [(a + edges[k], b + edges[k]) for a, b in _spanning(x[edges[k]:edges[k + 1]], distance)]
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _compare(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rest, np.vstack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            yield linked(rows[:, :last])
            rest = rows[:, last:]
        yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _links(rows[0], rows[1].view(np.uint64), distance) if rows.shape[1] else (np.zeros(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["a", "b"])

    return compare


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints (print, id) that connect all within ``distance`` bits.

    Where more than ``BLOCK`` fingerprints meet under one segment value they are dealt out in pairs of blocks, so a
    task never holds more than two blocks of a group. Large groups return only as many links as connect them.
    """
    ship_package(prints.sparkSession)
    keys = prints.select(F.explode(_segment_keys("print", distance)).alias("key"), "print", "id")
    large = keys.groupBy("key").count().where(F.col("count") > BLOCK) \
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    dealt = keys.join(large, "key", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("group"), "print", "id")
    return dealt.repartition("group").sortWithinPartitions("group") \
        .mapInArrow(_compare(distance), "a bigint, b bigint").distinct()


def _row_id() -> Column:
    """doc_id, or a number made from the text for rows without one, above every real id."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(NO_ID)
    return F.coalesce(F.col("doc_id").cast("bigint"), made)


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """id, text_hash, doc_id, print and component of every document; ``first`` is the component's first row.

    Fingerprints are what links, so a repeated id with different texts joins nothing.
    """
    ship_package(docs.sparkSession)
    rows = cut(docs.select(_row_id().alias("id"), F.xxhash64("text").alias("text_hash"), "doc_id",
                           fingerprint("text", shingle).alias("print")))
    prints = cut(rows.groupBy("print").agg(F.min(F.struct("id", "text_hash")).alias("first")))
    found = components(near_links(prints.select("print", F.col("print").alias("id")), distance))
    linked = prints.join(found, prints.print == found.node).select("print", "component", "first")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    groups = prints.join(linked.drop("first").join(least, "component"), "print", "left") \
        .select("print", F.coalesce("least", "first").alias("first"))
    return rows.join(groups, "print").withColumn("component", F.col("first.id"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every document.

    component_id is the smallest doc_id that can be reached over fingerprints at most ``distance`` bits apart. Rows
    without doc_id take part; a group that has no doc_id at all gets a null component_id.
    """
    return _grouped(docs, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component") < NO_ID, F.col("component")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest doc_id; columns pass unchanged.

    Rows that repeat a doc_id with different texts are different documents; of equal rows one stays.
    """
    kept = _grouped(docs, shingle, distance).where("id = first.id and text_hash = first.text_hash") \
        .groupBy("id", "text_hash").agg(F.count("*").alias("times"))
    found = docs.select(_row_id().alias("id"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")) \
        .join(kept, ["id", "text_hash"])
    return found.where("times = 1").select("row.*") \
        .union(found.where("times > 1").groupBy("id", "text_hash").agg(F.first("row").alias("row")).select("row.*"))
