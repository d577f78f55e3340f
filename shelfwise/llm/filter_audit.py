"""What each quality filter costs, alone and behind the others, in every order in which they could run.

A filter that runs late removes less than it would alone, so totals of one order mislead. Each document becomes one
32-bit word: bit ``S`` tells whether it survives the filters of subset ``S``. Bitwise counts of these words give the
survivors of every subset at once, and every order of filters only walks through subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ship_package

# A: few words, B: few distinct words, C: many capitals, D: marks of code and tables, E: copy of another document
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
SUBSETS = 1 << len(FILTERS)


def failed(text: str) -> int:
    """The filters A to D that a text fails, as bits; words end at ASCII white space, limits are percentages."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
             100 * capitals > MOST_CAPITALS * len(text), len(data.translate(None, MARKS)) < len(data))
    return sum(x << i for i, x in enumerate(fails))


def survival_words() -> np.ndarray:
    """By the filters that a document fails: the word with a bit for every subset without any of them."""
    subset = np.arange(SUBSETS, dtype=np.uint32)
    return np.where(subset[:, None] & subset, 0, np.uint32(1) << subset).sum(axis=1, dtype=np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and a carry of the next, for all bits at
    once, until two words of each weight are left.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:3 * third].reshape(3, third)
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> np.arange(SUBSETS, dtype=np.uint32)) & np.uint32(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = survival_words()
    for batch in batches:
        part = batch["part"].dictionary_encode()
        label = batch["label"].to_numpy(zero_copy_only=False)
        group = part.indices.to_numpy(zero_copy_only=False).astype(np.int64) * 4 + label
        found = np.unique(group)
        fails = batch["fails"].to_numpy(zero_copy_only=False)
        counts = [bit_counts(words[fails[group == g]]) for g in found]
        yield pa.RecordBatch.from_arrays(
            [part.dictionary.take(pa.array(found // 4)), pa.array(found % 4), pa.array(counts, pa.list_(pa.int64()))],
            ["part", "label", "counts"])


def _fails(docs: DataFrame) -> DataFrame:
    """doc_id, part and failed filters of every row.

    Of equal texts the rows of the smallest doc_id stay. They are found from digests, and a row looks itself up by its own
    id, so a text with millions of copies is nowhere gathered.
    """
    @F.arrow_udf("int")
    def own(texts: pa.Array) -> pa.Array:
        return pa.array([failed(x) for x in texts.to_pylist()], pa.int32())

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    first = docs.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id")) \
        .withColumn("first", F.lit(True))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest, own(text).alias("own"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "digest"], "left") \
        .select("doc_id", "part", F.col("own").bitwiseOR(F.when(copy, SUBSETS // 2).otherwise(0)).alias("fails"))


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, subset and how many documents survive the filters of the subset: all, good and toxic ones."""
    ship_package(docs.sparkSession)
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 2).otherwise(0)).alias("toxic"))
    label = F.coalesce(F.col("good") + F.col("toxic"), F.lit(0)).cast("long")
    rows = _fails(docs).join(marks, "doc_id", "left").select("part", label.alias("label"), "fails")
    counts = rows.mapInArrow(_counted, "part string, label bigint, counts array<bigint>")

    def of(bit: int) -> Column:
        return F.sum(F.when(F.col("label").bitwiseAND(bit) > 0, F.col("n")).otherwise(0))

    return counts.select("part", "label", F.posexplode("counts").alias("subset", "n")).groupBy("part", "subset") \
        .agg(F.sum("n").alias("docs"), of(1).alias("good"), of(2).alias("toxic"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part (lang), order of the five filters and step: what the step keeps, removes and loses.

    ``redundant`` documents fail the step's filter but were gone before; ``unique_fails`` fail no other filter;
    ``shapley`` is what the filter removes, summed over all orders. Null texts are empty, a null lang is the part "", and
    rows without doc_id are nobody's copy. Rows that repeat a doc_id and its text count each. An empty table gives no rows.
    """
    steps = len(FILTERS)
    by_subset = survivors(docs, labels).groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("subset", F.struct("docs", "good", "toxic")))).alias("left"))
    orders = [F.lit("".join(p)) for p in permutations(FILTERS)]
    rows = by_subset.select("part", "left", F.explode(F.array(*orders)).alias("filter_order")) \
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))

    def bit(at: Column) -> Column:
        values = F.lit([1 << i for i in range(steps)])
        return F.element_at(values, F.instr(F.lit(FILTERS), F.substring("filter_order", at, 1)))

    before = sum((F.when(F.col("step") > i, bit(F.lit(i))).otherwise(0) for i in range(1, steps)), F.lit(0))
    rows = rows.select("*", before.alias("before"), bit(F.col("step")).alias("own"))

    def left(subset: Column, kind: str = "docs") -> Column:
        return F.element_at("left", subset)[kind]

    after = F.col("before") + F.col("own")
    removed = left(F.col("before")) - left(after)
    rows = rows.select(
        "part", "filter_order", "step", "own", left(after).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(F.col("own")) - removed).alias("redundant"),
        (left(SUBSETS - 1 - F.col("own")) - left(F.lit(SUBSETS - 1))).alias("unique_fails"),
        *[(left(F.col("before"), kind) - left(after, kind)).alias(f"{kind}_lost") for kind in ("good", "toxic")])
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
