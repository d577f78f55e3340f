"""Collocations: phrases of two or three words that occur together far more often than their parts do apart.

Phrases grow word by word. Words and pairs are counted first. No phrase is more frequent than a part of it, so a pair's
count bounds the score of every phrase that grows from it: with few of its first word's occurrences, no longer phrase can
score high. The best pairs are grown first, those whose bound reaches a threshold; if a language then has too few phrases
at or above it, the threshold falls and the next pairs grow. Once enough are found, everything left scores less.

Words travel as 64-bit hashes of word and language. What tasks need to know about words and pairs is a table of fixed size
with a few bits per slot; those that share a slot only cause some phrases to be counted for nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.stages import cut
from shelfwise.llm.words import FACTOR, INVERSE, WORDS_AT_ONCE, mixed, powers_of
from shelfwise.session import ship_package

# Words end at spaces and tabs, pieces of text at these marks and line ends.
SPACES = b" \t"
STOPS = b".,;:!?\n\v\f\r"
STOP = re.compile(f"[{STOPS.decode()}]")
SCALE = 1_000_000
SLICE = 1 << 22
SLOTS = 1 << 23
# Frequent words grow into pairs.
FREQUENT = 1
# How a pair grows: as the beginning or end of a phrase that may score enough, or as one that does itself.
BEGINS, ENDS, CONTENDS = 1, 2, 4
SALTS = 64


def _byte_codes() -> np.ndarray:
    """A random code per byte: zero between words, the same for a letter A-Z in either case."""
    byte = np.arange(256)
    folded = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return np.where(np.isin(byte, list(SPACES + STOPS)), np.uint64(0), mixed(folded.astype(np.uint64) + np.uint64(1)) | np.uint64(1))


CODES = _byte_codes()
IS_STOP = np.isin(np.arange(256), list(STOPS))


def _slices(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and their languages, a bounded amount at a time; a text beyond that is cut where a piece ends."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate([*sizes, SLICE]):
        if total + size > SLICE and i > start:
            if total <= SLICE:
                yield texts[start:i], langs[start:i]
            else:
                text, at = texts[start].as_py(), 0
                while at < len(text):
                    stop = STOP.search(text, at + SLICE)
                    end = stop.end() if stop else len(text)
                    yield pa.array([text[at:end]]), langs[start:i]
                    at = end
            start, total = i, 0
        total += size


class Words:
    """The words of some texts in order: hash, whether the word before is in the same piece, and number of the text."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        first = CODES[self.data] != 0
        heads = at[:-1][np.diff(at) > 0]
        begins = first[heads]
        first[1:] &= ~first[:-1]
        first[heads] = begins
        self.begin = np.flatnonzero(first)
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.begin, at)))
        stops = np.cumsum(IS_STOP[self.data], dtype=np.int64)[self.begin]
        self.follows = np.zeros(len(self.begin), bool)
        self.follows[1:] = (stops[1:] == stops[:-1]) & (self.text[1:] == self.text[:-1])
        self.hash = np.empty(len(self.begin), np.uint64)
        edges = np.append(self.begin, len(self.data))
        for k in range(0, len(self.begin), WORDS_AT_ONCE):
            a, b = edges[k], edges[min(k + WORDS_AT_ONCE, len(self.begin))]
            some = self.begin[k:k + WORDS_AT_ONCE] - a
            sums = np.add.reduceat(CODES[self.data[a:b]] * powers_of(FACTOR, b - a)[:b - a], some)
            self.hash[k:k + WORDS_AT_ONCE] = sums * powers_of(INVERSE, b - a)[some]
        kinds = langs.dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in kinds.dictionary.to_pylist()], np.uint64)
        self.hash = mixed(self.hash ^ seeds[kinds.indices.to_numpy()][self.text]) | np.uint64(1)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """These words in lower case."""
        if not len(which):
            return pa.array([], pa.string())
        edges = pa.py_buffer(np.append(self.begin, len(self.data)).astype(np.int64))
        whole = pa.LargeStringArray.from_buffers(len(self.begin), edges, pa.py_buffer(self.data))
        found = pc.ascii_lower(whole.take(pa.array(which)))
        return pc.utf8_rtrim(found, (SPACES + STOPS).decode()).cast(pa.string())


def _slot(*words: np.ndarray | Column) -> np.ndarray | Column:
    """The place of a word or pair in the table of roles, for hashes in numpy and in columns alike."""
    if isinstance(words[0], np.ndarray):
        mixed_up = words[0] >> np.uint64(1) ^ (words[1] >> np.uint64(24) if len(words) > 1 else np.uint64(0))
        return mixed_up & np.uint64(SLOTS - 1)
    low = F.shiftrightunsigned(words[0], 1)
    return (low.bitwiseXOR(F.shiftrightunsigned(words[1], 24)) if len(words) > 1 else low).bitwiseAND(SLOTS - 1)


def _counted(*words: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Where each distinct phrase first occurs, and its hashes and count."""
    key = words[0]
    for w in words[1:]:
        key = mixed(key * np.uint64(3) + w)
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return at, pa.RecordBatch.from_arrays([*(pa.array(w[at].view(np.int64)) for w in words), pa.array(n)], [*"abc"[:len(words)], "n"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    for batch in batches:
        for texts, langs in _slices(batch["text"], batch["lang"]):
            yield Words(texts, langs), langs


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w, langs in _read(batches):
        at, found = _counted(w.hash)
        yield found.append_column("lang", langs.take(pa.array(w.text[at]))).append_column("word", w.spelled(at))


def _pairs(roles: Broadcast):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w, _ in _read(batches):
            grows = np.frombuffer(roles.value, np.uint8)[_slot(w.hash)] > 0
            i = np.flatnonzero(w.follows[1:] & grows[:-1] & grows[1:])
            yield _counted(w.hash[i], w.hash[i + 1])[1]
    return pairs


def _triples(roles: Broadcast):
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w, _ in _read(batches):
            role = np.frombuffer(roles.value, np.uint8)[_slot(w.hash[:-1], w.hash[1:])]
            head, tail = role[:-1], role[1:]
            grows = ((head & BEGINS) & ((tail & ENDS) >> 1)) | ((head | tail) & CONTENDS)
            i = np.flatnonzero(w.follows[1:-1] & w.follows[2:] & (grows > 0))
            yield _counted(w.hash[i], w.hash[i + 1], w.hash[i + 2])[1]
    return triples


def _summed(counts: DataFrame, least: int) -> DataFrame:
    """Phrases with at least ``least`` occurrences. Tasks have counted their own, so sums are left to the reading side."""
    keys = [c for c in counts.columns if c != "n"]
    return counts.repartition(*[c for c in keys if c in "abc"]).groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _whole(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("decimal(15,0)")


def _score(together: str, left: str, right: str) -> Column:
    """How much of what the two parts could share they do: SCALE * together^2 / (left * right), rounded down."""
    over = _whole(together) * _whole(together) * F.lit(SCALE)
    return F.call_function("div", over, _whole(left) * _whole(right))


def _thresholds(pairs: DataFrame, langs: DataFrame, wanted: int) -> DataFrame:
    """lang and the highest power of two that ``wanted`` pairs of it reach, or 0 if fewer are left."""
    size = F.length(F.bin("score"))
    power = F.when(F.col("score") > 0, F.pow(F.lit(2), size - 1)).otherwise(0).cast("long")
    falling = Window.partitionBy("lang").orderBy(F.col("power").desc())
    reached = pairs.groupBy("lang", power.alias("power")).count().withColumn("reach", F.sum("count").over(falling)) \
        .where(F.col("reach") >= wanted).groupBy("lang").agg(F.max("power").alias("low"))
    return langs.join(reached, "lang", "left").select("lang", F.coalesce("low", F.lit(0)).alias("low"))


def _table(rows: DataFrame, slot: Column, role: Column) -> Broadcast:
    """The roles of all rows by slot; ``SLOTS`` bytes whatever their number."""
    shifts = F.lit([1 << 8 * k for k in range(4)])
    packed = rows.select(slot.alias("slot"), role.cast("long").alias("role")).where("role > 0") \
        .groupBy("slot").agg(F.bit_or("role").alias("role")).groupBy(F.floor(F.col("slot") / 4).alias("at")) \
        .agg(F.sum(F.col("role") * F.element_at(shifts, (F.col("slot") % 4 + 1).cast("int"))).alias("roles")).toArrow()
    table = np.zeros(SLOTS // 4, "<u4")
    table[packed["at"].to_numpy()] = packed["roles"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(table.tobytes())


def _role() -> Column:
    """Which growth of a pair can reach ``low``, by how much of its first or last word the pair holds."""
    reaches = [(F.col("n") * SCALE >= F.col("low") * F.col("left"), BEGINS),
               (F.col("n") * SCALE >= F.col("low") * F.col("right"), ENDS), (F.col("score") >= F.col("low"), CONTENDS)]
    return sum((F.when(x, r).otherwise(0) for x, r in reaches), F.lit(0))


def _surviving(docs: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Phrases that score at least ``low`` and aren't mostly part of a longer one."""
    roles = _table(pairs, _slot(F.col("a"), F.col("b")), _role())
    found = _summed(docs.mapInArrow(_triples(roles), "a bigint, b bigint, c bigint, n bigint"), least)
    head = pairs.select("lang", "a", "b", F.col("n").alias("head"), F.col("left").alias("first"), "low")
    tail = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("tail"), F.col("right").alias("last"))
    triples = cut(found.join(head, ["a", "b"]).join(tail, ["b", "c"])
                  .withColumn("one", _score("n", "first", "tail")).withColumn("two", _score("n", "head", "last")))
    second = F.col("two") < F.col("one")
    scored = triples.select("lang", "a", "b", "c", "n", F.when(second, F.col("head")).otherwise(F.col("first")).alias("left"),
                            F.when(second, F.col("last")).otherwise(F.col("tail")).alias("right"),
                            F.least("one", "two").alias("score"), "low")
    longer = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    alone = pairs.where("score >= low").join(longer, ["a", "b"], "left") \
        .where(F.coalesce(F.col("longer"), F.lit(0)) * 2 < F.col("n"))
    return alone.select("lang", "a", "b", F.lit(None).cast("long").alias("c"), "n", "left", "right", "score", "low") \
        .union(scored.where("score >= low"))


def phrases(docs: DataFrame, top: int = 2000, least: int = 10) -> DataFrame:
    """The ``top`` phrases of each language with rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at the cut where it scores lowest, ``n`` all words of the language.
    Phrases occur at least ``least`` times and not mostly within a longer phrase that does so too. Equal scores rank by
    count, then by phrase. Null texts are empty, a null lang is "und"; languages without such phrases have no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = cut(_summed(docs.mapInArrow(_words, "a bigint, n bigint, lang string, word string"), 1))
    total = cut(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    words = counts.where(F.col("n") >= least)

    def with_word(rows: DataFrame, at: str, **names: str) -> DataFrame:
        here = words.select(F.col("a").alias(at), *[F.col(k).alias(v) for k, v in names.items()])
        return rows.join(here, at, "left")

    frequent = _table(words, _slot(F.col("a")), F.lit(FREQUENT))
    pairs = _summed(docs.mapInArrow(_pairs(frequent), "a bigint, b bigint, n bigint"), least)
    pairs = with_word(with_word(pairs, "a", lang="lang", n="left"), "b", n="right")
    pairs = cut(pairs.withColumn("score", _score("n", "left", "right")))
    open_, rows, wanted = total.select("lang"), None, 2 * top
    while rows is None or not open_.isEmpty():
        low = cut(_thresholds(pairs, open_, wanted))
        found = cut(_surviving(docs, pairs.join(low, "lang"), least))
        enough = found.groupBy("lang").count().where(F.col("count") >= top).select("lang")
        settled = low.where("low = 0").select("lang").union(enough).distinct()
        final = found.join(settled, "lang", "left_semi")
        rows = final if rows is None else rows.union(final)
        open_, wanted = cut(open_.join(settled, "lang", "left_anti")), 8 * wanted
    for at in "abc":
        rows = with_word(rows, at, word=f"word_{at}")
    rows = rows.withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c"))
    # Equal scores can be many, so each language is ranked in parts first.
    order = [F.col("score").desc(), F.col("n").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))) \
        .where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return rows.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), F.col("left").alias("l"),
        F.col("right").alias("r"), F.col("total").alias("n"), "score")
