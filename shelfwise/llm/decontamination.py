"""Benchmark decontamination with suffix arrays over the training documents.

Each batch of documents is a shard with its own suffix array. Only suffixes that open with a word, or two words, that
some test suffix opens with are kept in it; no other can match. Every test suffix is then binary-searched, and the range
it falls into gives all places where it occurs. Documents never leave their task: the test side travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stages import cut
from shelfwise.llm.words import mixed, word_hashes
from shelfwise.session import ship_package

FOUND = "struct<n_words: bigint, spans: array<int>, items: array<string>>"
MARKS = 22
PAIR = np.uint64(0xD6E8FEB86659FD93)


def _suffixes(words: np.ndarray, start: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` words from each start as one comparable key; zeros follow the text's end."""
    at = start[:, None] + np.arange(window)
    keys = np.where(at < end[:, None], words[np.minimum(at, len(words) - 1)], 0)
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * window}").ravel()


class TestSuffixes:
    """One block of test suffixes, sorted, with the items that hold each."""

    __test__ = False

    def __init__(self, keys: list[bytes], items: list[str | None], window: int):
        width = 8 * window
        self.window = window
        self.keys, where = np.unique(np.array(keys, f"S{width}"), return_inverse=True)
        raw = self.keys.view(np.uint8).reshape(-1, width)
        self.n = (raw.reshape(-1, window, 8) != 0).any(axis=2).sum(axis=1)
        last = np.where(np.arange(width) < 8 * self.n[:, None], raw, 255).astype(np.uint8)
        self.last = np.ascontiguousarray(last).view(f"S{width}").ravel()
        holders: list[set[str]] = [set() for _ in self.keys]
        for k, item in zip(where, items, strict=True):
            if item is not None:
                holders[k].add(item)
        groups: dict[frozenset[str], int] = {}
        self.group = np.array([groups.setdefault(frozenset(x), len(groups)) for x in holders], np.int64)
        self.holders = [sorted(x) for x in groups]
        words = np.ascontiguousarray(raw).view(">u8").astype(np.uint64)
        self.single, self.pair = np.zeros(1 << MARKS, bool), np.zeros(1 << MARKS, bool)
        self.single[self._mark(words[self.n == 1, 0])] = True
        if window > 1:
            self.pair[self._mark(words[self.n > 1, 0] * PAIR + words[self.n > 1, 1])] = True

    @staticmethod
    def _mark(x: np.ndarray) -> np.ndarray:
        return (mixed(x) >> np.uint64(64 - MARKS)).astype(np.int64)

    def find(self, words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and group of items of every occurrence of every test suffix."""
        keep = self.pair[self._mark(words[:-1] * PAIR + words[1:])] if len(words) else np.zeros(0, bool)
        keep = np.append(keep, False)[:len(words)]
        if self.single.any():
            keep |= self.single[self._mark(words)]
        start = np.flatnonzero(keep)
        keys = _suffixes(words, start, begin[np.searchsorted(begin, start, "right")], self.window) if len(start) \
            else np.zeros(0, self.keys.dtype)
        order = np.argsort(keys)
        keys = keys[order]
        low = np.searchsorted(keys, self.keys)
        count = np.searchsorted(keys, self.last, "right") - low
        which = np.repeat(np.arange(len(low)), count)
        place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        return start[order[place]], self.n[which], self.group[which]


def _merge(texts: pa.Array, before: pa.Array, tests: TestSuffixes) -> pa.Array:
    """Per text: number of words, disjoint hit ranges, and items found; adds to what earlier blocks found."""
    words, begin = word_hashes(texts)
    start, length, group = tests.find(words, begin)
    text = np.searchsorted(begin, start, "right") - 1
    size = len(texts)
    # One free place after each text keeps ranges of neighbouring texts apart.
    base = begin + np.arange(size + 1)
    froms, tos = [start + text], [start + text + length]
    codes = np.unique(text * max(1, len(tests.holders)) + group)
    found = [set() for _ in range(size)]
    for code in codes.tolist():
        found[code // len(tests.holders)].update(tests.holders[code % len(tests.holders)])
    for i, old in enumerate(before.to_pylist() if before.null_count < size else ()):
        if old:
            found[i].update(old["items"])
            spans = np.asarray(old["spans"], np.int64) + base[i]
            froms.append(spans[::2])
            tos.append(spans[1::2])
    steps = np.bincount(np.concatenate(froms), minlength=base[-1] + 1) \
        - np.bincount(np.concatenate(tos), minlength=base[-1] + 1)
    hit = np.concatenate([[0], (np.cumsum(steps) > 0).astype(np.int8)])
    edges = np.flatnonzero(np.diff(hit))
    owner = np.searchsorted(base, edges, "right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), pa.array(edges - base[owner], pa.int32()))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(begin), pa.int64()), spans, pa.array([sorted(x) for x in found], pa.list_(pa.string()))],
        ["n_words", "spans", "items"])


def _searcher(tests: Broadcast):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            yield _merge(texts, before, tests.value)

    return search.asNondeterministic()


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block: int = 200_000) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: n_words, spans [from, to, from, to, ...] in words, items.

    A test suffix is ``window`` consecutive words of an item, or the whole of a shorter item; an item without words
    matches nothing, and an item without id marks words but is not listed. Overlapping matches join, so a span is the
    longest verbatim stretch made of test suffixes. The test side is sent to the tasks in blocks of about ``block``
    suffixes; a larger benchmark takes further passes over the batch, not more memory.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.arrow_udf("array<binary>")
    def suffixes(texts: pa.Array) -> pa.Array:
        words, begin = word_hashes(texts)
        out = []
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            start = np.arange(a, max(a + (b > a), b - window + 1))
            keys = _suffixes(words, start, np.full(len(start), b), window) if b > a else np.zeros(0, "S8")
            out.append([x.ljust(8 * window, b"\0") for x in keys.tolist()])
        return pa.array(out, pa.list_(pa.binary()))

    tests = cut(benchmark.select(F.col("item_id").cast("string").alias("item"),
                                 F.explode(suffixes("text")).alias("key")).distinct())
    blocks = max(1, -(-tests.count() // block))
    out = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for b in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("key", "item"), F.lit(blocks)) == b).collect()
        sent = spark.sparkContext.broadcast(TestSuffixes([bytes(r.key) for r in rows], [r.item for r in rows], window))
        out = out.select("row", _searcher(sent)("row.text", "found").alias("found"))
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: how many of its words lie in benchmark passages, and a digest of the items found."""
    spans = F.col("found.spans")
    lengths = F.transform(F.sequence(F.lit(0), F.size(spans) - 2, F.lit(2)), lambda i: spans[i + 1] - spans[i])
    lengths = F.when(F.size(spans) > 0, lengths).otherwise(F.array().cast("array<int>"))
    return find_benchmark(docs, benchmark, window).select(
        F.col("row.doc_id").alias("doc_id"), F.col("found.n_words").alias("n_words"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda s, x: s + x).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size(spans) > 0).alias("contaminated"),
        F.coalesce(F.array_max(lengths), F.lit(0)).cast("long").alias("longest_match"), spans.alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; other columns pass unchanged."""
    return find_benchmark(docs, benchmark, window).where(F.size("found.spans") == 0).select("row.*")
