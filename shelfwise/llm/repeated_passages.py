"""Passages that repeat across documents, by a sparse suffix array.

Suffixes are kept only where a stretch of words has the smallest hash among its neighbours, so copies of a passage keep
the same suffixes wherever they stand. The kept suffixes of all documents are sorted and neighbours are compared. Matches
are extended to the left and right by the hashes of all passages around it that travel with each suffix. Overlapping
matches in a document join into passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import FACTOR, INVERSE, mixed, powers_of, word_hashes
from shelfwise.session import ship_package

LEAST = 50
AROUND = 8
CORE = LEAST - AROUND
WORDS_AT_ONCE = 1 << 18
ROW = "struct<key: bigint, windows: binary, at: int, length: int>"
SPAN = "doc_id bigint, start int, end int"


def kept_suffixes(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and key of the ``CORE`` words of each kept suffix, and the hashes of the windows around it.

    Window ``n`` is the ``LEAST`` words that begin ``n`` words before the core; 0 stands for one that leaves the text.
    Every ``LEAST`` consecutive words of a text are a window of some kept suffix. Texts are taken a few at a time, as
    hashing needs many times the memory of the result.
    """
    edges = np.searchsorted(begin, np.arange(0, len(words), WORDS_AT_ONCE))
    edges = np.unique(np.append(edges, len(begin) - 1))
    parts = [_kept(words[begin[a]:begin[b]], begin[a:b + 1] - begin[a]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    at = [part[0] + begin[a] for part, a in zip(parts, edges[:-1], strict=True)]
    nothing = _kept(words[:0], begin[:1])
    return np.concatenate([nothing[0], *at]), *(np.concatenate([nothing[k], *(part[k] for part in parts)]) for k in (1, 2))


def _kept(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(words) - LEAST + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, AROUND + 1), np.uint32)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers_of(FACTOR, len(words))[:len(words)])])
    cores, wholes = (mixed((sums[size:] - sums[:-size]) * powers_of(INVERSE, len(words))[:len(words) - size + 1])
                     for size in (CORE, LEAST))
    wholes = np.maximum(wholes >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    wholes[np.arange(n) + LEAST > np.repeat(begin[1:], np.diff(begin))[:n]] = 0
    low = np.lib.stride_tricks.sliding_window_view(cores, AROUND + 1).argmin(axis=1) + np.arange(n)
    at = np.unique(low[wholes != 0])
    windows = np.zeros((len(at), AROUND + 1), np.uint32)
    for k in range(AROUND + 1):
        inside = (at >= k) & (at - k < n)
        windows[inside, k] = wholes[at[inside] - k]
    return at, cores[at], windows


def _by_window(at: np.ndarray, key: np.ndarray, windows: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same suffixes, those with a common core as one row per window, under a key of that window."""
    hot = np.isin(key, common)
    if not hot.any():
        return at, key, windows
    row, n = np.nonzero(np.where(hot[:, None], windows, 0))
    alone = np.zeros((len(row), AROUND + 1), np.uint32)
    alone[np.arange(len(row)), n] = windows[row, n]
    at = np.concatenate([at[~hot], at[row]])
    key = np.concatenate([key[~hot], mixed(key[row] + windows[row, n])])
    order = np.argsort(at, kind="stable")
    return at[order], key[order], np.vstack([windows[~hot], alone])[order]


def _rows(texts: pa.Array, common: np.ndarray) -> pa.Array:
    """Suffixes of each text. Of those equal with all their windows within the batch, one is left to be compared.

    That keeps a passage that a large share of all documents holds from meeting in one task: its copies are known to
    repeat before anything is shuffled. They travel as finished spans, ``length`` words from ``at``; ``length`` is 0 for a
    suffix that is still to be compared.
    """
    words, begin = word_hashes(texts)
    at, key, windows = _by_window(*kept_suffixes(words, begin), common)
    full = key
    for n in range(AROUND + 1):
        full = mixed(full + windows[:, n])
    order = np.argsort(full)
    new = np.append(True, full[order[1:]] != full[order[:-1]])[:len(order)]
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    known, asked = np.zeros(len(at), bool), np.zeros(len(at), bool)
    known[order] = np.repeat(size > 1, size)
    asked[order] = new
    pick = np.sort(np.concatenate([np.flatnonzero(known) * 2, np.flatnonzero(asked) * 2 + 1]))
    of, known = pick // 2, pick % 2 == 0
    text = np.searchsorted(begin, at[of], "right") - 1
    inside = windows[of] != 0
    least, most = inside.argmax(axis=1), AROUND - inside[:, ::-1].argmax(axis=1)
    # Finished spans need no company: a key of their own spreads them.
    keys = np.where(known, mixed(key[of] + at[of].astype(np.uint64)), key[of])
    ends = np.concatenate([[0], np.cumsum(np.where(known, 0, windows.itemsize * (AROUND + 1)))]).astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(keys.view(np.int64)),
         pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(ends), pa.py_buffer(windows[of[~known]])]),
         pa.array((at[of] - begin[text] - np.where(known, most, 0)).astype(np.int32)),
         pa.array(np.where(known, LEAST + most - least, 0).astype(np.int32))], ["key", "windows", "at", "length"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)


def _repeats(key: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last window of each suffix that another suffix shares; -1 if there is none.

    For each window suffixes are sorted by what they hold there, and equal neighbours are copies.
    """
    first, last = np.full(len(key), -1), np.full(len(key), -1)
    for n in range(AROUND + 1):
        code = mixed(key + windows[:, n])
        order = np.argsort(code)
        same = code[order[1:]] == code[order[:-1]]
        found = np.zeros(len(key), bool)
        found[order] = np.append(same, False) | np.append(False, same)
        found &= windows[:, n] != 0
        first[found & (first < 0)] = n
        last[found] = n
    return first, last


def _sorted_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, start and end of every repeat, from all suffixes in order of their keys.

    The last key of a batch waits for the next one. Its rows are few: common cores come by window, and each batch of
    documents sends one row for each different window.
    """

    def spans(rows: pa.Table, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), pa.array(start.astype(np.int32)),
                                           pa.array(end.astype(np.int32))], ["doc_id", "start", "end"])

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        known = rows.filter(pc.greater(rows["length"], 0))
        at = known["at"].to_numpy()
        yield spans(known, at, at + known["length"].to_numpy())
        rows = rows.filter(pc.equal(rows["length"], 0))
        key = rows["key"].to_numpy()
        alike = key[1:] == key[:-1]
        if alike.any():
            rows = rows.filter(pa.array(np.append(alike, False) | np.append(False, alike)))
            windows = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint32).reshape(-1, AROUND + 1)
            first, last = _repeats(rows["key"].to_numpy().view(np.uint64), windows)
            pick = np.flatnonzero(last >= 0)
            at = rows["at"].to_numpy()[pick]
            yield spans(rows.take(pa.array(pick)), at - last[pick], at - first[pick] + LEAST)

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        last = int(np.searchsorted(batch["key"].to_numpy(), batch["key"][-1].as_py())) if len(batch) else 0
        if last or rest and len(batch) and rest[-1]["key"][-1] != batch["key"][0]:
            yield from found(pa.Table.from_batches([*rest, batch.slice(0, last)]))
            rest = []
        if last < len(batch):
            rest.append(batch.slice(last))
    if rest:
        yield from found(pa.Table.from_batches(rest))


def common_cores(docs: DataFrame, share: float = 1 / 16, least: int = 64) -> np.ndarray:
    """Keys of cores that so many documents hold that their suffixes should not meet in one task.

    They are counted in a share of the documents. That only decides how suffixes are dealt to tasks, never what is found.
    The bound rises with the number of documents, so the list stays a few megabytes.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        words, begin = word_hashes(texts)
        at, key, _ = kept_suffixes(words, begin)
        text = np.searchsorted(begin, at, "right") - 1
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
                                        pa.array(key.view(np.int64)))

    bound = max(least, docs.count() // 100_000)
    found = docs.sample(share, seed=0).select(F.explode(keys.asNondeterministic()("text")).alias("key")) \
        .groupBy("key").count().where(F.col("count") >= bound).select("key").toArrow()
    return found["key"].to_numpy().view(np.uint64)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_repeated and passages of every document that shares a passage of ``LEAST`` words or more.

    ``passages`` are disjoint [start, end) ranges of words that also stand elsewhere, in another document or in the same
    one; ``n_repeated`` is the number of words in them. Words are runs of letters, digits and non-ASCII characters in
    lower case. Rows that repeat a doc_id are one document; texts that are null or shorter share nothing.
    """
    sent = docs.sparkSession.sparkContext.broadcast(common_cores(docs))

    @F.arrow_udf(f"array<{ROW}>")
    def suffixes(texts: pa.Array) -> pa.Array:
        return _rows(texts, sent.value)

    rows = docs.select("doc_id", F.inline(suffixes.asNondeterministic()("text")))
    found = rows.repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_scan, SPAN)
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    none = F.array().cast("array<struct<start: int, end: int>>")

    def joined(done, s):
        last = F.try_element_at(done, F.lit(-1))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(last["end"] >= s["start"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(s)))

    return found.groupBy("doc_id").agg(spans.alias("spans")) \
        .select("doc_id", F.aggregate("spans", none, joined).alias("passages")) \
        .select("doc_id", F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
                .alias("n_repeated"), "passages")
