"""Packing of tokenised documents into sequences of fixed length, by linear grouping and best fit.

What matters for packing is how many pieces there are of each length, and lengths are bounded by the sequence. So the
plan is made once, on that histogram: large lengths are rounded up within groups of equal number, configurations of the
few remaining sizes are filled with as many sequences as they allow, the actual pieces then take the places of the
rounded ones, and small pieces go into the tightest gap that holds them. The plan names places by a piece's length and
its number within that length; a join hands them out to any number of documents.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.numbering import numbered
from shelfwise.llm.stages import cut
from shelfwise.session import ship_package

# The split pattern that byte-level BPE vocabularies of this family were made with, without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# White space as the pattern means it. It backtracks over a run, up to its last character, which goes with the next word.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}+")
END = 2
LARGE = 0.25
GROUPS = 256


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Ids of a text for a byte-level BPE ``tokenizer.json``; a string of its added tokens is that one token.

    The vocabulary runs in a faster library, which needs byte strings ranked by id. The file spells a byte that has no
    visible character as one of the characters from 256 on.
    """
    with open(path, encoding="utf-8") as f:
        found = json.load(f)
    if found["normalizer"] or found["pre_tokenizer"]["type"] != "ByteLevel" or found["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is no plain byte-level BPE")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    spelled = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}
    added = {x["content"]: x["id"] for x in found["added_tokens"]}
    ranks = {bytes(spelled[c] for c in word): i for word, i in found["model"]["vocab"].items() if word not in added}
    made = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    encode = functools.partial(made.encode_to_numpy, allowed_special="all")

    def encoded(text: str) -> np.ndarray:
        # A part that ends in white space needs no backtracking, and the ids are the same.
        cuts = [0, *(m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)), len(text)]
        return encode(text) if len(cuts) == 2 else np.concatenate([encode(text[a:b]) for a, b in zip(cuts, cuts[1:])])

    return encoded


def pieces_of(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int]]:
    """Start, length and CRC-32 of each piece; only the first may be shorter than ``capacity`` if there are several."""
    first = (len(ids) - 1) % capacity + 1
    cuts = [0, *range(first, len(ids) + 1, capacity)]
    data = np.ascontiguousarray(ids, "<u4")
    return [(a, b - a, zlib.crc32(data[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def tokenised(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document, closed by the end token."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"array<struct<start: bigint, length: bigint, ids_crc32: bigint{', ids: array<int>' if with_ids else ''}>>")
    def cut_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(tokenizer)
        for texts in batches:
            found, ids = [], [np.zeros(0, np.int32)]
            for t in texts:
                all_ids = np.append(encode(t.as_py() or ""), END)
                found.append(pieces_of(all_ids, capacity))
                if with_ids:
                    ids.append(all_ids.astype(np.int32))
            flat = np.array([p for x in found for p in x], np.int64).reshape(-1, 3)
            columns = {name: pa.array(flat[:, k]) for k, name in enumerate(("start", "length", "ids_crc32"))}
            if with_ids:
                ends = pa.array(np.append(0, np.cumsum(flat[:, 1])), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
            rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)

    return docs.select("doc_id", F.posexplode(cut_up.asNondeterministic()("text")).alias("piece", "p")) \
        .select("doc_id", "piece", "p.*")


class _Plan:
    """Sequences in runs of equals: a run is a first sequence, how many follow, and how far each is filled."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.taken: dict[int, int] = defaultdict(int)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        """Put the next ``n`` pieces of one length at ``offset`` of ``n`` sequences."""
        self.places.append((length, self.taken[length], self.taken[length] + n, sequence, offset))
        self.taken[length] += n

    def leave(self, gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not self.gaps[gap]:
                bisect.insort(self.sizes, gap)
            self.gaps[gap].append((sequence, n))

    def best_fit(self, length: int, n: int) -> None:
        while n:
            at = bisect.bisect_left(self.sizes, length)
            if at == len(self.sizes):
                new = -(-n // (self.capacity // length))
                self.leave(self.capacity, self.open(new), new)
                continue
            gap = self.sizes[at]
            sequence, free = self.gaps[gap].pop()
            if not self.gaps[gap]:
                self.sizes.pop(at)
            used = min(free, n)
            self.place(length, used, sequence, self.capacity - gap)
            self.leave(gap, sequence + used, free - used)
            self.leave(gap - length, sequence, used)
            n -= used


def _grouped(counts: dict[int, int]) -> list[list[list[int]]]:
    """Large lengths in groups of equal number, longest first; a group lists [length, count] in that order."""
    total, groups, room = sum(counts.values()), [], 0
    share = max(1, -(-total // GROUPS))
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                groups.append([])
                room = share
            groups[-1].append([length, used := min(n, room)])
            n, room = n - used, room - used
    return groups


def _take(group: list[list[int]], n: int) -> int:
    """Take ``n`` pieces of a group's next length, which has that many, and return the length."""
    length = group[0][0]
    group[0][1] -= n
    if not group[0][1]:
        group.pop(0)
    return length


def _configuration(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[int]:
    """The largest size left and the none, one or two others beside it that leave the smallest gap.

    No configuration holds more, as every large size takes over a quarter of the sequence.
    """
    first = int(np.argmax(left > 0))
    left = left.copy()
    left[first] -= 1
    room = capacity - sizes[first]
    one = np.where((left > 0) & (sizes <= room), sizes, 0)
    two = one[:, None] + one[None, :]
    two[(one == 0), :] = 0
    two[:, (one == 0)] = 0
    two[np.diag_indices(len(one))] *= left > 1
    two[two > room] = 0
    if two.max() > one.max():
        return [first, *(int(k) for k in np.unravel_index(np.argmax(two), two.shape))]
    return [first, int(np.argmax(one))] if one.max() else [first]


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first number, end number, first sequence, offset).

    Pieces of one length are numbered from 0; piece ``first + i`` goes to sequence ``first sequence + i``. A
    configuration is the largest size left with the one or several others that fill the sequence best. Its places are
    given to actual pieces, group by group from the longest, in as many runs as lengths change.
    """
    out = _Plan(capacity)
    large = {k: n for k, n in histogram.items() if LARGE * capacity < k < capacity}
    groups = _grouped(large)
    sizes = np.array([g[0][0] for g in groups], np.int64)
    left = np.array([sum(n for _, n in g) for g in groups], np.int64)
    while left.any():
        chosen = _configuration(sizes, left, capacity)
        uses = np.bincount(chosen, minlength=len(left))
        n = int((left[uses > 0] // uses[uses > 0]).min())
        left -= n * uses
        sequence = out.open(n)
        while n:
            # Equal sequences for as long as no group on the way moves on to its next length.
            run = min(n, *(max(1, groups[g][0][1] // int(uses[g])) for g in chosen))
            offset = 0
            for g in chosen:
                length = _take(groups[g], run)
                out.place(length, run, sequence, offset)
                offset += length
            out.leave(capacity - offset, sequence, run)
            sequence, n = sequence + run, n - run
    if histogram.get(capacity):
        out.place(capacity, histogram[capacity], out.open(histogram[capacity]), 0)
    for length in sorted((k for k in histogram if k <= LARGE * capacity), reverse=True):
        out.best_fit(length, histogram[length])
    return out.places


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, parts: int = 64, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with the sequence it goes to and its offset there.

    A document is its ids and an end token; only one longer than ``capacity`` is cut. Null and empty texts are the end
    token alone. ``parts`` is how many tasks share the numbering of the pieces of one length. ``with_ids`` adds the token
    ids of each piece, so that a sequence is the ids of its pieces in order of their offsets.
    """
    spark = docs.sparkSession
    pieces = cut(tokenised(docs, tokenizer, capacity, with_ids))
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(plan(histogram, capacity),
                                   "length bigint, first bigint, end bigint, sequence bigint, offset bigint")
    rows = numbered(pieces, "length", "number", ["doc_id", "piece", "ids_crc32"], parts)
    here = (rows.length == places.length) & (rows.number >= places["first"]) & (rows.number < places.end)
    return rows.join(F.broadcast(places), here).select(
        "doc_id", "piece", "start", rows.length, "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset", *["ids"] * with_ids)
