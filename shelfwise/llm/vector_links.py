"""Near-duplicate embeddings by product quantisation.

Vectors are dealt into lists by their nearest centre. What is left of each after its centre is cut into short subvectors,
and each of those is coded as the nearest entry of a code book. A vector visits the lists that may hold one near enough to
it. There a table of its products with all code book entries gives its approximate cosine with every member by look-ups
alone. Each member knows how far its code misleads, so no link is lost to the codes, and the few pairs that pass are
compared exactly. Equal vectors are one entry with a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.stages import cut
from shelfwise.session import ship_package

# Vectors in a list on average; each vector is sent to as many lists as it visits.
LIST = 1024
MEMBERS, QUERIES, AT_ONCE, PAIRS = 16384, 16384, 256, 1 << 16
# Components of a subvector, and entries of its code book; a code is one byte.
SUBVECTOR, ENTRIES = 8, 256


class Index(NamedTuple):
    """Lists and code books for vectors of one length."""

    first: int
    centres: np.ndarray
    books: list[np.ndarray]
    reach: float

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return [x[:, k:k + SUBVECTOR] for k in range(0, x.shape[1], SUBVECTOR)]

    def encode(self, x: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the product with the decoded vector that every vector of cosine ``least`` reaches.

        A vector at cosine c has c times the member's own product with its decoded self, less at most sqrt(1 - c^2) times
        what of the decoded vector is at right angles to the member.
        """
        codes = np.stack([_nearest(part, book) for part, book in zip(self.parts(x - self.centres[own]), self.books)], axis=1)
        decoded = self.centres[own] + np.hstack([book[codes[:, j]] for j, book in enumerate(self.books)])
        along = (x * decoded).sum(axis=1)
        aside = np.linalg.norm(decoded - along[:, None] * x, axis=1)
        low = np.minimum(least * along, along) - max(0, 1 - least ** 2) ** 0.5 * aside
        return codes.astype(np.uint8), low

    def tables(self, q: np.ndarray) -> list[np.ndarray]:
        """The products of some vectors with every code book entry; a row per entry."""
        return [(book @ part.T).astype(np.float32) for part, book in zip(self.parts(q), self.books)]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of unit length in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres; an emptied centre keeps its place."""
    rng = np.random.default_rng(0)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(centres))
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (centres ** 2).sum(axis=1)
    return np.concatenate([np.argmin(squares - 2 * x[k:k + AT_ONCE] @ centres.T, axis=1)
                           for k in range(0, max(1, len(x)), AT_ONCE)])


def _index(x: np.ndarray, first: int, lists: int, probe: float) -> Index:
    """Centres and code books of sample vectors.

    The difference between two vectors spreads over the dimensions that the data fill, so little of it leads from one list
    to another. ``reach`` is the share allowed for: ``probe`` standard deviations.
    """
    centres = _centres(x, lists) if lists > 1 else x.mean(axis=0, keepdims=True)
    spread = x.T @ x / len(x)
    reach = min(1, probe * float(np.linalg.norm(spread) / np.trace(spread)))
    index = Index(first, centres, [], reach)
    rest = x - centres[_nearest(x, centres)]
    return index._replace(books=[_centres(part, ENTRIES, rounds=6) for part in index.parts(rest)])


def _visits(x: np.ndarray, index: Index, least: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own list, and the lists to compare it with: its own and others that may hold a link.

    What lies in another list is beyond the plane midway between the two centres, so a link must lead at least to the plane.
    Of two lists only one visits the other, in turns, so that visits spread evenly.
    """
    centres = index.centres
    squares = np.maximum(0, (x ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * x @ centres.T)
    own = _nearest(x, centres)
    apart = {i: np.linalg.norm(centres - centres[i], axis=1) for i in np.unique(own)}
    beyond = squares - squares[np.arange(len(x)), own][:, None]
    near = beyond <= 2 * np.stack([apart[i] for i in own]) * index.reach * max(0, 2 - 2 * least) ** 0.5 + 1e-6
    other = np.arange(len(centres))
    turn = ((own[:, None] + other) % 2 == 1) == (own[:, None] < other)
    return own, [np.flatnonzero(v) for v in near & turn | (own[:, None] == other)]


def _candidates(q: np.ndarray, codes: np.ndarray, low: np.ndarray, centre: np.ndarray,
                index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a member whose codes allow a link, by table look-ups."""
    tables, base = index.tables(q), (q @ centre).astype(np.float32)
    places, error, out = np.ascontiguousarray(codes.T).astype(np.intp), np.float32(1e-5), []
    for k in range(0, len(codes), AT_ONCE):
        product = np.repeat(base[None], min(AT_ONCE, len(codes) - k), axis=0)
        looked_up = np.empty_like(product)
        for entries, at in zip(tables, places):
            product += np.take(entries, at[k:k + AT_ONCE], axis=0, out=looked_up, mode="clip")
        b, a = np.divmod(np.flatnonzero(product >= low[k:k + AT_ONCE, None] - error), len(q))
        out.append((a, b + k))
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _linked(table: pa.Table, indexes: dict[int, Index], least: float) -> pa.Table:
    """One block of queries against one block of a list: links of both, and links that connect."""
    member = table["member"].to_numpy()
    x, ids, times, home = _matrix(table["v"]), table["id"].to_numpy(), table["times"].to_numpy(), table["home"].to_numpy()
    q, q_ids, q_times, home = x[~member], ids[~member], times[~member], home[~member]
    x, x_ids, times = x[member], ids[member], times[member]
    out = []
    if len(x) and len(q):
        index = indexes[x.shape[1]]
        centre = index.centres[table["list"][0].as_py() - index.first]
        codes = np.frombuffer(b"".join(table["code"].filter(table["member"]).to_pylist()), np.uint8).reshape(len(x), -1)
        low = table["low"].to_numpy()[member].astype(np.float32)
        for k in range(0, len(q), AT_ONCE):
            here = slice(k, k + AT_ONCE)
            some, some_ids = q[here], q_ids[here]
            a, b = _candidates(some, codes, low, centre, index)
            good = np.concatenate([np.einsum("ij,ij->i", some[a[i:i + PAIRS]], x[b[i:i + PAIRS]])
                                   for i in range(0, len(a), PAIRS)] or [np.zeros(0)]) >= least
            a, b = a[good], b[good]
            a, b = a[some_ids[a] != x_ids[b]], b[some_ids[a] != x_ids[b]]
            out.append((some_ids, some_ids, np.bincount(a, times[b], len(some)).astype(np.int64)))
            # Within a list both ends are queries; a visitor's links count for the members too.
            away = ~home[here][a]
            out.append((x_ids, x_ids, np.bincount(b[away], q_times[here][a[away]], len(x)).astype(np.int64)))
            out += _connecting(some_ids, x_ids, a, b)
    ids, others, links = (np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3))
    keep = (links > 0) | (ids != others)
    return pa.table({"id": ids[keep], "other": others[keep], "links": links[keep]})


def _connecting(q: np.ndarray, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple]:
    """Link each vector of a block to the smallest id it reaches there."""
    low_q, low_x, before = q.copy(), x.copy(), None
    while before is None or (before[0] != low_q).any() or (before[1] != low_x).any():
        before = low_q.copy(), low_x.copy()
        np.minimum.at(low_q, a, low_x[b])
        np.minimum.at(low_x, b, low_q[a])
    return [(i[i != low], low[i != low], np.zeros((i != low).sum(), np.int64)) for i, low in ((q, low_q), (x, low_x))]


def _usable(v: str) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least: float = 0.9, lists: int | None = None,
                 sample: int = 16384, probe: float = 3) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors link if their cosine is ``least`` or more, and both ends count a link. Links within the visited lists are all
    found; a vector visits the more lists the higher ``probe`` is, and with infinity every list that can hold a link. The
    centres of the lists and the code books are fitted on ``sample`` vectors drawn by hash. By default there is a list for every ``LIST`` distinct
    vectors of one length, up to 4096. Vectors link with those of their own length; null, zero and non-finite vectors link
    with nothing. Lists of any size are compared in blocks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    key = F.struct(F.xxhash64("embedding"), F.hash("embedding"))
    rows = vectors.select("vec_id", "embedding", F.when(_usable("embedding"), key).alias("key"))
    entries = cut(rows.where("key is not null and vec_id is not null").groupBy("key")
                  .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("times"),
                       F.first("embedding").alias("v")))
    index, first = {}, 0
    for length, n in entries.groupBy(F.size("v")).count().collect():
        k = min(n, lists or min(4096, -(-n // LIST)))
        drawn = entries.where((F.size("v") == length) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30))
                                                         <= int(min(1, sample / n) * (1 << 30)))) \
            .orderBy("id").select("v").toArrow()
        x = _matrix(drawn["v"]) if len(drawn) else np.eye(1, length)
        index[length] = _index(x, first, k, probe)
        first += len(index[length].centres)
    sent = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<list: int, visits: array<int>, code: binary, low: double>")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for v in batches:
            own, visits = np.zeros(len(v), np.int32), [None] * len(v)
            codes, low = [b""] * len(v), np.zeros(len(v))
            lengths = pc.list_value_length(v).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                index = sent.value[length]
                rows = np.flatnonzero(lengths == length)
                for k in range(0, len(rows), AT_ONCE):
                    some = rows[k:k + AT_ONCE]
                    x = _matrix(v.take(pa.array(some)))
                    lists, found = _visits(x, index, least)
                    coded, low[some] = index.encode(x, lists, least)
                    own[some] = index.first + lists
                    for i, visited, code in zip(some, found, coded, strict=True):
                        visits[i], codes[i] = index.first + visited, code.tobytes()
            yield pa.StructArray.from_arrays([pa.array(own), pa.array(visits, pa.list_(pa.int32())), pa.array(codes, pa.binary()),
                                              pa.array(low)], ["list", "visits", "code", "low"])

    where = cut(entries.select("id", "times", "v", placed.asNondeterministic()("v").alias("p")))
    members = where.select(F.col("p.list").alias("list"), F.lit(True).alias("member"), F.lit(True).alias("home"),
                           "id", "times", "v", "p.code", "p.low")
    queries = where.select(F.explode("p.visits").alias("list"), F.col("p.list").alias("own"), "id", "times", "v") \
        .select("list", F.lit(False).alias("member"), (F.col("list") == F.col("own")).alias("home"), "id", "times", "v",
                F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("low"))
    both = members.union(queries)
    # A row for each list, so they can be sent along.
    sizes = both.groupBy("list").agg(F.ceil(F.count_if("member") / MEMBERS).cast("int").alias("m"),
                                     F.ceil(F.count_if(~F.col("member")) / QUERIES).cast("int").alias("q"))
    here = F.pmod(F.xxhash64("id"), F.when(F.col("member"), F.col("m")).otherwise(F.col("q"))).cast("int")
    met = F.sequence(F.lit(0), F.when(F.col("member"), F.col("q")).otherwise(F.col("m")) - 1)
    dealt = both.join(F.broadcast(sizes.where("m > 0 and q > 0")), "list") \
        .select(*both.columns, here.alias("here"), F.explode(met).alias("there")) \
        .withColumn("block", F.when(F.col("member"), F.struct("here", "there")).otherwise(
            F.struct(F.col("there").alias("here"), F.col("here").alias("there")))).drop("here", "there")

    def compare(table: pa.Table) -> pa.Table:
        return _linked(table, sent.value, least)

    found = cut(dealt.groupBy("list", "block").applyInArrow(compare, "id bigint, other bigint, links bigint"))
    counts = found.groupBy("id").agg(F.sum("links").alias("others"))
    groups = components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = entries.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "key", (F.col("times") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
