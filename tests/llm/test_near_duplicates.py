"""SimHash groups, components and vector links against brute force."""

import random

import numpy as np
import pytest
import xxhash

from shelfwise.llm import simhash, vector_links
from shelfwise.llm.components import components


def groups_of(nodes, linked):
    """Smallest node reachable from each node, by plain search."""
    out = {}
    for start in sorted(nodes):
        queue = [start] if start not in out else []
        while queue:
            u = queue.pop()
            if u not in out:
                out[u] = start
                queue += [v for v in nodes if v not in out and linked(u, v)]
    return out


def plain_simhash(text):
    w = text.encode().lower().split()
    grams = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def test_simhash_equals_plain_counting():
    for text in ("", " \n", "One", "a b c", "A b\tc d é", "a b c d e f g h " * 9, "x y z"):
        assert simhash.simhash(text) == plain_simhash(text)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    both = {frozenset(x) for x in links}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = groups_of({x for a, b in links for x in (a, b) if a != b}, lambda u, v: frozenset((u, v)) in both)
    assert got == want
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("distance,block", [(4, 8192), (4, 16), (1, 8192), (5, 8192)])
def test_near_links_connect_what_is_near(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = {rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(260)}
    signed = {i: int(np.uint64(p).astype(np.int64)) for i, p in enumerate(sorted(prints))}
    near = lambda a, b: ((signed[a] ^ signed[b]) & (2**64 - 1)).bit_count() <= distance
    df = spark.createDataFrame([(p, i) for i, p in signed.items()], "print bigint, id bigint")
    links = simhash.near_links(df, distance)
    assert all(near(r.a, r.b) for r in links.collect())
    got = {i: i for i in signed} | {r.node: r.component for r in components(links).collect()}
    assert got == groups_of(set(signed), near)


def test_near_duplicates_keep_one_row_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (8, text + " end"), (3, text), (5, "other words entirely here now"), (None, text), (9, None),
            (6, ""), (None, "no id and no copy"), (None, "no id and no copy"), (5, "the same id with another text")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, row string, component int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect() if r.doc_id)
    assert got == [(3, 3), (3, 3), (5, 5), (5, 5), (6, 6), (8, 3), (9, 6)]
    texts = {t for i, t in rows if i == 5}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Both texts of document 5 are unlike all others.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 5, 6]
    assert {r.text for r in kept.collect() if r.doc_id == 5} == texts
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 400)] + rng.normal(scale=0.12, size=(400, 16))
    x[50:60] = x[40]
    x[60] = 2 * x[40]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.astype(np.float32).tolist(), 7) for i, v in enumerate(x)] + [(400 + i, v, 7) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id int")
    got = {r.vec_id: r for r in vector_links.link_vectors(df).collect()}
    y = x.astype(np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1)[:, None]
    cosine = y @ y.T
    found = sum(got[i].n_links for i in range(400))
    links = (cosine >= 0.9).sum() - 400
    assert found == links
    groups = groups_of(set(range(400)), lambda a, b: cosine[a, b] >= 0.9)
    assert all(got[i].component_id == groups[i] for i in range(400))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(400, 406))
    assert len(got) == 406 and vector_links.link_vectors(df.limit(0)).count() == 0


def test_links_just_near_enough_are_found_across_many_lists(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    x = np.vstack([x, 0.905 * x + (1 - 0.905 ** 2) ** 0.5 * aside, x[:20]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_links.link_vectors(df, lists=300).collect()}
    want = (x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1)) >= 0.9).sum(axis=1) - 1
    assert [got[i] for i in range(len(x))] == want.tolist() and want.min() >= 1


def test_vectors_of_every_length_link_with_their_own(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [3.0, -1.0, 0.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]),
            (6, [2.0, 4.1]), (7, [5.0]), (8, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(df).collect())
    assert got == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 2, 4, True), (5, 2, 4, False), (6, 2, 4, False),
                   (7, 0, 7, True), (8, 0, 8, True)]
