"""Decontamination and repeated passages against plain Python on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfwise.llm import decontamination, repeated_passages
from shelfwise.llm.words import word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, found string, row string, key int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)


def test_word_hashes_follow_words():
    texts = ["Ab ab,AB é1 x", None, "", "ab", "éab-ab\n", "x" * 300_000 + " x", "ab"]
    got, begin = word_hashes(pa.array(texts))
    want = [w for t in texts for w in words(t)]
    assert len(got) == len(want) and begin[-1] == len(want)
    assert len({(h, w) for h, w in zip(got.tolist(), want, strict=True)}) == len(set(want)) == len(set(got.tolist()))
    sliced, _ = word_hashes(pa.array(texts).slice(3))
    assert sliced.tolist() == got[begin[3]:].tolist()


@pytest.mark.parametrize("block", [200_000, 7])
def test_contamination_equals_brute_force(spark, block):
    rng = random.Random(3)
    pool = ["alpha", "Beta", "gamma", "der", "of", "é"]
    say = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate((14, 30, 11, 10, 3, 1, 0))] + [(7, None), (1, say(12)), (None, "lone word")]
    items[5] = (5, "unique")
    texts = [None, "", "unique", "a lone word.", say(5)] + [
        say(rng.randrange(40)) + ", " + (rng.choice(items)[1] or "")[:60] + "; " + say(9) if k % 3 else say(60)
        for k in range(30) if items[k % 7][1]]
    texts += [items[1][1], items[1][1]]
    docs, bench = docs_of(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["row"]["doc_id"]: r["found"] for r in decontamination.find_benchmark(docs, bench, 10, block).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for s in range(max(1, len(p) - 9) if p else 0):
                gram = p[s:s + 10]
                for at in range(len(w) - len(gram) + 1):
                    if w[at:at + len(gram)] == gram:
                        hit.update(range(at, at + len(gram)))
                        found |= {str(item)} if item is not None else set()
        spans = got[i]["spans"]
        assert {x for a, b in zip(spans[::2], spans[1::2], strict=True) for x in range(a, b)} == hit
        assert (got[i]["n_words"], got[i]["items"]) == (len(w), sorted(found))


def test_contamination_digest_and_filter(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = docs_of(spark, [f"before {passage} after", "clean text", None])
    bench = spark.createDataFrame([(12, passage), (5, passage.upper())], "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(docs, bench).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0].n_items, rows[0].longest_match) == (13, 11, 2, 11)
    assert rows[0].items_sha256 == hashlib.sha256(b"12,5").hexdigest()
    assert not rows[1].contaminated and rows[2].items_sha256 == hashlib.sha256(b"").hexdigest()
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 3
    assert decontamination.contamination(docs.limit(0), bench).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [say(n) for n in (49, 50, 51, 120, 58)]
    texts = [None, "", "short"] + [
        " ".join(say(rng.randrange(30)) + shared[k % 5][:rng.choice((49, 200))] + say(rng.randrange(30))) for k in range(40)]
    texts += [" ".join(shared[3]), " ".join(shared[3]), " ".join(["same"] * 130)]
    docs = docs_of(spark, texts).repartition(5)
    got = {r.doc_id: {x for s in r.passages for x in range(s.start, s.end)}
           for r in repeated_passages.repeated_passages(docs).collect()}
    count = Counter(tuple(w[s:s + 50]) for w in map(words, texts) for s in range(len(w) - 49))
    for i, text in enumerate(texts):
        w = words(text)
        want = {x for s in range(len(w) - 49) if count[tuple(w[s:s + 50])] > 1 for x in range(s, s + 50)}
        assert got.get(i, set()) == want
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_that_many_documents_share_ends_where_they_differ(spark):
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = say(61)
    docs = docs_of(spark, [" ".join(say(20 + k % 9) + shared + say(20)) for k in range(3000)]).repartition(40)
    assert len(repeated_passages.common_cores(docs)) > 0
    got = {r.doc_id: [tuple(s) for s in r.passages] for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {k: [(20 + k % 9, 81 + k % 9)] for k in range(3000)}
