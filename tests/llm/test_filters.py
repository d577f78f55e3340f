"""Toxicity, personal data and the whole pipeline on small made-up corpora."""

import random
import re
import time

import numpy as np
import pytest

from shelfwise.llm import pii, toxicity

DOCS = "doc_id bigint, text string, p string, score int"


def corpus(n, seed=0):
    """Made-up texts of common words; a tenth holds two of six invented insults."""
    rng = random.Random(seed)
    common, insults = [f"word{i}" for i in range(300)], [f"bad{i}" for i in range(6)]
    out = []
    for i in range(n):
        text = [rng.choice(common) for _ in range(rng.randrange(5, 90))]
        toxic = i % 10 == 3
        out.append((i, " ".join(text + (rng.sample(insults, 2) if toxic else [])), int(toxic)))
    return out


def test_toxicity_on_held_out_documents(spark):
    rows = corpus(3000)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows] + [(5000, None, "x", 1), (None, "", "x", 1)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (4, None), (5, 1), (5, 0)],
                                   "doc_id bigint, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 3002
    tested = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 3000]
    assert 800 < len(tested) < 1200
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in tested]) > 0.98
    empty = {r.score for r in got if r.doc_id in (None, 5000)}
    assert len(empty) == 1 and empty.pop() < 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if not r.predicted}
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


BASE = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(BASE):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    # Made-up fragments that look like personal data, whole or broken.
    parts = ["@", "a.b", "x@y.de", "@@", ".com", " ", "-", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "+1 (555) ",
             "0100", "+", "é", "9" * 17, ".", "0000.1.2.03", "(", "5"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert pii.base_spans(text) == plain_spans(text), text


def test_personal_data_adds_spans_and_masks(spark):
    # Invented addresses and numbers.
    texts = ["Mail me: jo@mail.example or jo [at] mail [dot] com", "call (555) 123-4567 now, phone +1 555 123 4567", None, "",
             "version 1.2.3.999", "order 1234567890123"] + ["write to a.b@c.org, host 10.0.0.1"] * 40
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert got[0].n_email == 1 and "email:9:24" in got[0].spans and got[1].n_phone == 1
    assert got[2].spans == got[3].spans == got[4].spans == ""
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[6] == "write to [EMAIL], host [IP]" and masked[2] is None and masked[4] == texts[4]
    assert pii.personal_data(docs.limit(0)).count() == 0
    assert pii.mask("abcdef", [(0, 1, 4), (2, 2, 5)]) == "a[EMAIL]f"


def test_many_phone_numbers_take_no_longer_than_their_length():
    # Made-up numbers.
    text = "call 555 010 1234 or +1 555 010 9999 now; " * 30_000
    begun = time.perf_counter()
    assert len(pii.candidates(text)) == 60_000
    assert time.perf_counter() - begun < 20


def test_functions_that_disagree_with_the_rest_lose_weight():
    codes, counts = [], []
    for pattern, context, n in ((pii.YES, pii.YES, 500), (pii.NO, pii.NO, 500), (pii.YES, pii.NO, 20), (pii.NO, pii.YES, 20)):
        codes.append((pattern * 9 + 0 * 3 + context) * 4)
        counts.append(n)
    share = pii.estimate(np.array(codes), np.array(counts, float))
    assert share[0] > 0.9 and share[1] < 0.1


def test_pipeline_keeps_clean_documents(spark, tmp_path, tokenizer_file):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = corpus(600, seed=1)
    passage = " ".join(f"exam{i}" for i in range(20))
    docs = [(i, t, "en", "s", 1) for i, t, _ in rows] + [(1000, rows[0][1], "en", "s", 1), (1001, passage, "en", "s", 1),
                                                        (1001, passage, "en", "s", 1), (1002, None, "en", "s", 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y, 1) for i, _, y in rows], "doc_id bigint, toxic int, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    clean = {i for i, _, y in rows if not y}
    assert not kept & {1000, 1001} and 1002 in kept
    assert len(clean - kept) <= 3 and len(kept - clean) <= 6
