"""Phrases, token counts and the filter audit against plain counting on small made-up texts."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shelfwise.llm import filter_audit, phrases, token_counts

# columns named like those that the operators make for themselves
DOCS = "doc_id bigint, text string, lang string, n bigint, part string, score string"
WORDS = "the The of red blue café 中文 it's x-1 $5 A | and".split()


def made_up_docs(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, weights=[9, 3, 7, 5, 5, 2, 1, 1, 1, 1, 1, 1, 4], k=rng.choice([0, 1, 3, 40, 300]))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " "]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "de", None]), 7, "x", "y"))
    rows += [(n, None, "en", 1, "x", "y"), (n + 1, "", None, 1, "x", "y"), (None, rows[3][1], "", 1, "x", "y"), rows[5], rows[5],
             (n + 2, rows[5][1], "de", 1, "x", "y"), (n + 3, "alone", "fr", 1, "x", "y")]
    return rows


def counted_phrases(rows, top, least=10):
    counts, out = {}, []
    for _, text, lang, *_ in rows:
        c = counts.setdefault(lang or ("" if lang == "" else "und"), Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                c.update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        parts = {x for p, a in known.items() if len(p) == 3 for x in (p[:2], p[1:]) if 2 * a >= c[x]}
        found = []
        for p, a in known.items():
            if p not in parts:
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_phrases_are_those_of_plain_counting(spark, top):
    rows = made_up_docs(300)
    got = phrases.phrases(spark.createDataFrame(rows, DOCS), top).collect()
    want = counted_phrases(rows, top)
    assert sorted(map(tuple, got)) == want and len(want) > 2


def test_long_texts_are_counted_in_slices(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "SLICE", 50)
    texts = [None, "a b. c d", "", "one two three, " * 30, "x" * 120, "tail, end"]
    sliced = [(t, lang) for ts, ls in phrases._slices(pa.array(texts), pa.array([str(i) for i in range(6)]))
              for t, lang in zip(ts.to_pylist(), ls.to_pylist(), strict=True)]
    for i, text in enumerate(texts):
        assert "".join(t or "" for t, lang in sliced if lang == str(i)) == (text or "")
    assert sum(lang == "3" for _, lang in sliced) > 3


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], DOCS)
    assert phrases.phrases(docs).count() == 0
    assert phrases.phrases(spark.createDataFrame([(1, None, "en", 1, "x", "y")], DOCS)).count() == 0


@pytest.fixture(scope="module")
def pieces_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_transducer_counts_like_the_library(pieces_file):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    counter = token_counts.transducer(pieces_file)
    rng = random.Random(3)
    parts = ["a", "th", "the", "ing", " ", "  ", "    ", "\n", "é", "é", "▁", "ﬁ", "𝕏", "中", "0", "12", ".", "er", "\x00",
             "<s>", "</s>", "<0x0A>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)] + [" " * 5000 + "x", "ab" * 3000, "中 文" * 900]
    for text in texts:
        spelled = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
        want = len(library.encode(text))
        assert [counter.count(spelled, width) for width in (len(spelled), rng.randint(1, 9) if len(text) < 99 else 700)] == [want, want]


def test_counts_survive_compiling_anew(pieces_file, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 20)
    counter = token_counts.Transducer(token_counts.transducer(pieces_file).scores)
    text = token_counts.SPACE.join(["", "several", "different", "words", "everywhere"] * 9)
    assert counter.count(text, 13) == token_counts.transducer(pieces_file).count(text)
    assert len(counter.states) < 200


def test_every_document_has_its_token_count(spark, pieces_file):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    rows = made_up_docs(60)
    got = token_counts.token_counts(spark.createDataFrame(rows, DOCS), pieces_file, 300).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 300) for i, t, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.token_counts(spark.createDataFrame([], DOCS), pieces_file).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 64, 1000])
def test_carry_save_counts_equal_plain_ones(n):
    words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]


def test_audit_equals_filtering_in_every_order(spark):
    rows = made_up_docs(200)
    labels = [(i, i % 2, int(i % 5 == 0), "x") for i in range(0, 180, 3)] + [(3, None, None, "x"), (None, 1, 1, "x")]
    got = filter_audit.filter_audit(spark.createDataFrame(rows, DOCS),
                                    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, part string"))
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    docs = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > first[text]}
        marks = [(q, t) for j, q, t, _ in labels if j == i is not None]
        docs.append((lang or "", fails, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    want, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        here = [d for d in docs if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, f in enumerate(order, 1):
                out, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                shapley[part, f] += len(out)
                want[part, order, step] = (len(left), len(out), sum(d[1][f] for d in here) - len(out),
                                           sum(d[1][f] and sum(d[1].values()) == 1 for d in here), sum(d[2] for d in out), sum(d[3] for d in out))
    want = {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want


def test_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_audit(spark.createDataFrame([], DOCS), labels).count() == 0
