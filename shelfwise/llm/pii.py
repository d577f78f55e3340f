"""Personal data spans: labelling functions vote, expectation-maximisation weighs them, a classifier decides.

Four kinds of personal data have strict base patterns whose matches always count. Looser patterns propose further
spans, such as addresses written with "at" and "dot" or phone numbers without a country code. On each proposal three
labelling functions vote yes, no or abstain: the strict pattern, a gazetteer, and the words around. Nobody labels data:
how far each function can be trusted is estimated from how they agree over the whole corpus, and the resulting soft
labels train a logistic classifier over votes and the span's form. Votes and forms have few combinations, so both fits
work on counts of combinations, which cover every proposal of every document.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does: the lookbehind spares tries inside long runs.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+")
LOOSE_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Common endings of mail domains.
ENDINGS = {"com", "org", "net", "edu", "gov", "info", "biz", "io", "de", "fr", "es", "uk", "us", "eu", "it", "nl", "ch",
           "at", "be", "pl", "ca", "au", "in", "jp", "br", "mx"}
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client|login|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|pay|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|fax|mobile|cell|sms|telefon|llame|appelez|whatsapp)\b", re.I),
}
AGAINST = re.compile(r"\b(?:version|isbn|order|token|key|password|serial|section|chapter|license|licence|item|no)\b"
                     r"|[=#/\"']\s*$", re.I)
NEAR = 30
YES, NO, ABSTAIN = 2, 1, 0
FUNCTIONS = 3


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def matches(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, whether it passes the kind's check) of all matches of the base patterns, by kind and start."""
    out = []
    last = 0
    at = text.find("@")
    while at >= 0:
        name = text[last:at]
        start = last + len(name.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            out.append((0, start, found.end(), True))
        last = found.end() if found else at + 1
        at = text.find("@", last)
    for m in IP.finditer(text):
        parts = [x.lstrip("0") for x in m[0].split(".")]
        out.append((1, *m.span(), all(len(x) < 4 and int("0" + x) <= 255 for x in parts)))
    for m in CARD.finditer(text):
        # Nineteen digits and a separator before each but the first take 37 characters.
        digits = re.sub("[^0-9]", "", m[0]) if 13 <= m.end() - m.start() <= 37 else ""
        if len(digits) >= 13:
            out.append((2, *m.span(), 16 <= len(digits) <= 19 and luhn(digits)))
    for m in PHONE.finditer(text):
        out.append((3, *m.span(), 8 <= sum(c.isdigit() for c in m[0]) <= 15))
    return out


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the strict matches; they are personal data whatever the votes say."""
    return [m[:3] for m in matches(text) if m[3]]


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, vote of the strict pattern) of all spans that may be personal data.

    Matches that fail their check get a no; looser matches that touch no other match get no vote.
    """
    out = [(k, a, b, YES if good else NO) for k, a, b, good in matches(text)]
    taken = [(a, b) for _, a, b, _ in out]
    loose = [(3, m) for m in LOOSE_PHONE.finditer(text)]
    if "(at" in text or "[at" in text:
        loose += [(0, m) for m in LOOSE_EMAIL.finditer(text)]
    for kind, found in itertools.groupby(loose, key=lambda x: x[0]):
        # Matches of one pattern never touch each other.
        taken.sort()
        free = []
        for _, m in found:
            at = bisect.bisect_left(taken, m.span())
            if all(m.end() <= a or b <= m.start() for a, b in taken[max(0, at - len(KINDS)):at + 1]):
                free.append(m.span())
        out += [(kind, *span, ABSTAIN) for span in free]
        taken += free
    return sorted(out)


def features(text: str, kind: int, start: int, end: int, pattern: int) -> int:
    """The votes of the labelling functions and the span's form as one small number."""
    span, before, after = text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR]
    digits = [c for c in span if c.isdigit()]
    if kind == 0:
        gazetteer = YES if re.split(r"[^A-Za-z]+", span)[-1].lower() in ENDINGS else NO
    elif kind == 1:
        gazetteer = NO if span.split(".")[0] in ("0", "1", "2", "127", "255") else ABSTAIN
    elif kind == 2:
        gazetteer = YES if digits[0] in "3456" else NO
    else:
        gazetteer = NO if span[0] != "+" and digits[0] in "01" else ABSTAIN
    context = NO if AGAINST.search(before) else YES if CUES[KINDS[kind]].search(before + " " + after) else ABSTAIN
    glued = before[-1:].isalnum() or after[:1].isalnum()
    marked = any(c in span for c in "()[]+")
    return ((((kind * 3 + pattern) * 3 + gazetteer) * 3 + context) * 2 + glued) * 2 + marked


def _votes(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 4 // 3 ** k % 3 for k in reversed(range(FUNCTIONS))], axis=1)


def estimate(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span of each combination is personal data, from the functions' agreement alone.

    Expectation-maximisation of a model where the functions vote independently given the truth. It starts from the
    majority of votes; one pseudo-count for each right vote keeps a rare function from being trusted blindly or flipped.
    """
    votes = _votes(codes)
    share = np.clip(0.5 + 0.2 * ((votes == YES).sum(axis=1) - (votes == NO).sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ share + 1) / (counts @ (1 - share) + 1))
        total = np.full(len(codes), odds)
        for k in range(FUNCTIONS):
            yes = np.array([(counts * share) @ (votes[:, k] == v) for v in (ABSTAIN, NO, YES)]) + (1, 0.2, 2)
            no = np.array([(counts * (1 - share)) @ (votes[:, k] == v) for v in (ABSTAIN, NO, YES)]) + (1, 2, 0.2)
            total += np.log(yes / yes.sum())[votes[:, k]] - np.log(no / no.sum())[votes[:, k]]
        share = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return share


def _design(codes: np.ndarray) -> np.ndarray:
    votes = _votes(codes)
    kind = codes // 4 // 27
    return np.column_stack([np.ones(len(codes)), votes == YES, votes == NO, codes // 2 % 2, codes % 2,
                            *(kind == k for k in range(len(KINDS)))]).astype(float)


def fit(codes: np.ndarray, counts: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of the span classifier: ridge logistic regression on soft labels, by Newton steps."""
    x = _design(codes)
    soft, weight = estimate(codes, counts), np.zeros(x.shape[1])
    scale = counts / max(1, counts.sum()) * 1000
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weight))
        slope = x.T @ (scale * (soft - p)) - weight
        bend = (x * (scale * p * (1 - p))[:, None]).T @ x + np.eye(len(weight))
        weight = weight + np.linalg.solve(bend, slope)
    return weight


def _codes(text: str) -> list[int]:
    return [features(text, *c) for c in candidates(text)]


def train(docs: DataFrame) -> frozenset[int]:
    """The combinations of votes and form that the classifier takes for personal data, from all texts of ``docs``."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<code: int, n: int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("code", pa.int32()), ("n", pa.int32())]))
        for texts in batches:
            seen = Counter(c for t in texts for c in _codes(t.as_py() or ""))
            rows = [{"code": c, "n": n} for c, n in seen.items()]
            yield pa.array([rows] + [[]] * (len(texts) - 1) if len(texts) else [], kind)

    rows = docs.select(F.inline(counted("text"))).groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").collect()
    codes, counts = np.array([r.code for r in rows], np.int64), np.array([r.n for r in rows], float)
    every = np.arange(len(KINDS) * 27 * 4)
    p = 1 / (1 + np.exp(-_design(every) @ fit(codes, counts)))
    return frozenset(every[p >= 0.9].tolist())


def _found(text: str, accepted: frozenset[int]) -> tuple[list, list]:
    """Strict spans, and all spans."""
    every = candidates(text)
    return [c[:3] for c in every if c[3] == YES], \
        [c[:3] for c in every if c[3] == YES or features(text, *c) in accepted]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, strict matches counted by kind and digested, and all spans, as kind:start:end in characters.

    A null text has no spans. Spans come by kind, then by start.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs))

    @F.arrow_udf("struct<n: array<bigint>, base: string, spans: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [_found(t.as_py() or "", sent.value) for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[sum(s[0] == k for s in b) for k in range(4)] for b, _ in rows], pa.list_(pa.int64())),
                pa.array([_joined(b) for b, _ in rows], pa.string()),
                pa.array([_joined(s) for _, s in rows], pa.string())], ["n", "base", "spans"])

    return docs.select("doc_id", found.asNondeterministic()("text").alias("found")).select(
        "doc_id", *(F.col("found.n")[k].alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    out, last = [], 0
    for a, b, k in sorted((a, b, k) for k, a, b in spans):
        if a >= last:
            out += [text[last:a], f"[{KINDS[k].upper()}]"]
        last = max(last, b)
    return "".join(out) + text[last:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null, other columns pass unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(train(docs))

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t is None else mask(t, _found(t, sent.value)[1]) for t in texts.to_pylist()],
                           pa.string())

    return docs.withColumn("text", masked("text"))
