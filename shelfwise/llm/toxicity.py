"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Per-coordinate learning rates suit features that are rare beside features that are everywhere, and the L1 term leaves
a few thousand non-zero weights, so the model is a small broadcast and most features of a text drop out at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import mixed, portions, word_hashes
from shelfwise.session import ship_package

BITS = 20
BIAS = 0


@dataclass
class Model:
    """Non-zero weights by feature slot; slot 0 holds the bias."""

    slots: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.slots] = self.weights
        return out


def _grams(words: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature slots and the text each belongs to: single words, word pairs, and pairs with one word between."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    for gap, salt in ((0, 1), (1, 3), (2, 5)):
        n = max(0, len(words) - gap)
        x = words[:n] * np.uint64(salt) + (words[gap:] * np.uint64(0xD6E8FEB86659FD93) if gap else np.uint64(0))
        same = text[:n] == text[gap:]
        yield np.maximum((mixed(x[same]) >> np.uint64(64 - BITS)).astype(np.int64), 1), text[:n][same]


def _present(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature slots of each text."""
    words, begin = word_hashes(texts)
    parts = list(_grams(words, begin))
    codes = np.unique(np.concatenate([t << BITS | s for s, t in parts]))
    return np.split(codes & ((1 << BITS) - 1), np.searchsorted(codes >> BITS, np.arange(1, len(texts))))


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 4, rate: float = 3.0, beta: float = 0.1,
         l1: float = 4.0, l2: float = 0.0) -> Model:
    """Follow the regularised leader, one example at a time; the bias is not regularised."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(epochs):
        for slots, y in zip(examples, labels, strict=True):
            slots = np.append(slots, BIAS)
            zs, ns = z[slots], n[slots]
            w = _weights(zs, ns, slots, rate, beta, l1, l2)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[slots] += g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / rate * w
            n[slots] += g * g
    slots = np.flatnonzero(n)
    w = _weights(z[slots], n[slots], slots, rate, beta, l1, l2)
    return Model(slots[w != 0], w[w != 0].astype(np.float32))


def _weights(z, n, slots, rate, beta, l1, l2):
    excess = np.maximum(np.abs(z) - np.where(slots == BIAS, 0, l1), 0)
    return -np.sign(z) * excess / ((beta + np.sqrt(n)) / rate + l2)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = 20_000) -> Model:
    """Fit on at most about ``examples`` labelled texts, drawn by a hash of doc_id from all of them.

    ``docs`` has doc_id and text, ``labels`` doc_id and the 0/1 label. Rows without id, label or document are
    ignored, and so are documents whose labels contradict each other. Without any example every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("top")).where("y = top").select("doc_id", "y")
    share = min(1.0, examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.int32) for some in portions(texts) for x in _present(some)], pa.list_(pa.int32()))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("turn", kind="stable")
        model = ftrl(list(rows["slots"]), rows["y"].to_numpy(float))
        return pd.DataFrame({"slot": model.slots, "weight": model.weights})

    sample = found.select(F.xxhash64("doc_id", F.lit(1)).alias("turn"), present("text").alias("slots"), "y") \
        .withColumn("model", F.pmod("turn", F.lit(1)))
    got = sample.groupBy("model").applyInPandas(fit, "slot int, weight float").toPandas()
    return Model(got["slot"].to_numpy(np.int64), got["weight"].to_numpy(np.float32))


def score(spark: SparkSession, model: Model, text: str | Column = "text") -> Column:
    """Probability that a text is toxic, from all of its words; null and empty texts get the bias alone."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def logits(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        live = weights != 0
        words, begin = word_hashes(texts)
        hits = [(s[k], t[k]) for s, t in _grams(words, begin) for k in [live[s]]]
        codes = np.unique(np.concatenate([t << BITS | s for s, t in hits]))
        return weights[BIAS] + np.bincount(codes >> BITS, weights[codes & ((1 << BITS) - 1)], len(texts))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = sent.value.dense()
        for texts in batches:
            total = np.concatenate([logits(some, weights) for some in portions(texts)])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return scored.asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no model here learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= threshold) for every row of ``docs``."""
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score(docs.sparkSession, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; other columns pass unchanged."""
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return docs.select(F.struct("*").alias("row"), score(docs.sparkSession, model).alias("p")) \
        .where(F.col("p") < threshold).select("row.*")
