"""Jobs over the corpus tables of one folder: ``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages`` and
``conversations``, one ``{name}.parquet`` each. Every job covers its whole table and takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import (chat, decontamination, filter_audit, main_text, packing, phrases, pii, repeated_passages, sharding,
                           simhash, token_counts, toxicity, vector_links)

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, to decide what must leave the training set."""
    return decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Long passages that documents share, such as quotes, templates and partial copies."""
    return repeated_passages.repeated_passages(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return vector_links.link_vectors(table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A stable place for each document in 16 training shards."""
    return sharding.shards(table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return pii.personal_data(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.extract(table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in training sequences of 1024 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer())


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Chat training examples, one for each speaker of each conversation."""
    return chat.perspectives(table(spark, root, "conversations"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most characteristic phrases of each language, to find templates and set expressions."""
    return phrases.phrases(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document costs, and which exceed a context of 4096."""
    return token_counts.token_counts(table(spark, root, "documents"), tokenizer(PIECES))


def quality_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes, in every order of the filters, with the good and toxic documents lost."""
    return filter_audit.filter_audit(table(spark, root, "documents"), table(spark, root, "labels"))
