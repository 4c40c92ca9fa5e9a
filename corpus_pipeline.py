"""Cleaning a document corpus for language-model training, in five stages.

Low-quality texts, near duplicates and documents with benchmark passages go; secrets are
masked in what remains, which is then encoded. Each stage's result is written to the shared
work folder before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, near_dedup, quality, secrets
from tillroll.llm.queries import tokenizer_file
from tillroll.llm.storage import stored, table

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't reject."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    scored = quality.score(docs, model, name="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and the text length brought up to date."""
    masked = secrets.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.encode_and_decode(docs, path)
    return decoded.select("doc_id", "lang", "source", "token_ids",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
