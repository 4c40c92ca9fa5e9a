"""The corpus operators bound to a folder of tables: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, divergence, main_text, near_dedup, neighbours, quality, repeats, secrets, token_counts, token_store, warc
from tillroll.llm.storage import table
from tillroll.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 512."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document, by kind and place."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Page records as read back from WARC archives of all pages."""
    return warc.archive_round_trip(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items.

    ``n_near_items`` counts further items, of which it holds only slightly altered passages.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    items = table(spark, folder, "benchmark")
    found = decontaminate.find_passages(docs, items)
    near = decontaminate.find_near_passages(docs, items).withColumnRenamed("item_ids", "near_ids")
    n_words = F.size(decontaminate.words(F.coalesce("text", F.lit(""))))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return docs.select("doc_id", n_words.cast("long").alias("n_words")).join(found, "doc_id", "left").join(
        near, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce(F.size(F.array_except("near_ids", ids)), F.lit(0)).cast("long").alias("n_near_items"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group that is kept."""
    return near_dedup.near_duplicates(table(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that repeat anywhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, as read back from compressed shards."""
    path = fresh_dir(spark, "token-shards")
    token_store.write_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_token=2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each overuses."""
    return divergence.source_divergence(table(spark, folder, "documents"))
