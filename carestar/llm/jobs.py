"""The operators with their production settings, each over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import bpe, decontaminate, infilling, licenses, minhash, passages, quality, simhash, token_counts, toxicity, warc
from carestar.session import limit_batches, scratch_path

TOKEN_LIMIT, TOXIC_FROM = 2048, 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return limit_batches(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = table(spark, folder, "documents")
    return licenses.find_notices(docs, licenses.fit(docs))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, max_distance=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return (token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"))
            .select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    definition = tokenizer("byte_bpe_50k.json")
    docs = bpe.decode(bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), definition), definition)
    return docs.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and read every capture back through the index."""
    pages, archive = table(spark, folder, "pages"), scratch_path(spark, "web-archive")
    written = warc.write_archives(pages, archive)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return warc.read_captures(keys, written, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from two thirds of the labelled ones; the rest are held out."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document also has, exactly or nearly."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of each document, and whether it passes the rules and resembles documents of good quality."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality.fit(docs, table(spark, folder, "labels").where("quality = 1")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's form as a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    docs = infilling.restore(infilling.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text")))
    return docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def documents_sharing_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of documents that have 85 % of their three-word shingles in common."""
    return minhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, percent=85)
