"""Corpus jobs: each takes ``(spark, data_dir)``, reads ``documents`` whole and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (bpe, jaccard, language, licenses, packing, perplexity, personal, sharding,
                        suffixes, warc)
from tarmac.session import ensure_checkpoint_dir, scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = bpe.tokenizer_file()
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode_documents(docs, path).select("doc_id", "token_ids")
    return bpe.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), bpe.tokenizer_file())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shard_documents(docs, shards=8).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    return jaccard.similar_documents(read_documents(spark, data_dir), words=4, percent=85)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occur earlier."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return suffixes.remove_repeats(docs, length=100).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    return perplexity.judge_quality(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of e-mail and IP addresses, card and phone numbers in every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train(docs))
    count = lambda k: F.size(F.filter("base", lambda s: s.kind == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)],
        F.sha2(personal.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal.spans_text(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all web pages to archives and lists the records that are read back from them."""
    ensure_checkpoint_dir(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    files = warc.write_archives(pages, scratch_path(spark, "archive"))
    return warc.read_archives(files).select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        warc.page_number("refers_to").alias("refers_to"))
