"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, jaccard, language, packing, personal, suffixes
from tarmac.llm.jobs import read_documents
from tarmac.llm.workers import in_blocks
from tarmac.session import ensure_checkpoint_dir, scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents without a doc_id are numbered from here while copies are looked for.
LAST = 1 << 62


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and fills in missing language labels.

    A text in a language that no label names stays; without a label it gets the nearest known one.
    """
    ensure_checkpoint_dir(spark)
    found = language.identify(docs.select(*COLUMNS), language.train(docs))
    return (found.filter("lang_pred <> 'und'")
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80% of its five-word shingles.

    Of several rows with the same doc_id and text one is kept. Documents without a doc_id are
    compared too and come last, so a copy of them with a doc_id stays instead.
    """
    ensure_checkpoint_dir(spark)
    by_text = F.xxhash64("text").bitwiseAND(F.lit(LAST - 1)) + F.lit(LAST)
    rows = (docs.select(*COLUMNS, F.col("doc_id").isNotNull().alias("_named"))
            .withColumn("doc_id", F.coalesce("doc_id", by_text)))
    again = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id").checkpoint()
    repeated, others = in_blocks(rows, again)
    copies = jaccard.similar_documents(rows, words=5, percent=80) \
        .filter("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    return (repeated.dropDuplicates(["doc_id", "text"]).unionByName(others)
            .join(copies, "doc_id", "left_anti")
            .withColumn("doc_id", F.when(F.col("_named"), F.col("doc_id"))).select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that occur earlier; documents of which nothing is left go.

    A character that a cut goes through is dropped. Null and empty texts stay as they are, repeated rows
    count as one document, and an empty table stays empty.
    """
    ensure_checkpoint_dir(spark)
    cut = suffixes.remove_repeats(docs.select(*COLUMNS), as_text=True)
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
            .filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces addresses, card and phone numbers by the name of their kind."""
    ensure_checkpoint_dir(spark)
    found = personal.find_personal_data(docs.select(*COLUMNS), personal.train(docs))
    return (personal.mask(found).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in training sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each writes its result, which the next one reads."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
