"""Training data from crawled documents: identify, deduplicate, decontaminate and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import bpe, decontaminate, jobs, language, line_dedup, simhash
from ladle.llm.words import read_documents, written


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model can tell."""
    return language.keep_identified(docs, jobs.language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand in an earlier place too."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids as packed 32-bit integers, and the text they decode to."""
    words = jobs.vocabulary()
    decoded = bpe.decode(bpe.encode(docs, words), words)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_identified),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written as a table that the next one reads."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
