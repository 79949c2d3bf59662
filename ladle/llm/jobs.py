"""The package's operators over the tables of a folder, each returning one row of checks per document.

Every job takes a session and a folder with ``documents.parquet``, ``pages.parquet`` and
``benchmark.parquet``, and reads all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm import (
    bpe,
    context_tree,
    decontaminate,
    language,
    line_dedup,
    packing,
    quality,
    search,
    secret_scan,
    simhash,
    span_dedup,
    warc,
)
from ladle.llm.words import fold, read_documents
from ladle.session import new_work_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def vocabulary(folder: str | None = None, file: str = VOCABULARY_FILE) -> bpe.Vocabulary:
    """A byte-level vocabulary in a folder, TOKENIZER_DIR unless given; the multilingual one by default."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and the page it revisits."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = warc.write_archives(pages, new_work_dir(spark, "archives"))
    found = warc.payloads(warc.reassemble(warc.read_records(archives)))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: how many of each patterned kind, a digest of those, and the places of all."""
    found = secret_scan.scan(read_documents(spark, folder))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERN_KINDS]
    patterned = of(*secret_scan.PATTERN_KINDS)
    digest = F.sha2(secret_scan.span_list(patterned), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.span_list("secrets").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents, with the verdicts of the base policy and the current one."""
    judged = quality.ledger(read_documents(spark, folder))
    return judged.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
        quality.passes(quality.POLICIES["v1"]).alias("kept"),
        "failed",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with lines that an earlier place holds too removed from their texts."""
    return line_dedup.drop_repeated_lines(read_documents(spark, folder))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in spans that an earlier document holds too, and a digest of the rest."""
    left = span_dedup.drop_repeated_spans(read_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of the ids and the bytes."""
    words = vocabulary()
    decoded = bpe.decode(bpe.encode(read_documents(spark, folder), words), words)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 2048: its pieces, their checksums, and the place of each."""
    pieces = packing.token_pieces(read_documents(spark, folder), vocabulary(file=PACKING_VOCABULARY_FILE))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(search.build_index(read_documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by two models that learn from six sevenths of them."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scored = context_tree.score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, with the edits between both."""
    return decontaminate.find_items(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that near copies lead to."""
    found = simhash.near_duplicates(read_documents(spark, folder), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A language model fitted on labelled documents, but for the fifth of them that is held out."""
    return language.fit(docs.where(fold(5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document from its text alone, by a model that hasn't seen a fifth of them."""
    docs = read_documents(spark, folder)
    found = language.identify(docs, language_model(docs))
    return found.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
