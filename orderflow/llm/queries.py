"""Reports over a folder of corpus tables: each takes a session and the folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    bpe,
    language,
    near_duplicates,
    packing,
    phrases,
    privacy,
    quality,
    repeats,
    secrets,
    top_k,
    url_rules,
)
from orderflow.llm.batches import stored


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return secrets.span_report(secrets.find_secrets(docs, keep_text=False))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.token_pieces(docs, tokenizer_definition())
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(stored(pieces))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = bpe.encode_texts(docs, tokenizer_definition(), keep_text=False, decode=True)
    return decoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that a 400-byte string found elsewhere covers, and the rest's digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run.end - run.start)
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it represents it."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.fit_languages(docs.filter("not held_out"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    rows = rows.filter(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)))
    return top_k.top_k(rows.select(F.col("vec_id").alias("id"), values.alias("values")), F.col("id") % 100 == 0)


URL_RULES = (
    url_rules.UrlRule("net", "/", "block"),
    url_rules.UrlRule("example.net", "/en/", "allow"),
    url_rules.UrlRule("example.com", "/de/", "block"),
    url_rules.UrlRule("org", "/fr/", "allow"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document, with the terms that disclose it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = privacy.find_personal_data(docs)
    kinds = list(privacy.PATTERNS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(privacy.listed_spans(kinds), 256).alias("base_sha256"),
        privacy.listed_spans(privacy.KINDS).alias("spans"),
    )
