"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as stored Parquet, and returns documents again; the
last returns the place of every token piece. ``row_key`` tells rows apart from the first stage to
the last, as a ``doc_id`` may be missing or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import shared_folder, stored
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packing import pack, token_pieces
from orderflow.llm.quality import judge_quality
from orderflow.llm.queries import tokenizer_definition
from orderflow.llm.repeats import remove_repeats
from orderflow.llm.secrets import redact_secrets


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``; stored if it is new, so that every reading has the same."""
    if "row_key" in docs.columns:
        return docs
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    docs = keyed(docs)
    kept = judge_quality(docs, key="row_key").filter("kept").select("row_key")
    return docs.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of texts linked by a similarity of 0.8 or more: the smallest id's, if any has one."""
    docs = keyed(docs)
    groups = near_duplicates(docs, percent=80, key="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select("first.row_key"), "row_key", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of fifty words or more that occur more than once; a character cut in half goes whole.

    Few passages of that many words have less than 180 bytes.
    """
    rest = F.regexp_replace(F.expr("make_valid_utf8(cast(rest as string))"), "�", "")
    docs = keyed(docs)
    found = remove_repeats(docs.withColumn("_text", F.col("text")), width=180, key="row_key", least_words=50)
    text = F.when(F.size("removed") > 0, rest).otherwise(F.col("_text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in as few sequences as possible."""
    docs = keyed(docs).withColumn("_key", F.struct("doc_id", "row_key"))
    pieces = token_pieces(docs, tokenizer_definition(), key="_key").withColumn("ids_crc32", F.crc32("token_ids"))
    return pack(stored(pieces.select("_key.*", *pieces.drop("_key", "token_ids").columns)))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    to = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs
