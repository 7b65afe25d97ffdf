"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all rows that the stage before it kept,
and returns a DataFrame. ``run`` writes each result as Parquet in the shared checkpoint folder and
reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidlens.llm.language import identify_languages, train_profiles
from paidlens.llm.near_duplicates import near_duplicate_classes
from paidlens.llm.packing import pack_documents
from paidlens.llm.queries import LANGUAGES, tokenizer_file
from paidlens.llm.repetition import drop_repetitive
from paidlens.llm.rows import drop_rows, with_row_key
from paidlens.session import checkpoint_root, limit_text_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told or isn't one of those wanted."""
    limit_text_batches(spark)
    profiles = train_profiles(docs, "text", "lang", LANGUAGES)
    verdicts = identify_languages(with_row_key(docs), profiles, LANGUAGES, key=["doc_id", "row_text"],
                                  declared="lang", host=F.col("source"))
    return drop_rows(docs, verdicts.where(~F.col("kept")))


def keep_acceptable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves too much."""
    limit_text_batches(spark)
    return drop_repetitive(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the least id of each class of near-duplicates."""
    limit_text_batches(spark)
    return drop_rows(docs, near_duplicate_classes(docs).where(~F.col("kept")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 4,096."""
    limit_text_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("language", keep_known_languages), ("quality rules", keep_acceptable),
          ("near-duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns where each document's tokens lie."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
