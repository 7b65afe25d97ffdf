"""The operators of this package applied to whole corpus tables, with production parameters.

Each function takes a session and the folder of the tables, and returns a DataFrame. Vocabulary
files of tokenizers are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidlens.llm.grading import grade_documents, train_grades
from paidlens.llm.language import host_chain, identify_languages, train_profiles
from paidlens.llm.near_duplicates import near_duplicate_classes
from paidlens.llm.near_vectors import near_vector_classes
from paidlens.llm.packing import pack_documents
from paidlens.llm.page_wrappers import extract_main_text
from paidlens.llm.repetition import quality_report
from paidlens.llm.sentence_pieces import encode_documents
from paidlens.llm.url_rules import judge_urls

LANGUAGES = ["de", "en", "es", "fr"]
#: Host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    docs = read(spark, tables_dir, "documents")
    profiles = train_profiles(docs, "text", "lang", LANGUAGES)
    return identify_languages(docs, profiles, LANGUAGES, key=["doc_id"], declared="lang", host=F.col("source"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, from its words, markup, address suffix and host."""
    profiles = train_profiles(read(spark, tables_dir, "documents"), "text", "lang", LANGUAGES)
    host, domain, suffix = host_chain(F.col("url"))
    pages = read(spark, tables_dir, "pages").select(
        "page_id", "url", F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z-]+)", 1).alias("declared"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ").alias("words"))
    return identify_languages(pages, profiles, LANGUAGES, key=["page_id", "url"], text="words",
                              declared="declared", host=host, domain=domain, suffix=suffix)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read(spark, tables_dir, "documents")).drop("row_text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, checked against sentencepiece and by decoding them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 4,096."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in each document, and whether they are acceptable."""
    return quality_report(read(spark, tables_dir, "documents")).select("doc_id", "repetition.*", "base_failed", "kept")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of each document: 0 is junk, 1 is toxic prose and 2 is clean prose."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    labels = read(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(docs, train_grades(docs.join(labels, "doc_id"))).drop("text")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates that each embedding belongs to, among those of its label."""
    return near_vector_classes(read(spark, tables_dir, "embeddings"))
