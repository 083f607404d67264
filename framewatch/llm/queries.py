"""The text operators applied to whole tables, one function per result.

Every function takes ``(spark, tables_dir)``, reads its table in full and
returns the operator's result, with long texts reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.llm import divergence, languages, mixing, packing, phrases, quality, repeats, simhash, vectors, warc
from framewatch.llm.bpe import Vocabulary, token_count
from framewatch.llm.html_text import page_text
from framewatch.plans.tables import table_path
from framewatch.session import checkpoint_root, new_work_dir, ship_package


#: Vocabulary file inside the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _vocabulary(folder: str | None = None) -> Vocabulary:
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text statistics and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.judge(docs).select("doc_id", *counts, "base_failed", "kept")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs.checkpoint(), ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", mixing.taken_words(F.col("takes")).alias("taken"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and whether a model's limit is passed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select("doc_id", size, token_count(spark, _vocabulary(), F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's near-duplicates by count, and the one that stands for its group."""
    linked = vectors.linked_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return linked.withColumnRenamed("id", "vec_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures of all pages, read back from the archives that they were written to."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(warc.records(_table(spark, tables_dir, "pages")), path)
    ids = {c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")}
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "part", "place")
    return warc.capture_history(spark, path).withColumns(ids).select(*columns)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _vocabulary()).checkpoint()
    packed = packing.pack(pieces).withColumnRenamed("id", "doc_id")
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), simhash.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(docs).select("doc_id", "cut.*")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most firmly joined phrases of each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents").select("lang", "text"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie from each other, and the terms that set each apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents").select("lang", "source", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labelled = languages.label_languages(docs, languages.learn(docs.where("NOT held_out")))
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    return labelled.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
