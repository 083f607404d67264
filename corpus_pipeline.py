"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote and returns the columns of
``documents`` again; the last returns where every piece of text lies in the
training sequences. Add, drop or reorder stages in ``STAGES``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.llm import mixing, packing, quality, repeats, simhash
from framewatch.llm.bpe import Vocabulary
from framewatch.plans.tables import table_path
from framewatch.session import checkpoint_root, new_work_dir, ship_package

VOCABULARY = "byte_bpe_50k.json"


def _ready(spark: SparkSession) -> None:
    ship_package(spark)
    checkpoint_root(spark)


def _with_text(rows: DataFrame, columns: list[str], text: F.Column) -> DataFrame:
    """The columns of documents with a new text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie outside their source's limits."""
    _ready(spark)
    return quality.judge(docs).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents are told apart by id and text, so different texts under one id
    both stay. Rows without an id are no copies of anything and stay.
    """
    _ready(spark)
    named = docs.where("doc_id IS NOT NULL").withColumn("_own", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    first = simhash.near_duplicates(named, id_col="_own").where("id = component_id").select(F.col("id").alias("_own"))
    kept = named.join(first, "_own", "left_semi").dropDuplicates(["_own"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents without any keep their text as it is."""
    _ready(spark)
    cut = repeats.remove_repeats(docs, out="_cut")
    text = F.when(F.col("_cut.n_removed") > 0, F.col("_cut.text")).otherwise(F.col("text"))
    return _with_text(cut, docs.columns, text)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take of each source what its weight gives it: part of a document, or a document up to three times."""
    _ready(spark)
    sized = docs.withColumn("_size", mixing.word_count(F.col("text"))).withColumn("_digest", F.xxhash64("text"))
    mixed = mixing.mix(sized, ["doc_id", "_digest"], size_col="_size")
    taken = mixed.where(F.size("takes") > 0).withColumn("_text", F.explode(mixing.mixed_texts(F.col("text"), F.col("takes"))))
    return _with_text(taken, docs.columns, F.col("_text"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into pieces of tokens and place them in training sequences."""
    _ready(spark)
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packing.pack(packing.token_pieces(docs, vocabulary).checkpoint()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
