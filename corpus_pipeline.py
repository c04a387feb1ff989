"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import remove_contaminated
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.quality import quality, train
from tidemark.llm.tables import rows_where
from tidemark.storage import Files, fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where("quality = 1"))
    return rows_where(docs, quality(model, F.col("text")), "value >= 0.5")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has too; n_chars follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate class; texts without words are one class."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x09-\x0D ]"), F.lit(False))
    first = docs.where(wordless).agg(F.min("doc_id")).first()[0]
    kept = docs.where(~wordless | F.coalesce(F.col("doc_id") <= F.lit(first), F.lit(True)))
    return kept.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate join", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next starts."""
    docs, last = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            Files(spark, last).delete_own(last)
        last = path
    return docs
