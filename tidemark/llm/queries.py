"""Jobs that apply each operator to the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tidemark.llm.conversations import conversation_digests, find_repairs, repaired_turns
from tidemark.llm.decontamination import contaminated
from tidemark.llm.html_text import extract_text
from tidemark.llm.language_id import find_languages, train_centroids
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.pii import KINDS, find_personal_data
from tidemark.llm.quality import quality, train
from tidemark.llm.tables import remainder
from tidemark.llm.url_rules import judge_urls
from tidemark.llm.vector_links import linked_vectors
from tidemark.storage import materialize

#: Host, path and verdict of the rules for page addresses.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_personal_data(_read(spark, folder, "documents"))

    def written(kinds: tuple[str, ...]) -> Column:
        of_kinds = F.filter("spans", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(of_kinds, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(written(KINDS[:4]).cast("binary"), 256).alias("base_sha256"), written(KINDS).alias("spans"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page address by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_read(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the ids is held out of training."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(_read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines and give the counts and a digest of each document's kept text."""
    cleaned = drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return linked_vectors(_read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a third of the ids is held out of training."""
    docs = _read(spark, folder, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train_centroids(docs.where(~held_out).select("text", "lang"))
    found = find_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model, must_choose=True)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "rejected")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair and a digest of the repaired turns."""
    repairs = materialize(find_repairs(turns), "repairs")
    digests = conversation_digests(repaired_turns(turns, repairs)).withColumnRenamed("sha256", "repaired_sha256")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return repairs.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
