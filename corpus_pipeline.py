"""Prepare a text corpus for training: language, near duplicates, benchmark leaks, packing.

Each stage takes the documents that the stage before it kept. ``run`` writes each
stage's result to the shared folder and reads it again, so a lost executor never
costs more than the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import leaks, learn_benchmark
from churnscope.llm.language_id import UNKNOWN, identify, learn_languages
from churnscope.llm.near_duplicates import near_duplicate_groups
from churnscope.llm.packing import pack_documents
from churnscope.llm.tokens import default_tokenizer
from churnscope.sources.tables import Warehouse, stored


WANTED_LANGUAGES: list[str] | None = None  # None: every language that the labelled documents hold
LEAST_LIKENESS = 0.0  # least cosine with the nearest language, 0 to 1; a higher one drops odd but also very short texts


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Keep documents in a wanted language and fill in missing language labels.

    Languages are learned from the labelled documents. Texts without a letter, in a
    language that isn't wanted, or too unlike every learned language are dropped.
    Without any label there is nothing to judge by, and all documents stay.
    Repeated rows are judged alike.
    """
    known = learn_languages(docs)
    if not known:
        return docs
    found = docs.withColumn("_found", identify(F.col("text"), known))
    kept = found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_LIKENESS))
    if WANTED_LANGUAGES is not None:
        kept = kept.where(F.col("_found.lang").isin(WANTED_LANGUAGES))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows without a doc_id are never dropped as copies; exactly repeated rows
    (same doc_id and text) become one.
    """
    extra = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, word for word or reworded.

    Null and empty texts contain none. Repeated rows are judged alike; an empty
    benchmark drops nothing.
    """
    known = learn_benchmark(docs, Warehouse(spark, warehouse_dir).table("benchmark"))
    return docs.where(F.size(leaks(F.col("text"), known)) == 0)


def pack(spark: SparkSession, docs: DataFrame, warehouse_dir: str) -> DataFrame:
    """Lay all remaining documents end to end in training sequences.

    A null or empty text is its end mark alone; repeated rows are packed each; no
    documents give no pieces.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_wanted_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = Warehouse(spark, warehouse_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, warehouse_dir), f"corpus-{name}")
    return docs
