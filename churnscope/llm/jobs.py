"""Corpus jobs over a warehouse folder: each takes ``(spark, warehouse_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.decontamination import leaks, learn_benchmark
from churnscope.llm.language_id import identify, learn_languages
from churnscope.llm.language_model import score_texts
from churnscope.llm.mixing import cycled_weights, mix_sources, words_taken
from churnscope.llm.near_duplicates import near_duplicate_groups
from churnscope.llm.packing import pack_documents
from churnscope.llm.similar_vectors import similar_vector_groups
from churnscope.llm.token_counts import count_tokens
from churnscope.llm.token_files import read_token_files, write_token_files
from churnscope.llm.tokens import default_tokenizer
from churnscope.llm.web_archive import read_pages, write_archive
from churnscope.session import run_folder
from churnscope.sources.tables import Warehouse


def packed_pieces_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(Warehouse(spark, warehouse_dir).table("documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and list the documents read back from them."""
    docs = Warehouse(spark, warehouse_dir).table("documents")
    return read_token_files(write_token_files(docs, run_folder(spark, "token-files"), default_tokenizer()))


def near_duplicates_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Group documents that share most of their five-word shingles."""
    return near_duplicate_groups(Warehouse(spark, warehouse_dir).table("documents"))


def web_archive_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records read back."""
    folder = run_folder(spark, "web-archive")
    write_archive(Warehouse(spark, warehouse_dir).table("pages"), folder)
    return read_pages(spark, folder)


def token_counts_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    docs = Warehouse(spark, warehouse_dir).table("documents").select("doc_id", "text")
    return count_tokens(docs, default_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def similar_vectors_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return similar_vector_groups(Warehouse(spark, warehouse_dir).table("embeddings"))


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls into a fold, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def languages_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out from learning."""
    docs = Warehouse(spark, warehouse_dir).table("documents")
    held_out = in_fold("doc_id", 4, 2)
    prototypes = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its words that is there."""
    warehouse = Warehouse(spark, warehouse_dir)
    docs = warehouse.table("documents")
    known = learn_benchmark(docs, warehouse.table("benchmark"))
    found = docs.select("doc_id", F.explode(leaks(F.col("text"), known)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share", "leak.word")


def language_model_scores_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Log probability of each document; a tenth of the documents is held out from learning."""
    docs = Warehouse(spark, warehouse_dir).table("documents")
    return score_texts(docs, in_fold("doc_id", 10, 0), default_tokenizer())


def source_mix_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document; sources weigh 5, 2 and 1 in turn."""
    docs = Warehouse(spark, warehouse_dir).table("documents")
    mix = mix_sources(docs, cycled_weights(docs, [5, 2, 1]))
    return mix.select("doc_id", "size", "source_size", "target", words_taken(F.col("uses")).alias("taken"))
