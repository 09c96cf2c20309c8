"""A web archive that stores each distinct payload once.

Record headers are kept exactly, one row per record; payload bytes lie in a table
of their own under their SHA-256 digest. WARC records are put together again by
joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_head(captured: str) -> Column:
    """WARC and HTTP header lines of one record; a missing page id or address leaves its line out."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    page_urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", page_urn(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _line("WARC-Refers-To", page_urn(F.col("refers_to"))),
        _line("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` to ``folder`` as record heads and distinct payloads.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest page_id is the response and the others revisit it; smaller payloads
    always make responses. A null html is an empty payload. Rows repeated with
    the same page_id are records of the same kind.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    heads = records.select("page_id", "url", "payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))

    large = heads.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    shared = large.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    heads = heads.join(shared.drop("n"), "payload_digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull()), F.col("first_id"))
    )
    heads.select(_record_head(captured).alias("head"), "payload_digest").write.option("compression", "zstd").parquet(f"{folder}/heads")
    # partial aggregation keeps one copy per task before anything is shuffled
    records.select("payload_digest", "payload").dropDuplicates(["payload_digest"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")


def _verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("payload_digest")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary"))
    return payloads.select("payload_digest", checked.alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's complete WARC records as bytes, in column ``record``."""
    heads = spark.read.parquet(f"{folder}/heads")
    block = F.when(F.col("head").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    joined = heads.join(_verified_payloads(spark, folder), "payload_digest")
    return joined.select(F.concat(F.encode("head", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive holds per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Everything is read from the stored header lines and payload bytes; size and
    digest are those of the full payload, for revisits too.
    """
    found = lambda pattern: F.nullif(F.regexp_extract("head", pattern, 1), F.lit(""))
    heads = spark.read.parquet(f"{folder}/heads").select(
        found(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        found(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        found(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        found(r"\r\nWARC-Payload-Digest: sha256:(\w+)").alias("payload_digest"),
    )
    sizes = _verified_payloads(spark, folder).select("payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    return heads.join(sizes, "payload_digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
