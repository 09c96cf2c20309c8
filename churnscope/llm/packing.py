"""Concatenate documents' tokens and cut them into fixed windows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.storage import ship_task_code
from churnscope.llm.tokens import id_encoder, read_vocabulary
from churnscope.sources.tables import stored

SEQUENCE_TOKENS = 2048
_TOKENS = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids binary"


def _tokenize(vocabulary: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, position = id_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                ids = [encode(t.as_py()) + end for t in rows.column(1)]
                starts = []
                for x in ids:
                    starts.append(position)
                    position += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, laid end to end in sequences of ``sequence_tokens`` tokens.

    Returns ``doc_id, doc_tokens, start, length, sequence_id, offset, ids``: the
    piece of ``length`` ids that begins ``start`` ids into its document lies at
    ``offset`` of its sequence. ``ids`` holds little-endian unsigned 32-bit
    integers. Each document ends with ``end_id``, so an empty or null text is
    that one id. Every sequence but the last is full; repeated rows are packed
    as often as they occur; an empty table gives no pieces.

    The first pass writes the ids with each document's place in its task; one
    total per task then gives every task its global offset, and the cuts follow
    from arithmetic alone, without a shuffle of the tokens.
    """
    ship_task_code(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    tokens = stored(rows.mapInArrow(_tokenize(read_vocabulary(tokenizer_path), end_id), _TOKENS), "tokens")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per task
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_offset") + F.col("part_start"))

    size = F.lit(sequence_tokens).cast("bigint")
    last = F.col("at") + F.col("n_tokens") - 1

    def piece(window):
        start = F.greatest(window * size - F.col("at"), F.lit(0).cast("bigint"))
        stop = F.least((window + 1) * size - F.col("at"), F.col("n_tokens"))
        return F.struct(
            start.alias("start"),
            (stop - start).alias("length"),
            window.alias("sequence_id"),
            F.pmod(F.col("at") + start, size).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
        )

    windows = F.sequence(F.floor(F.col("at") / size), F.floor(last / size))
    return placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("p")).select(
        "doc_id", "doc_tokens", "p.*"
    )


def join_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Whole sequences ``(sequence_id, n_tokens, doc_ids, ids)`` from packed pieces.

    A piece that fills its window is a sequence already. Only the others, the
    boundary records of windows shared by several documents, meet in a shuffle,
    at most ``sequence_tokens`` of them per window.
    """
    full = F.col("length") == sequence_tokens
    alone = pieces.where(full).select("sequence_id", F.col("length").alias("n_tokens"), F.array("doc_id").alias("doc_ids"), "ids")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    shared = pieces.where(~full).groupBy("sequence_id").agg(parts.alias("parts"))
    joined = shared.select(
        "sequence_id",
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
    )
    return alone.unionByName(joined)
