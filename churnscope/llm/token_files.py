"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches with the columns ``ids`` (fixed-size list of
unsigned integers), ``mask`` (fixed-size list of booleans, false for padding)
and ``documents`` (the documents that begin in the sequence and where). The
width is fixed and nothing is compressed, so a memory-mapped file gives any
sequence without copying or decoding the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.storage import ship_task_code
from churnscope.llm.tokens import id_encoder, load, read_vocabulary
from churnscope.sources.tables import stored

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
_FILES = "file string, part int, n_tokens bigint, n_documents bigint"
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def file_schema(sequence_tokens: int, id_type: pa.DataType) -> pa.Schema:
    begins = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())]))
    return pa.schema([("ids", pa.list_(id_type, sequence_tokens)), ("mask", pa.list_(pa.bool_(), sequence_tokens)), ("documents", begins)])


class _Sequences:
    """Cuts a stream of documents into record batches; holds at most one batch and one document."""

    def __init__(self, writer: pa.ipc.RecordBatchFileWriter, schema: pa.Schema, dtype: str):
        self.writer, self.schema, self.dtype = writer, schema, dtype
        self.width = schema.field("ids").type.list_size
        self.waiting, self.begins, self.written, self.total, self.documents = [], [], 0, 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.begins.append((self.total, doc_id))
        self.documents += 1
        self.total += len(ids)
        self.waiting.append(ids.astype(self.dtype))
        if self.total - self.written >= self.width * BATCH_SEQUENCES:
            self.flush(last=False)

    def flush(self, last: bool) -> None:
        tokens = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.dtype)
        rows = -(-len(tokens) // self.width) if last else len(tokens) // self.width
        for first in range(0, rows, BATCH_SEQUENCES):
            self._write(tokens[first * self.width : min(rows, first + BATCH_SEQUENCES) * self.width])
        self.waiting = [] if last else [tokens[rows * self.width :]]

    def _write(self, tokens: np.ndarray) -> None:
        rows = -(-len(tokens) // self.width)
        mask = np.arange(rows * self.width) < len(tokens)
        padded = np.zeros(rows * self.width, self.dtype)
        padded[: len(tokens)] = tokens
        documents = [[] for _ in range(rows)]
        stop = self.written + len(tokens)
        here = [x for x in self.begins if x[0] < stop]
        self.begins = self.begins[len(here) :]
        for at, doc_id in here:
            row, offset = divmod(at - self.written, self.width)
            documents[row].append({"doc_id": doc_id, "offset": offset})
        self.written = stop
        fields = [self.schema.field(i).type for i in range(3)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(padded), type=fields[0]),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), type=fields[1]), pa.array(documents, fields[2])],
            schema=self.schema,
        ))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Write every document's ids, ``end_id`` last, in ascending doc_id order; returns the file list.

    The list ``(file, part, n_tokens, n_documents)`` is in document order by
    ``part``. A task that runs twice writes a second file under another name and
    only the one in the list counts. ``folder`` may be any location that pyarrow
    and Spark both reach. Ids are stored in 16 bits when the vocabulary allows it.
    A null text is empty; rows without a doc_id come first; an empty table gives
    an empty list.
    """
    ship_task_code(docs.sparkSession)
    vocabulary = read_vocabulary(tokenizer_path)
    small = max(end_id + 1, load(vocabulary).get_vocab_size(with_added_tokens=True)) <= 1 << 16
    schema, dtype = file_schema(sequence_tokens, pa.uint16() if small else pa.uint32()), "u2" if small else "u4"
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encode, part = id_encoder(vocabulary), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{part:06d}-{uuid4().hex}.arrow"
        with store.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, schema) as writer:
            out = _Sequences(writer, schema, dtype)
            batch = first
            while batch is not None:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    out.add(doc_id.as_py(), np.frombuffer(encode(text.as_py()) + end, dtype="<u4"))
                batch = next(batches, None)
            out.flush(last=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), pa.array([part], pa.int32()), pa.array([out.total]), pa.array([out.documents])],
            names=["file", "part", "n_tokens", "n_documents"],
        )

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, _FILES), "token-file-list")


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of the listed files with its place, length and checksum, one record batch at a time."""
    for listed in batches:
        for file, start in zip(listed.column(0).to_pylist(), listed.column(1).to_pylist()):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                reader = pa.ipc.open_file(source)
                current, done = None, []
                for i in range(reader.num_record_batches):
                    batch = reader.get_batch(i)
                    width = batch.schema.field("ids").type.list_size
                    length = batch.column("mask").flatten().true_count
                    ids = batch.column("ids").flatten().to_numpy()[:length].astype("<u4")
                    begins = [(row * width + d["offset"], d["doc_id"]) for row, here in enumerate(batch.column("documents").to_pylist()) for d in here]
                    stops = [at for at, _ in begins] + [length]
                    if current:
                        head = ids[: stops[0]]
                        current[2] += len(head)
                        current[3] = zlib.crc32(head, current[3])
                    for (at, doc_id), stop in zip(begins, stops[1:]):
                        if current:
                            done.append(current)
                            start += current[2]
                        current = [doc_id, start, stop - at, zlib.crc32(ids[at:stop])]
                    if len(done) >= 10_000:
                        yield _document_rows(done)
                        done = []
                yield _document_rows(done + ([current] if current else []))


def _document_rows(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents found in the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before this one. The checksum is
    over the ids as little-endian unsigned 32-bit integers, whatever width the
    files use.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(_read_documents, _DOCUMENTS)
