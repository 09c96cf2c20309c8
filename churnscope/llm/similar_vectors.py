"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import ship_task_code
from churnscope.sources.tables import stored

COSINE = 0.9
TABLES, BITS = 24, 14  # a pair at cosine 0.9 shares no bucket with probability 0.05, at 0.95 with 0.003
CHUNK = 512  # vectors of a bucket compared as one block

_HASHED = "vec_id bigint, digest binary, vector binary, buckets array<int>"
_FOUND = "vec_id bigint, head bigint, n_links bigint"


@lru_cache(maxsize=8)
def _hyperplanes(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, TABLES * BITS))


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = 1 << np.arange(BITS)
    for batch in batches:
        digests, vectors, buckets = [], [], []
        for value in batch.column(1):
            values = value.as_py()
            vector = None if not values or None in values else np.array(values, dtype="<f8")
            if vector is None or not np.isfinite(vector).all() or not vector.any():
                digests.append(None), vectors.append(None), buckets.append(None)
                continue
            data = vector.tobytes()
            signs = (vector / np.abs(vector).max() @ _hyperplanes(len(vector)) > 0).reshape(TABLES, BITS)
            digests.append(xxhash.xxh3_128_digest(data)), vectors.append(data), buckets.append(signs @ powers)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(vectors, pa.binary()), pa.array(buckets, pa.list_(pa.int32()))],
            names=["vec_id", "digest", "vector", "buckets"],
        )


def _links_in_block(ids, weights, units, buckets, table: int, chunks, first: int, second: int):
    """Links of one block, each counted only in the first table whose bucket its two vectors share."""
    near = units @ units.T >= COSINE
    np.fill_diagonal(near, False)
    if first != second:
        near &= chunks[:, None] != chunks[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return [], [], []
    new = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
    counts = np.bincount(a[new], weights=weights[b[new]], minlength=len(ids)).astype(np.int64)
    heads = np.arange(len(ids))
    while True:  # least linked row, until every linked group agrees
        least = heads.copy()
        np.minimum.at(least, a, heads[b])
        if (least == heads).all():
            break
        heads = least
    some = np.flatnonzero((counts > 0) | (heads != np.arange(len(ids))))
    return ids[some], ids[heads[some]], counts[some]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block; a block that goes on in the next batch waits for it."""
    held = None

    def blocks(table: pa.Table) -> pa.RecordBatch:
        key = np.stack([table.column(c).to_numpy() for c in ("bucket", "first", "second")])
        cuts = np.r_[0, np.flatnonzero((np.diff(key) != 0).any(axis=0)) + 1, table.num_rows]
        ids, weights, chunks = (table.column(c).to_numpy() for c in ("vec_id", "weight", "chunk"))
        vectors = table.column("vector").combine_chunks()
        buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        found = [[], [], []]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if stop - start < 2:
                continue
            rows = [np.frombuffer(v.as_buffer(), dtype="<f8") for v in vectors.slice(start, stop - start)]
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths):  # vectors of different lengths are never similar
                own = np.flatnonzero(lengths == length)
                units = np.stack([rows[i] for i in own])
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                own = own + start
                links = _links_in_block(ids[own], weights[own], units, buckets[own], int(key[0, start] >> BITS), chunks[own], key[1, start], key[2, start])
                for out, part in zip(found, links):
                    out.extend(part)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["vec_id", "head", "n_links"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        key = np.stack([held.column(c).to_numpy() for c in ("bucket", "first", "second")])
        last = np.flatnonzero((key != key[:, -1:]).any(axis=0))
        stop = last[-1] + 1 if len(last) else 0
        if stop:
            yield blocks(held.slice(0, stop))
            held = held.slice(stop)
    if held is not None:
        yield blocks(held)


def similar_vector_groups(vectors: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers).
    Two vectors are linked when their cosine, in double precision, is at least
    0.9. ``n_links`` counts the other vectors linked directly, equal ones
    included; ``component_id`` is the least vec_id reachable over links and
    ``kept`` marks that vector.

    * Vectors that are null, empty or zero, or that hold a null or non-finite
      component, are linked with nothing; so are vectors of different lengths.
    * Rows without a vec_id are linked with nothing and kept.
    * Repeated rows count as vectors of their own.

    Equal vectors are compared once, by their digest. The vectors of a large
    bucket are dealt to chunks and each pair of chunks is a block of its own, so
    no task holds more than two chunks. Blocks report counts and group heads,
    never the single pairs. More rows call for more ``BITS``, each of which
    halves the work per table.
    """
    ship_task_code(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    hashed = stored(rows.mapInArrow(_hash_vectors, _HASHED), "vector-hashes")
    usable = hashed.where("vec_id IS NOT NULL AND digest IS NOT NULL")
    equal = usable.groupBy("digest").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    firsts = usable.dropDuplicates(["vec_id", "digest"]).join(
        equal.select(F.col("first_id").alias("vec_id"), "digest", "weight"), ["vec_id", "digest"]
    )

    in_table = firsts.select("vec_id", "weight", "vector", "buckets", F.posexplode("buckets").alias("table", "code")).withColumn(
        "bucket", F.col("table") * (1 << BITS) + F.col("code")
    )
    sizes = firsts.select(F.posexplode("buckets").alias("table", "code")).groupBy((F.col("table") * (1 << BITS) + F.col("code")).alias("bucket")).agg(
        F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")
    )
    # one row per bucket, at most TABLES * 2^BITS of them
    dealt = in_table.join(F.broadcast(sizes), "bucket").withColumn("chunk", F.pmod(F.hash("vec_id"), "chunks"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    blocks = dealt.select("vec_id", "weight", "vector", "buckets", "bucket", "chunk", other.alias("other")).select(
        "vec_id", "weight", "vector", "buckets", "bucket", "chunk",
        F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"),
    )
    key = ["bucket", "first", "second"]
    found = stored(blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare_blocks, _FOUND), "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("near_links"))
    groups = connected_components(found.where("vec_id <> head").select("vec_id", "head"))
    facts = equal.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(
        groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left"
    ).select("digest", (F.col("weight") - 1 + F.coalesce("near_links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    linked = F.when(F.col("vec_id").isNotNull(), F.col("component"))
    component = F.coalesce(linked, "vec_id")
    return hashed.select("vec_id", "digest").join(facts, "digest", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
