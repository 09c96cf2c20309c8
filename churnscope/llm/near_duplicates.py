"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnscope.llm.components import connected_components
from churnscope.llm.shingles import SLOTS, band_keys, low_bits, shingle_set, super_min_hash, variance_share
from churnscope.llm.storage import ship_task_code
from churnscope.sources.tables import stored

SIMILARITY_PERCENT = 75
BANDS, ROWS = 42, 6  # a pair at the threshold shares no band with probability 0.0003, at 0.85 with 1e-9

PLANES = 8  # low bits of each signature value, kept to compare two signatures quickly
DEVIATIONS = 4.2  # a pair at the threshold has fewer equal values than the mean less this with probability 0.00002

_SKETCH = "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>, bits array<bigint>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for first in range(0, batch.num_rows, 512):
            sizes, digests, bands, bits = [], [], [], []
            for text in texts.slice(first, 512):
                elements = shingle_set(text.as_py())
                sizes.append(len(elements))
                digests.append(xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None)
                signature = super_min_hash(elements) if len(elements) else None
                bands.append(band_keys(signature, BANDS, ROWS) if len(elements) else None)
                bits.append(low_bits(signature, PLANES) if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, 512), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_digest", "bands", "bits"],
            )


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    out, last, last_set = [], None, None
    for a, b in zip(left, right):
        a, b = a.as_py(), b.as_py()
        if last is None or b != last:
            last, last_set = b, shingle_set(b)
        own = shingle_set(a)
        shared = len(np.intersect1d(own, last_set, assume_unique=True))
        out.append(bool(shared) and 100 * shared >= SIMILARITY_PERCENT * (len(own) + len(last_set) - shared))
    return pa.array(out, pa.bool_())


def _sizes_allow(a: Column, b: Column) -> Column:
    """The smaller set must be at least the threshold's share of the larger one."""
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _least_equal(variance: float) -> int:
    """The fewest equal values that a similar pair may have, given the variance against independent draws."""
    share = SIMILARITY_PERCENT / 100
    return int(SLOTS * share - DEVIATIONS * sqrt(SLOTS * share * (1 - share) * variance))


def _signatures_allow(a: Column, b: Column, sizes: Column) -> Column:
    """Whether enough signature values agree in their low bits; ``sizes`` is that of both sets added up.

    The fewer elements two sets hold, the closer the estimate. For very few its
    error isn't normal, so they get the widest margin.
    """
    most = F.lit(SLOTS - _least_equal(1.0))
    for union in (1024, 512, 256):
        within = sizes * 100 <= union * (100 + SIMILARITY_PERCENT)  # the union of a similar pair is no larger
        most = F.when(within, SLOTS - _least_equal(variance_share(union))).otherwise(most)
    most = F.when(sizes < 128, SLOTS - _least_equal(1.0)).otherwise(most)
    words = SLOTS // 64
    other = [F.lit(0)] * words
    for i in range(PLANES * words):
        other[i % words] = other[i % words].bitwiseOR(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
    return sum((F.bit_count(w) for w in other), F.lit(0)) <= most


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(arrow_udf(_similar, "boolean")("text_a", "text_b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` is
    true for exactly that document.

    * Null and empty texts, or texts of white space, have no shingles and are
      linked with nothing.
    * Rows without a doc_id are linked with nothing: ``component_id`` is null and
      ``kept`` true.
    * Repeated rows give repeated result rows. Rows that share a doc_id count as
      one document, linked by any of its texts.

    Work stays linear in the size of a group of copies: equal shingle sets are
    joined by their digest first, and inside a band's bucket every member is
    compared with the bucket's first member. Only where a bucket still spans
    several groups after that are pairs across groups compared as well, so no
    link that would join two groups is left out.
    """
    ship_task_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketch, _SKETCH), "sketches")

    usable = sketches.where("doc_id IS NOT NULL AND set_digest IS NOT NULL")
    firsts = usable.groupBy("set_digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = firsts.where("n > 1").select("set_digest", "first_id")
    copy_links = usable.select("doc_id", "set_digest").join(copies, "set_digest").where("doc_id <> first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b")
    )

    distinct_sets = usable.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = distinct_sets.select(F.explode("bands").alias("bucket"), "doc_id", F.col("n_shingles").alias("size"))
    leads = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "size")).alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(
        members.join(leads.select("bucket", F.col("lead.doc_id").alias("lead_id"), F.col("lead.size").alias("lead_size")), "bucket"),
        "shared-buckets",
    )
    with_lead = shared.where((F.col("doc_id") != F.col("lead_id")) & _sizes_allow(F.col("size"), F.col("lead_size")))
    tested = with_lead.select(F.col("doc_id").alias("a"), F.col("lead_id").alias("b")).distinct()
    links = stored(_verified(tested, docs).union(copy_links), "links")
    groups = stored(connected_components(links), "groups")

    further = _across_groups(shared, groups, sketches.select("doc_id", "bits", "bands"))
    if not further.isEmpty():
        links = stored(links.union(_verified(further, docs)), "all-links")
        groups = stored(connected_components(links), "all-groups")

    component = F.coalesce("component", "doc_id")
    return sketches.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _across_groups(shared: DataFrame, groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs that share a bucket but not a group, apart from those with the bucket's first member.

    The members of a bucket's largest group meet only the members outside it, so
    a bucket filled by one large group costs its size, not its square. Documents
    that share only a passage often share a bucket too; their signatures tell them
    apart before their texts are compared. Two documents that share several buckets
    meet in the one with the least key alone.
    """
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "size", "lead_id", F.coalesce("component", "doc_id").alias("grp")
    )
    per_group = placed.groupBy("bucket", "grp").agg(F.count(F.lit(1)).alias("n"))
    mixed = per_group.groupBy("bucket").agg(F.max(F.struct("n", "grp")).alias("most"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    signed = placed.join(mixed.select("bucket", F.col("most.grp").alias("largest")), "bucket").join(
        signatures.dropDuplicates(["doc_id", "bits"]), "doc_id"
    )
    placed = stored(signed.where(F.array_contains("bands", F.col("bucket"))), "mixed-buckets")  # of several texts of a document, the one in the bucket
    own = {"doc_id": "x", "size": "size_x", "grp": "grp_x", "bits": "bits_x", "bands": "bands_x"}
    outside = placed.where("grp <> largest").select("bucket", *own).withColumnsRenamed(own)
    pairs = outside.join(placed, "bucket").where(
        (F.col("grp") != F.col("grp_x"))
        & ((F.col("grp") == F.col("largest")) | (F.col("x") > F.col("doc_id")))
        & (F.col("x") != F.col("lead_id"))
        & (F.col("doc_id") != F.col("lead_id"))
        & _sizes_allow(F.col("size"), F.col("size_x"))
        & _signatures_allow(F.col("bits"), F.col("bits_x"), F.col("size") + F.col("size_x"))
        & (F.array_min(F.array_intersect("bands", "bands_x")) == F.col("bucket"))
    )
    return stored(pairs.select(F.greatest("x", "doc_id").alias("a"), F.least("x", "doc_id").alias("b")).distinct(), "pairs-across")
