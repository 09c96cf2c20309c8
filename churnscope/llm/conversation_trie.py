"""Prefix trie of branched conversations, from fingerprints of stored turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.shingles import mix
from churnscope.llm.storage import ship_task_code
from churnscope.sources.tables import stored

PRIME = 2**31 - 1  # products of two residues fit a long
LANES = 4  # independent bases, 124 bits together
_ID_RANGE_BITS = 12  # members are listed by ranges of 4,096 ids, so no list is longer

_NODE = ["depth", "prefix"]


def bases(attempt: int) -> np.ndarray:
    """The bases of one attempt, different for every attempt."""
    drawn = mix(np.arange(1, LANES + 1, dtype=np.uint64) + np.uint64(attempt * LANES))
    return (drawn % np.uint64(PRIME - 2) + np.uint64(2)).astype(np.int64)


def _powers(exponent: Column, attempt: int) -> Column:
    """Each lane's base to the power of ``exponent`` (0 to PRIME - 2)."""
    base = bases(attempt)

    @F.pandas_udf("array<bigint>")
    def power(exponents: pd.Series) -> pd.Series:
        left = exponents.to_numpy(dtype=np.int64)[:, None]
        result, square = np.ones((len(left), LANES), dtype=np.int64), base
        while left.any():
            result = np.where(left & 1, result * square % PRIME, result)
            square, left = square * square % PRIME, left >> 1
        return pd.Series(list(result))

    return power(exponent)


def _combine(head: Column, shift: Column, tail: Column) -> Column:
    """Fingerprint of two runs of turns in a row; ``shift`` moves the second behind the first."""
    moved = F.zip_with(shift, tail, lambda s, t: s * t % PRIME)
    return F.zip_with(head, moved, lambda a, b: (a + b) % PRIME)


def _lanes(digest_hex: Column) -> list[Column]:
    return [F.conv(F.substring(digest_hex, 1 + 8 * i, 8), 16, 10).cast("bigint") % PRIME for i in range(LANES)]


def _numbered_turns(turns: DataFrame, branches: DataFrame, attempt: int) -> DataFrame:
    """Stored turns with their place and two fingerprints: of all turns so far, and of those after the shared head."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.length(text).cast("bigint").alias("size"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
    )
    so_far = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.join(branches.select("conv_id", "shared"), "conv_id", "left").select("*", F.count(F.lit(1)).over(so_far).alias("place"))
    terms = placed.withColumn("power", _powers(F.col("place"), attempt))
    value = [lane * F.col("power")[i] % PRIME for i, lane in enumerate(_lanes(F.col("digest")))]
    own = F.col("place") > F.col("shared")
    return terms.select(
        "conv_id", "place", "size", F.unhex("digest").alias("digest"),
        F.array(*[F.sum(v).over(so_far) % PRIME for v in value]).alias("whole"),
        F.array(*[F.coalesce(F.sum(F.when(own, v)).over(so_far), F.lit(0)) % PRIME for v in value]).alias("own"),
    )


def _memberships(turns: DataFrame, branches: DataFrame, attempt: int) -> DataFrame:
    """One row per conversation and depth: the prefix's fingerprint and its last turn's digest and size."""
    heads = branches.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= shared").select(
        "conv_id", F.col("place").alias("depth"), F.col("whole").alias("prefix"), "digest", "size"
    )
    none = F.array(*[F.lit(0).cast("bigint")] * LANES)
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("head"))
    tails = (
        turns.join(branches.select("conv_id", "shared"), "conv_id").where("place > shared").join(taken, "conv_id", "left")
        .withColumn("taken", F.coalesce("head.depth", F.lit(0)))
        # a short base moves the own turns up: a negative step is a step around the whole cycle of powers
        .withColumn("shift", _powers(F.pmod(F.col("taken") - F.col("shared"), F.lit(PRIME - 1)), attempt))
        .select(
            "conv_id", (F.col("place") - F.col("shared") + F.col("taken")).alias("depth"),
            _combine(F.coalesce("head.prefix", none), F.col("shift"), F.col("own")).alias("prefix"), "digest", "size",
        )
    )
    roots = branches.select("conv_id", F.lit(0).cast("bigint").alias("depth"), none.alias("prefix"), F.lit(b"").alias("digest"), F.lit(0).cast("bigint").alias("size"))
    rows = reduce(DataFrame.unionByName, [heads, tails, roots])
    return rows.withColumn("length", F.max("depth").over(Window.partitionBy("conv_id")))


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each prefix's id lists, which arrive in order; only the running hash is held."""
    current, running = None, None

    def finished():
        depth, prefix = current
        return pa.RecordBatch.from_arrays(
            [pa.array([depth], pa.int64()), pa.array([list(prefix)], pa.list_(pa.int64())), pa.array([running.hexdigest()])],
            names=[*_NODE, "ends_sha256"],
        )

    for batch in batches:
        for depth, prefix, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if current == (depth, tuple(prefix)):
                running.update(b"," + ids.encode())
                continue
            if current is not None:
                yield finished()
            current, running = (depth, tuple(prefix)), hashlib.sha256(ids.encode())
    if current is not None:
        yield finished()


def _ends(members: DataFrame) -> DataFrame:
    """Hash of the ids of the conversations that end at each prefix, in ascending order."""
    id_range = F.shiftright("conv_id", _ID_RANGE_BITS)
    lists = members.where("depth = length").groupBy(*_NODE, id_range.alias("id_range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "id_range").select(*_NODE, "ids")
    return ordered.mapInArrow(_hash_id_lists, "depth bigint, prefix array<bigint>, ends_sha256 string")


def conversation_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct conversation prefix, with totals over everything that continues it.

    ``turns(conv_id, turn, role, text)`` are stored once. ``branches(conv_id,
    base_id, shared)`` lists the conversations: the first ``shared`` turns of
    ``base_id``, then the own turns after the first ``shared``. A conversation
    that shares nothing has ``shared`` 0. No branched text is ever put together:
    the fingerprint of a prefix combines that of the base's first turns with
    that of the own turns behind them.

    Columns, all integers but the last: ``conv_id`` (least member) and ``depth``
    name the node, ``parent_conv_id`` with ``depth - 1`` its parent (null for the
    root); ``n_convs`` members; ``n_children``; ``n_leaves`` childless nodes in
    the subtree; ``saved_tokens`` code points that storing each prefix once saves
    in the subtree; ``ends_sha256`` hash of the comma-joined ids that end here.

    * Turns are ordered by number, null first; turns that share a number follow
      in a fixed order of their content. Null roles and texts read as empty.
    * An absent base gives no turns, a short one all it has. A conversation left
      without turns belongs to the root only.
    * A conversation listed twice counts once, by its least base. Rows without a
      conv_id are ignored. Without conversations the result is empty.

    Prefixes with one fingerprint must end in the same stored turn; by depth that
    proves them equal. Should two differ, everything is done again with other
    bases. Subtree totals need no walk over levels: each node counts for its
    least member, whose later nodes are summed up along the conversation.
    """
    ship_task_code(turns.sparkSession)
    branches = branches.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.min(F.struct(F.col("base_id").cast("bigint").alias("base_id"), F.coalesce(F.col("shared").cast("bigint"), F.lit(0)).alias("shared"))).alias("b")
    ).select("conv_id", "b.base_id", "b.shared")
    for attempt in count():
        numbered = stored(_numbered_turns(turns, branches, attempt), "turns")
        members = stored(_memberships(numbered, branches, attempt), "prefix-members")
        nodes = stored(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"),
            F.max("size").alias("size"), F.min("digest").alias("digest"), (F.min("digest") != F.max("digest")).alias("mixed"),
        ), "prefixes")
        if nodes.where("mixed").isEmpty():
            break

    counted = nodes.select(
        "conv_id", "depth", F.lit(1).alias("node"), (F.col("longest") == F.col("depth")).cast("int").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    onward = deeper.rowsBetween(Window.unboundedPreceding, 0)
    shares = members.select("conv_id", *_NODE).join(counted, ["conv_id", "depth"], "left").select(
        *_NODE, F.lag("node").over(deeper).alias("child"), F.sum("leaf").over(onward).alias("leaves"), F.sum("saved").over(onward).alias("saved")
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    totals = shares.groupBy(*_NODE).agg(total("child").alias("n_children"), total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))

    # a parent's fingerprint is the node's own without its last turn
    last = F.array(*_lanes(F.hex("digest")))
    without = F.transform(F.zip_with("power", last, lambda p, x: p * x % PRIME), lambda x: PRIME - x)
    one = F.array(*[F.lit(1).cast("bigint")] * LANES)
    linked = nodes.where("depth > 0").withColumn("power", _powers(F.col("depth"), attempt)).select(
        "conv_id", "depth", (F.col("depth") - 1).alias("above"), _combine(F.col("prefix"), one, without).alias("parent")
    )
    above = nodes.select(F.col("depth").alias("above"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = linked.join(above, ["above", "parent"]).select("conv_id", "depth", "parent_conv_id")
    return (
        nodes.select("conv_id", *_NODE, "n_convs").join(totals, _NODE).join(_ends(members), _NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
