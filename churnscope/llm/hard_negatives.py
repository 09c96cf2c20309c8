"""Hard negatives for contrastive training, found through rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.storage import ship_task_code
from churnscope.sources.tables import stored

SCALE = 256  # components are compared as floor(SCALE * x)
LARGEST = 2**24  # scaled components from here on could overflow a score
BLOCK_ROWS = 4096  # rows that one task holds at a time
PLANES = 7  # bits of an anchor's rotated components
_TOGETHER = 64  # anchors compared with a block in one step

_CODED = "vec_id bigint, label string, length int, scaled binary, code binary, alignment double"
_FOUND = "anchor_key bigint, slot int, other_id bigint, score bigint"


@lru_cache(maxsize=4)
def _rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bits of each row in 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled integers, sign code after the rotation, and the vector's length along its code."""
    for batch in batches:
        rows = []
        for vec_id, label, vector in zip(*(batch.column(i) for i in range(3))):
            values = vector.values
            if values.null_count:
                continue
            scaled = np.floor(SCALE * values.to_numpy(zero_copy_only=False).astype(np.float64))
            if not (np.abs(scaled) < LARGEST).all():  # also false for what isn't finite
                continue
            turned = scaled @ _rotation(len(scaled))
            alignment = np.abs(turned).sum() / max(len(turned), 1) ** 0.5
            rows.append((vec_id.as_py(), label.as_py(), len(scaled), scaled.astype("<i4").tobytes(), _pack(turned > 0).tobytes(), float(alignment)))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["vec_id", "label", "length", "scaled", "code", "alignment"])


def _matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


class _Block:
    """Rows held by a task, with bounds on their scores against any anchor."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows.column("vec_id").to_numpy(), np.array(rows.column("label").to_pylist())
        self.scaled, self.codes = _matrix(rows.column("scaled"), "<i4"), _matrix(rows.column("code"), np.uint64)
        self.alignment = rows.column("alignment").to_numpy()
        self.norms = np.linalg.norm(self.scaled.astype(np.float64), axis=1)
        self.residual = np.sqrt(np.maximum(self.norms**2 - self.alignment**2, 0))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every anchor with every row.

        A row is its alignment along the code plus a remainder at right angles
        to it. The first part of the score comes from popcounts against the
        anchor's components, rounded to PLANES bits; the remainder, and the
        rounding, add at most the product of the lengths involved (Cauchy-Schwarz).
        """
        length = anchors.shape[1]
        if not length:
            return np.zeros((2, len(anchors), len(self.ids)))
        turned = anchors.astype(np.float64) @ _rotation(length)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounding = np.linalg.norm(low + step * levels - turned, axis=1)[:, None]
        # sum over set bits, doubled, less the sum over all bits, is the sum with signs
        counts = 2.0 * np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64) - length
        signed = np.zeros((len(anchors), len(self.ids)))
        for plane in range(PLANES):
            bits = _pack((levels >> plane & 1).astype(bool))
            both = np.zeros(signed.shape, dtype=np.int32)
            for word in range(bits.shape[1]):
                both += np.bitwise_count(bits[:, word, None] & self.codes[None, :, word])
            signed += 2.0**plane * (2.0 * both - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)[:, None])
        along = (low * counts + step * signed) / length**0.5
        norms = np.linalg.norm(anchors.astype(np.float64), axis=1)[:, None]
        across = np.sqrt(np.maximum(norms**2 - np.maximum(np.abs(along) - rounding, 0) ** 2, 0))
        middle = self.alignment * along
        spread = self.alignment * rounding + self.residual * across + 1e-9 * norms * self.norms + 1e-3
        return middle - spread, middle + spread

    def best(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: list[tuple[int, int]], most: int):
        """For each range of hundredfold scores, the ``most`` highest-scoring wanted rows within it."""
        chosen = []
        for least, greatest in ranges:
            possible = wanted & (100 * high >= least) & (100 * low <= greatest)
            sure = low[possible & (100 * low >= least) & (100 * high <= greatest)]
            if len(sure) >= most:
                possible &= high >= np.partition(sure, -most)[-most]
            chosen.append(possible)
        rows = np.flatnonzero(np.logical_or.reduce(chosen))
        scores = self.scaled[rows].astype(np.int64) @ anchor.astype(np.int64)
        order = np.lexsort((self.ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        for slot, (least, greatest) in enumerate(ranges):
            inside = np.flatnonzero((100 * scores >= least) & (100 * scores <= greatest))[:most]
            yield from ((slot, int(self.ids[rows[i]]), int(scores[i])) for i in inside)


_ANY = (-(2**62), 2**62)


def _scan(most: int, least_share: int, greatest_share: int):
    """Compare each block with the anchors that follow it; anchors with known positives look for negatives."""

    def compare(block: _Block, anchors: pa.Table) -> Iterator[tuple]:
        scaled = _matrix(anchors.column("scaled"), "<i4")
        low, high = block.bounds(scaled)
        facts = zip(*(anchors.column(c).to_pylist() for c in ("anchor_key", "vec_id", "label", "positive_scores")))
        for i, (key, vec_id, label, positives) in enumerate(facts):
            same = block.labels == label
            wanted = ~same if positives else same
            ranges = [(least_share * p, greatest_share * p) for p in positives] if positives else [_ANY]
            for found in block.best(scaled[i], wanted & (block.ids != vec_id), low[i], high[i], ranges, most):
                yield key, *found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            key = np.stack([table.column(c).to_numpy() for c in ("length", "block", "is_anchor")])
            cuts = np.r_[0, np.flatnonzero((np.diff(key.astype(np.int64)) != 0).any(axis=0)) + 1, table.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                part = table.slice(start, stop - start)
                if tuple(key[:2, start]) != held:
                    held, rows, block = tuple(key[:2, start]), [], None
                if not key[2, start]:
                    rows.append(part)
                    continue
                if not rows:
                    continue
                block = block or _Block(pa.concat_tables(rows))
                for first in range(0, len(part), _TOGETHER):
                    found = list(zip(*compare(block, part.slice(first, _TOGETHER))))
                    if found:
                        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, types)], names=["anchor_key", "slot", "other_id", "score"])

    return run


def _best_of_blocks(rows: DataFrame, anchors: DataFrame, most: int, shares: tuple[int, int] = (0, 0)) -> DataFrame:
    """The best ``most`` rows for each anchor and slot over all blocks, with their ``rank``."""
    blocks = anchors.join(rows.groupBy("length").agg((F.max("block") + 1).alias("blocks")), "length")
    asked = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("is_anchor", F.lit(True))
    held = rows.select("*", F.lit(False).alias("is_anchor"), F.lit(None).cast("bigint").alias("anchor_key"), F.lit(None).cast("array<bigint>").alias("positive_scores"))
    both = held.unionByName(asked.drop("blocks"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: small tables keep their parallel tasks
    dealt = both.repartition(tasks, "length", "block").sortWithinPartitions("length", "block", "is_anchor")
    found = stored(dealt.mapInArrow(_scan(most, *shares), _FOUND), "block-matches")
    order = Window.partitionBy("anchor_key", "slot").orderBy(F.desc("score"), "other_id")
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that are close to an anchor, but clearly less so than its positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id`` that picks the anchors. A score is the inner
    product of the vectors scaled by 256 and rounded down; ties go to the smaller
    vec_id. An anchor's positives are its best ``positives`` rows of the same
    label. For each, the best ``negatives`` rows of other labels are returned whose
    score lies between the two percentages of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    * Rows without a vec_id, label or vector take no part, nor do vectors with a
      null or non-finite component or one of 65,536 or more.
    * Only vectors of equal length are compared. Rows with the anchor's own
      vec_id are never its positives or negatives.
    * A repeated row can be found as often as it occurs; a repeated anchor asks once.
    * Anchors without positives, and positives without negatives, give no rows.

    Every anchor meets every row, in blocks: one-bit codes bound each score, and
    only rows whose bounds leave them a place are scored exactly, so nothing is
    missed. Anchors are sent to each block; the rows themselves move once.
    """
    ship_task_code(vectors.sparkSession)
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    coded = stored(usable.mapInArrow(_encode, _CODED), "vector-codes")
    sizes = coded.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    key = F.xxhash64("vec_id", "label", "scaled")
    rows = coded.join(sizes, "length").withColumn("block", F.pmod(key, "blocks").cast("int")).drop("blocks")
    anchors = coded.where(is_anchor).dropDuplicates(["vec_id", "label", "scaled"]).withColumn("anchor_key", key)

    near = _best_of_blocks(rows, anchors.withColumn("positive_scores", F.array().cast("array<bigint>")), positives)
    known = near.groupBy("anchor_key").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positives"))  # at most `positives` each
    known = stored(anchors.join(known, "anchor_key"), "anchor-positives")
    far = _best_of_blocks(rows, known.withColumn("positive_scores", F.col("positives.score")).drop("positives"), negatives, shares)
    positive = F.col("positives")[F.col("slot")]
    return far.join(known.select("anchor_key", F.col("vec_id").alias("anchor_id"), "positives"), "anchor_key").select(
        "anchor_id", positive["other_id"].alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
