"""Find benchmark items inside documents by latent semantic retrieval.

Benchmark items become TF-IDF vectors, with document frequencies counted over
the whole corpus, and a randomised SVD gives each word a place in a small latent
space with a dimension for every direction the items span. There each passage of
a document is measured by how much of each item it holds, whatever else surrounds
it. Passages that hold enough are then checked word by word: the longest common subsequence must cover most of
the item, and for a reworded item its answer (its closing words) must be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnscope.llm.storage import ship_task_code

STEP = 32  # words; a passage is two steps long and begins at every step
PORTION = 1 << 22  # similarities of words and items held at once
VERBATIM, REWORDED, ANSWER = 0.8, 0.6, 0.8  # least share of the item's, and of its answer's, words found in order
ANSWER_WORDS = 8
SVD_TASKS = 16
_MARKS = b".,;:!?\"'()[]"


def item_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().translate(None, _MARKS).split() if text else []


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine-word step per word of ``words``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in words:
        here = row & places.get(word, 0)
        row = ((row + here) | (row - here)) & full
    return len(item) - row.bit_count()


def _in_one_place(item: list[bytes], words: list[bytes]) -> bool:
    """Whether a stretch little longer than the item holds enough of it: a copy does, scattered common words do not."""
    length, step = ceil(1.25 * len(item)), max(1, len(item) // 8)
    starts = range(0, max(1, len(words) - length + step), step)
    return any(common_subsequence(item, words[i : i + length]) >= REWORDED * len(item) for i in starts)


class Benchmark:
    """What tasks need to know of the benchmark; its size follows the benchmark, never the corpus."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.ids = [i for i, _ in items]
        self.words = [w for _, w in items]
        self.terms = {w: i for i, w in enumerate(sorted({w for ws in self.words for w in ws}))}
        # the part of each item that a word makes up; the last row is for all other words
        self.parts = np.zeros((len(self.terms) + 1, len(items)), dtype=np.float32)
        self.least = np.ones(len(items), dtype=np.float32)  # part of an item that makes a passage worth checking

    def term_ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), dtype=np.int32, count=len(words))

    def place(self, places: np.ndarray) -> None:
        """Take the words' places in the latent space and set from them what a passage must hold of each item.

        That is what the best passage holds of a copy where it is cut worst, times
        the part left by a rewording that keeps only the item's lightest words: no
        copy that could pass the word check is left out.
        """
        for i, words in enumerate(self.words):
            own = self.term_ids(words)
            item = places[own].sum(axis=0)
            self.parts[:-1, i] = places @ item / max(item @ item, 1e-12)
            parts = self.parts[own, i]
            held = []
            for start in range(STEP):
                steps = np.add.reduceat(np.pad(parts, (start, 0)), range(0, start + len(own), STEP))
                held.append((steps + np.append(steps[1:], 0)).max())
            kept = len(own) if len(own) <= ANSWER_WORDS else ceil(REWORDED * len(own))
            self.least[i] = min(held) * np.sort(parts)[:kept].sum() * 0.999  # for rounding

    def leaks(self, text: str | None) -> list[dict]:
        """Items found in a text, with the share of their words found and the word where the passage begins."""
        words = item_words(text)
        if not words or not self.ids:
            return []
        found: dict[int, dict] = {}
        portion = max(64, PORTION // STEP // len(self.ids)) * STEP
        overlap = 2 * STEP + 2 * max(map(len, self.words)) + 2 * STEP  # a passage and all that is checked around it
        for first in range(0, len(words), portion):
            self._search(words[first : first + portion + overlap], first, found)
        return list(found.values())

    def _search(self, words: list[bytes], offset: int, found: dict[int, dict]) -> None:
        n_steps = -(-len(words) // STEP)
        terms = np.full(n_steps * STEP, len(self.terms), dtype=np.int32)  # the last step is filled up with unknown words
        terms[: len(words)] = self.term_ids(words)
        steps = np.ones(STEP, dtype=np.float32) @ self.parts[terms].reshape(n_steps, STEP, len(self.ids))
        passages = steps.copy()
        passages[:-1] += steps[1:]
        place = near = here = None
        for at, item in zip(*(x.tolist() for x in np.nonzero(passages >= self.least))):
            own = self.words[item]
            reach = -(-len(own) // STEP) * STEP
            begin = max(0, at * STEP - reach)
            if place != (at, reach):
                place, near = (at, reach), words[begin : (at + 2) * STEP + reach]
                here = set(near).__contains__
            least = REWORDED if len(own) > ANSWER_WORDS else 1.0
            if sum(map(here, own)) < least * len(own):  # no subsequence can be longer
                continue
            share = common_subsequence(own, near) / len(own)
            if share < least:
                continue
            answer = own[-ANSWER_WORDS:]
            if share < VERBATIM and not (common_subsequence(answer, near) >= ANSWER * len(answer) and _in_one_place(own, near)):
                continue
            if share > found.get(item, {"share": 0})["share"]:
                found[item] = {"item_id": self.ids[item], "share": share, "word": int(offset + begin)}


def _document_frequencies(docs: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """In how many documents each benchmark word occurs, over the whole corpus; last, the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(benchmark.terms) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                ids = np.unique(benchmark.term_ids(item_words(text.as_py())))
                seen[ids[ids < len(benchmark.terms)]] += 1
            seen[-1] += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(seen[some])], names=["term", "n"])

    totals = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(benchmark.terms) + 1)
    for row in totals.collect():  # one row per benchmark word
        out[row["term"]] = row["n"]
    return out


def _latent_places(items: DataFrame, benchmark: Benchmark, weights: np.ndarray) -> np.ndarray:
    """Right singular vectors of the items' TF-IDF matrix, by randomised subspace iteration.

    Each round multiplies the current basis by the matrix and its transpose, task
    by task over the items; a fixed number of partial products reach the driver.
    """
    n_terms = len(benchmark.terms)
    width = min(len(benchmark.ids) + 16, n_terms)
    rows = items.select("text").repartition(SVD_TASKS)

    def multiplied(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0):
                    terms, counts = np.unique(benchmark.term_ids(item_words(text.as_py())), return_counts=True)
                    if len(terms):
                        row = counts * weights[terms]
                        row = row / np.linalg.norm(row)
                        product[terms] += np.outer(row, row @ basis[terms])
            yield pa.RecordBatch.from_arrays([pa.array([product.tobytes()], pa.binary())], names=["product"])

        parts = rows.mapInArrow(run, "product binary").toLocalIterator()
        return sum((np.frombuffer(p["product"]).reshape(basis.shape) for p in parts), np.zeros_like(basis))

    basis = np.random.default_rng(7).standard_normal((n_terms, width))
    for _ in range(3):
        basis, _ = np.linalg.qr(multiplied(basis))
    values, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return basis @ turn[:, values > 1e-9]


def learn_benchmark(docs: DataFrame, benchmark: DataFrame) -> Benchmark:
    """Fit the latent space for ``benchmark(item_id, text)`` with word statistics of all ``docs(text)``.

    Items without words are left out. The benchmark's words are held by every
    task, so it should be a benchmark, not another corpus.
    """
    ship_task_code(docs.sparkSession)
    rows = [(r["item_id"], item_words(r["text"])) for r in benchmark.select("item_id", "text").distinct().collect()]
    known = Benchmark(sorted(((i, w) for i, w in rows if w), key=lambda r: (r[0] is None, r[0] or 0, r[1])))
    if not known.ids:
        return known
    frequency = _document_frequencies(docs, known)
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1e-3
    known.place(weights[:, None] * _latent_places(benchmark, known, weights))
    return known


def leaks(text: Column, benchmark: Benchmark) -> Column:
    """``array<struct(item_id, share, word)>`` of the benchmark items found in a text; empty when clean or null."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("word", pa.int64())]))
        for texts in batches:
            yield pa.array([benchmark.leaks(t.as_py()) for t in texts], kind)

    return arrow_udf(search, "array<struct<item_id: bigint, share: double, word: bigint>>")(text)
