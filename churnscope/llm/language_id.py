"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector (each shifted by its place, then multiplied), a text is
the sum of its bound vectors, and a language's prototype is the sum of its
training texts. A text belongs to the prototype with the greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnscope.llm.storage import ship_task_code

DIMENSIONS = 512
UNKNOWN = "und"
_SLICE = 1 << 20  # characters of a very long text handled at once
_REMEMBERED = 60_000  # n-gram vectors remembered per worker


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.int64)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


class _NgramVectors:
    """Rows of bound n-gram vectors, made when first needed."""

    def __init__(self):
        self.row: dict[int, int] = {}
        self.table = np.empty((_REMEMBERED, DIMENSIONS), dtype=np.int8)

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        if len(self.row) + len(ngrams) > _REMEMBERED:
            self.row = {}
        rows = np.empty(len(ngrams), dtype=np.intp)
        for i, ngram in enumerate(ngrams.tolist()):
            row = self.row.get(ngram)
            if row is None:
                row = self.row[ngram] = len(self.row)
                a, b, c = ngram >> 42, (ngram >> 21) & 0x1FFFFF, ngram & 0x1FFFFF
                self.table[row] = _letter_vector(a) * np.roll(_letter_vector(b), 1) * np.roll(_letter_vector(c), 2)
            rows[i] = row
        return self.table[rows]


@lru_cache(maxsize=1)
def _ngram_vectors() -> _NgramVectors:
    return _NgramVectors()


def profile(text: str | None) -> np.ndarray | None:
    """The unit-length sum of a text's n-gram vectors; None for a text without letters."""
    total, found = np.zeros(DIMENSIONS, dtype=np.float64), False
    for start in range(0, len(text or ""), _SLICE):
        part = text[start : start + _SLICE + 2].lower()
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4")]
        found = found or bool((codes != 32).any())
        codes = np.concatenate([[32], codes, [32]])
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]  # runs of other characters are one space
        if len(codes) < 3:
            continue
        ngrams, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
        for first in range(0, len(ngrams), 20_000):
            some = slice(first, first + 20_000)
            total += counts[some].astype(np.float32) @ _ngram_vectors()(ngrams[some]).astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if found and length else None


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed profile per language and task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            vector = profile(text.as_py())
            if vector is not None:
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + vector
    places = np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(sums))
    values = np.concatenate(list(sums.values())) if sums else np.empty(0)
    langs = [lang for lang in sums for _ in range(DIMENSIONS)]
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(places), pa.array(values)], names=["lang", "place", "value"])


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototypes per language from all rows of ``labelled(text, lang)``.

    Rows without a language, or whose text has no letter, teach nothing. The
    result holds one vector per distinct language.
    """
    ship_task_code(labelled.sparkSession)
    rows = labelled.where("lang IS NOT NULL").select("text", "lang")
    sums = rows.mapInArrow(_bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).collect():
        vector = np.array([x["value"] for x in row["v"]])
        vectors[row["lang"]] = vector / (np.linalg.norm(vector) or 1.0)
    return vectors


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct(lang, score)``: the nearest language and its cosine, from 0 to 1.

    A null text, one without letters, or any text when no language is known, is
    ``und`` with score 0. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names])

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for value in texts:
                vector = profile(value.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = None if cosines is None else int(cosines.argmax())
                found.append((UNKNOWN, 0.0) if best is None else (names[best], float(min(1.0, max(0.0, cosines[best])))))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"]
            )

    # so marked, it is worked out once per row, however often its fields are used
    return arrow_udf(nearest, "struct<lang: string, score: double>").asNondeterministic()(text)
