"""Words, five-word shingles and SuperMinHash signatures of one text.

Everything here is a small numpy helper that runs inside Spark tasks. Words are
runs of characters other than ASCII white space, with A-Z lower-cased; on the
UTF-8 bytes that is exactly what ``bytes.lower().split()`` gives.
"""

from __future__ import annotations

from math import exp, log

import numpy as np
import xxhash

SHINGLE_WORDS = 5
SLOTS = 256  # a power of two, so that odd steps walk through every slot
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([xxhash.xxh3_64_intdigest(b"word", seed=i) | 1 for i in range(SHINGLE_WORDS)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    A text of one to four words has its whole word sequence as its only shingle;
    a null text or one without words has none.
    """
    words = split_words(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + len(total)] * _MULTIPLIERS[i]
    return np.unique(mix(total))


def super_min_hash(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature: per slot the least ``rank + random fraction`` over all elements.

    Each element visits the slots in an order of its own, so its ranks over the
    slots are one permutation instead of independent draws, which lowers the
    variance of the estimated similarity. Values of rank j lie in [j, j + 1), so
    once every slot holds a value below the ranks still to come, no later rank
    can change the signature and the walk stops. The order is a random start
    and a random odd step modulo ``slots``. Values are fixed-point: the rank in
    the top bits, the fraction below.
    """
    signature = np.full(slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    start = mix(elements + _STEP)
    step = (start >> np.uint64(32)) | np.uint64(1)
    width = int(min(slots, max(1, -(-4 * slots // len(elements)))))  # ranks handled together
    for first in range(0, slots, width):
        ranks = np.arange(first, min(slots, first + width), dtype=np.uint64)[:, None]
        slot = (start + ranks * step) & np.uint64(slots - 1)
        value = (mix(elements + (ranks + np.uint64(2)) * _STEP) >> np.uint64(10)) | (ranks << np.uint64(54))
        np.minimum.at(signature, slot.ravel().astype(np.intp), value.ravel())
        if int(signature.max()) >> 54 < first + width:
            break
    return signature


def variance_share(union: int, slots: int = SLOTS) -> float:
    """Variance of the number of equal signature values, as a share of that of independent draws.

    ``union`` is the number of distinct elements in both sets together. The share
    grows from about a half for few elements towards one.
    """
    def term(near: int, at: int) -> float:
        return exp(union * log(near * at / (slots * (slots - 1))) + log(slots - 1)) if near else 0.0

    excess = sum(term(at + 1, at) + term(at - 1, at) - 2 * term(at, at) for at in range(1, slots))
    return 1 - excess / (union - 1)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values; the band number is part of the key."""
    table = signature[: bands * rows].reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for i in range(rows):
        key = mix(key + table[:, i])
    return key.view(np.int64)


def low_bits(signature: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of all values, one plane after the other, 64 values to an integer."""
    bits = (mix(signature)[None, :] >> np.arange(planes, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64).ravel()
