"""Token counts of whole texts, with a shortcut for pieces that are one whole token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnscope.llm.storage import ship_task_code
from churnscope.llm.tokens import TextMeasure, load, read_vocabulary, word_encoder


@lru_cache(maxsize=2)
def whole_token_strings(vocabulary: str) -> frozenset[str]:
    """The vocabulary strings proven to encode, standing alone, as exactly their own token."""
    tokenizer = load(vocabulary)
    ids = list(range(tokenizer.get_vocab_size(with_added_tokens=False)))
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for i, s, e in zip(ids, strings, encoded) if e.ids == [i])


@lru_cache(maxsize=2)
def counter(vocabulary: str, whole: frozenset[str]) -> TextMeasure:
    encode = word_encoder(vocabulary)

    def count(piece: str) -> int:
        return 1 if piece in whole else len(encode(piece))

    return TextMeasure(vocabulary, count, sum)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the tokenizer file without added special tokens,
    truncation or padding. A null text counts as empty: 0 bytes, 0 tokens. Every
    input row gives one row; columns of the same three names are replaced.
    """
    ship_task_code(docs.sparkSession)
    vocabulary = read_vocabulary(tokenizer_path)
    whole = whole_token_strings(vocabulary)

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = counter(vocabulary, whole)
        for texts in batches:
            yield pa.array([measure(t.as_py()) for t in texts], pa.int64())

    n_tokens = arrow_udf(counts, "bigint")(F.col(text))
    return docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"), "n_tokens": n_tokens}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
