"""Mix document sources to target weights on a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ranking import global_row_number, running_totals
from churnscope.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
_SLOTS_PER_ROW = 65_536  # slots of a large source are made from many rows, not from one



def _by_source() -> Column:
    return F.col("source").asc_nulls_last()


def cycled_weights(docs: DataFrame, weights: list[int]) -> DataFrame:
    """``(source, weight)``: the sources in code-point order, null last, take the given weights in turn."""
    ranked = global_row_number(docs.select("source").distinct(), [_by_source()], "place")
    given = F.array(*[F.lit(w) for w in weights])
    return ranked.select("source", given[(F.col("place") % len(weights)).cast("int")].alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """``(source, source_size, target)``: words that each source gives to a mix of ``share`` times all words.

    Targets follow the weights, but none exceeds ``most_repeats`` times its
    source; what that leaves over goes to the others by weight. The common level
    of words per unit of weight comes from running sums over the sources, from
    the first to reach its limit to the last.
    """
    limit = F.col("source_size") * most_repeats
    weight = F.greatest(F.coalesce(F.col("weight").cast("decimal(18,6)"), F.lit(0)), F.lit(0)).cast("decimal(18,6)")
    weighed = stored(sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", weight.alias("weight")), "source-sizes")
    rising = running_totals(
        weighed.where("weight > 0").withColumn("limit_at", limit / F.col("weight").cast("double")),
        [F.col("limit_at"), _by_source()], {"limits": limit, "weights": F.col("weight")},
    )
    whole = weighed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weights")).first()
    all_words, all_weights = share * (whole["size"] or 0), whole["weights"] or 0
    left = F.lit(all_words) - (F.col("limits") - limit)
    level = left / (F.lit(all_weights) - (F.col("weights") - F.col("weight"))).cast("double")
    highest = rising.agg(F.max(level)).first()[0] or 0.0  # rises while sources reach their limits, then falls
    target = F.least(limit.cast("double"), F.lit(float(highest)) * F.col("weight").cast("double"))
    return weighed.select("source", "source_size", target.alias("target"))


def _slots(sources: DataFrame) -> DataFrame:
    """Every block that is taken, with its place in the schedule: ``(source_no, block, slot, first_word, stop_word)``.

    The sources' slots lie side by side, which divides a line by target weight.
    The van der Corput sequence visits its points so that any run of visits is
    spread evenly over the line, and so over the sources. A source's visits, in
    order, take its blocks in order, again from the first one after the last.
    """
    total = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(int(total - 1).bit_length(), 1) if total else 1
    rows = sources.where("slots > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / _SLOTS_PER_ROW))))
    first = F.col("part") * _SLOTS_PER_ROW
    within = F.explode(F.sequence(first, F.least(first + _SLOTS_PER_ROW, F.col("slots")) - 1))
    points = rows.repartition("source_no", "part").select("*", within.alias("point"))
    visited = F.conv(F.reverse(F.lpad(F.bin(F.col("slots_before") + F.col("point")), bits, "0")), 2, 10).cast("bigint")
    ranked = global_row_number(
        points.select("source_no", "source_size", "taken_words", "blocks", "slots_before", visited.alias("slot")),
        [F.col("source_no"), F.col("slot")], "place",
    ).withColumn("place", F.col("place") - F.col("slots_before"))
    round_no, block = F.floor(F.col("place") / F.col("blocks")), F.col("place") % F.col("blocks")
    first_word = block * BLOCK_WORDS
    stop_word = F.least(first_word + BLOCK_WORDS, "source_size", F.col("taken_words") - round_no * F.col("source_size"))
    return ranked.select("source_no", block.alias("block"), "slot", first_word.alias("first_word"), stop_word.alias("stop_word"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """One row per document: which of its words the mix takes, and when.

    ``docs`` needs ``doc_id, text, source``; ``weights`` gives each ``source`` a
    ``weight``. The mix holds ``share`` times the words of all documents, divided
    by weight; no word is taken more than ``most_repeats`` times. Returns
    ``doc_id, source, size, source_size, target, uses``: ``uses`` lists stretches
    ``(slot, offset, first_word, n_words)`` of the document, which lie ``offset``
    words into the block of that slot. Blocks are read by ascending ``slot``;
    slot numbers have gaps.

    * Words are runs of characters other than ASCII white space. A null text or
      one without words is never used.
    * Null is a source of its own. A source without a weight, or with one of 0
      or less, gives nothing.
    * Repeated rows are documents of their own. An empty table gives an empty mix.

    Each source's documents are shuffled by a hash of doc_id and laid end to end,
    then cut into blocks of 256 words; the last block taken is cut at the target.
    The result depends on the rows alone, not on how Spark deals them out.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    shuffled = [_by_source(), F.xxhash64("doc_id", F.lit("mix")), F.col("doc_id"), F.col("size")]
    line = stored(running_totals(sized, shuffled, {"stop": F.col("size")}), "source-lines")

    facts = line.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.col("stop") - F.col("size")).alias("line_start"))
    targets = source_targets(facts.select("source", "source_size"), weights, share, most_repeats)
    taken, length = F.floor("target"), F.col("source_size")
    rounds = F.when(length > 0, F.floor(taken / length)).otherwise(0)
    blocks = F.ceil(length / BLOCK_WORDS)
    slots = rounds * blocks + F.ceil((taken - rounds * length) / BLOCK_WORDS)
    planned = global_row_number(targets.select("*", taken.alias("taken_words"), blocks.alias("blocks"), slots.alias("slots")), [_by_source()], "source_no")
    sources = stored(running_totals(planned, [F.col("source_no")], {"slots_to": F.col("slots")}).withColumn("slots_before", F.col("slots_to") - F.col("slots")), "source-plan")

    # written, so that Spark knows it to be the small side of the join with all documents
    starts = stored(facts.select(F.col("source").alias("of"), "line_start").join(
        sources.select("source", "source_no", "source_size", "target"), F.col("of").eqNullSafe(F.col("source"))).drop("source"), "source-starts")
    placed = line.join(starts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "source_no", "size", "source_size", "target",
        (F.col("stop") - F.col("size") - F.col("line_start")).alias("start"), (F.col("stop") - F.col("line_start")).alias("stop"),
    )
    pieces = placed.where("size > 0").select(
        "source_no", "start", "stop", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("stop") - 1) / BLOCK_WORDS))).alias("block"))
    begin, end = F.greatest("start", "first_word"), F.least("stop", "stop_word")
    use = F.struct("slot", (begin - F.col("first_word")).alias("offset"), (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
    # slots and uses grow with the corpus: they are merged, never sent whole to the driver and every task
    uses = pieces.join(_slots(sources).hint("merge"), ["source_no", "block"]).where(end > begin).groupBy("source_no", "start").agg(F.sort_array(F.collect_list(use)).alias("uses"))
    # a document with words is known by its place on the line
    where = (placed["source_no"] == uses["source_no"]) & (placed["start"] == uses["start"]) & (placed["size"] > 0)
    nothing = F.array().cast("array<struct<slot: bigint, offset: bigint, first_word: bigint, n_words: bigint>>")
    return placed.join(uses.hint("merge"), where, "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("uses", nothing).alias("uses"))


def words_taken(uses: Column) -> Column:
    """Number of words that the mix takes from a document, repeats counted."""
    return F.aggregate(uses, F.lit(0).cast("bigint"), lambda n, use: n + use["n_words"])


def mixed_blocks(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: ``(slot, source, text)``, blocks of up to 256 words with single spaces between them.

    Needs documents with distinct ids.
    """
    taken = mix.select("doc_id", "source", F.explode("uses").alias("use")).join(docs.select("doc_id", "text"), "doc_id")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), (F.col("use.first_word") + 1).cast("int"), F.col("use.n_words").cast("int"))
    part = F.struct("use.offset", F.array_join(words, " ").alias("text"))
    blocks = taken.groupBy(F.col("use.slot").alias("slot"), "source").agg(F.collect_list(part).alias("parts"))  # at most a block of words
    return blocks.select("slot", "source", F.array_join(F.transform(F.sort_array("parts"), lambda p: p["text"]), " ").alias("text"))
