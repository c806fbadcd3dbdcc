"""Mix the sources of a corpus to target weights.

Every source gets a target number of words from its weight.  A source is read
at most ``most_passes`` times; what it can't give goes to the others by weight.

The mix is a schedule of slots of ``block_words`` words.  Slot k has the van
der Corput point of k (its binary digits mirrored), which is mapped through
the cumulative shares of the sources, so that any stretch of the schedule
holds all sources in about their proportions.  Each source's documents are
shuffled and cut into blocks of the same size, and its r-th slot takes its
r-th block, starting over after the last.  The last slot of a source ends
where its target is met.

Everything is a DataFrame operation.  Ranks and running totals are taken in
bounded groups first and then over the totals of these groups, so that a
source which holds a third of all documents never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1_000
#: Rows that are ranked together, about, before totals are added up.
GROUP_ROWS = 10_000
#: Consecutive slots that are matched with sources and ranked together.
SLOT_GROUP = 1 << 16


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``shuffle``, a fixed random number, of each row."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                            F.xxhash64("doc_id", "text", F.lit("mix")).alias("shuffle"))


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """The words that each source gives to the mix: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn.  Targets
    add up to the size of all documents.  There is one row for each source.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("level", F.asc_nulls_last("source"))
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = (most_passes * F.col("source_size")).alias("most")
    rows = rows.select("source", "source_size", weight.alias("weight"), most).withColumn("level", F.col("most") / F.col("weight"))
    # Raise one level (words for each unit of weight) for all: sources that run out first give all they have.
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0))
    heavier = F.sum("weight").over(everything.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("shared", left / heavier)
    common = F.min(F.when(F.col("shared") <= F.col("level"), F.struct("level", "shared"))).over(Window.partitionBy())["shared"]
    return rows.withColumn("common", common).select(
        "source", "source_size", F.when(F.col("common") < F.col("level"), F.col("common") * F.col("weight"))
        .otherwise(F.col("most").cast("double")).alias("target"))


def _running(rows: DataFrame, group: Column, order: Sequence[Column | str], counts: dict[str, Column]) -> DataFrame:
    """Running totals of each source's rows, its earlier groups included and the row itself not."""
    rows = rows.withColumn("group", group)
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "group").agg(*(F.sum(c).alias(f"{name}_sum") for name, c in counts.items())).select(
        F.col("source").alias("of"), F.col("group").alias("at"),
        *(F.coalesce(F.sum(f"{name}_sum").over(earlier), F.lit(0)).alias(f"{name}_before") for name in counts))
    within = Window.partitionBy("source", "group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("at")))
    return rows.select("*", *((F.col(f"{name}_before") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(name)
                              for name, c in counts.items())).drop("of", "at", "group", *(f"{n}_before" for n in counts))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: ``slot``, ``source``, its ``block`` and how many ``words`` of the block it takes."""
    size, goal = F.col("source_size"), F.round("target").cast("bigint")
    blocks = F.ceil(size / block_words)
    rest = goal % size
    passes = ((goal - rest) / size).cast("bigint")
    plan = targets.where("source_size > 0").select(
        "source", size.alias("source_size"), blocks.alias("blocks"), rest.alias("rest"),
        (passes * blocks + F.ceil(rest / block_words)).alias("slots")).where("slots > 0")
    stop = F.sum("slots").over(Window.orderBy(F.asc_nulls_last("source")))
    plan = plan.select("*", (stop - F.col("slots")).alias("from"), stop.alias("to"))
    total = plan.agg(F.max("to")).first()[0] or 0
    digits = max(1, (total - 1).bit_length())
    # Each point below 2**digits comes once, so every source gets exactly its number of slots.
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), digits, "0")), 2, 10).cast("bigint")
    points = targets.sparkSession.range(1 << digits if total else 0).select(F.col("id").alias("slot"), mirrored.alias("point"))
    points = points.where(F.col("point") < total).withColumn("part", F.floor(F.col("point") / SLOT_GROUP))
    shares = plan.withColumn("part", F.explode(F.sequence(F.floor(F.col("from") / SLOT_GROUP), F.floor((F.col("to") - 1) / SLOT_GROUP))))
    slots = points.join(shares, "part").where("point >= from and point < to").drop("part", "point", "from", "to")
    slots = _running(slots, F.floor(F.col("slot") / SLOT_GROUP), ["slot"], {"rank": F.lit(1)})
    block = F.col("rank") % F.col("blocks")
    length = F.least(F.lit(block_words), F.col("source_size") - block * block_words)
    last = F.col("rank") == F.col("slots") - 1
    return slots.select("slot", F.col("source").alias("of"), block.alias("taken_block"),
                        F.when(last & (F.col("rest") > 0), F.col("rest") - block * block_words).otherwise(length).alias("words"))


def mix_sources(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``source``, ``doc_id``, ``size``, ``place``, ``start``, ``words``.

    A piece is ``words`` words of a document from word ``start`` (from 0) on.
    Read by ``slot`` and ``place`` (the document's number in its shuffled
    source), the pieces are the training stream.  A source's pieces add up to
    its target, rounded.  Documents that the mix doesn't take have one row
    with a null ``slot`` and no words, so each row of ``sized`` is there.
    Repeated rows are documents of their own.  The result depends only on the rows.
    """
    groups = F.lit(max(1, sized.count() // GROUP_ROWS)).cast("bigint")
    order = ["shuffle", "doc_id", "size"]
    placed = _running(sized, F.floor((F.shiftright("shuffle", 32) + (1 << 31)) * groups / (1 << 32)), order,
                      {"place": F.lit(1), "begin": F.col("size")})
    end = F.col("begin") + F.greatest("size", F.lit(1)) - 1
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor(end / block_words))))
    slots = _slots(targets, block_words)
    from_word = F.greatest(F.lit(0), F.col("block") * block_words - F.col("begin"))
    to_word = F.least("size", F.col("block") * block_words + F.col("words") - F.col("begin"))
    used = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken_block"))
    return pieces.join(slots, used, "left").select(
        "slot", "source", "doc_id", "size", "place", from_word.alias("start"),
        F.when(F.col("slot").isNull(), 0).otherwise(F.greatest(F.lit(0), to_word - from_word)).cast("bigint").alias("words"))


def words_taken(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Reads ``doc_id``, ``source`` and ``text``.  A null text has no words; rows
    without a source are one source.  Words taken twice count twice.
    """
    sized = stored(sized_documents(documents))
    targets = stored(source_targets(sized, weights, most_passes))
    taken = mix_sources(sized, targets, block_words).groupBy("source", "place", "doc_id", "size").agg(F.sum("words").alias("taken"))
    return taken.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
