"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Each word is marked with a terminator and turned through all its rotations
(a permuterm index).  The rotation that begins just after an edited character
ends with that character, so two words that differ there by a replacement
agree in all but the last character of these rotations.  If the character was
deleted, the shorter word's whole rotation is that shared beginning.  Sorting
the rotations by this beginning puts neighbours side by side.

Such a group holds at most one word for each character of the alphabet and one
shorter word, however large the vocabulary is.  It is scanned once: each
member is told how many neighbours it has there and which is the most
frequent, so pairs are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlens.llm.tables import stored
from podlens.llm.words import text_blocks

#: Runs of Latin letters in UTF-8: A-Z, a-z and the characters U+00C0 to U+00FF.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
END = "\x00"


def count_words(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word is in ``text``: ``word``, ``n``.  A-Z are folded; null texts have no words."""

    def table(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        rows = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        return rows.filter(pc.greater_equal(pc.utf8_length(words), least_length))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                counts.update(RUN.findall(b"\n".join(block).lower()))
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    counted = documents.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Each word under the beginnings that it shares with its neighbours.

    ``skipped`` is true where the word's last character is left out, and
    ``once`` is false where leaving out the character before gives the same
    shorter word, which then is counted there.
    """
    word, length = F.col("word"), F.char_length("word")

    def rotation(at, skip: int):
        return F.concat(F.substring(word, at + 1 + skip, length), F.lit(END), F.substring(word, F.lit(1), at))

    places = F.sequence(F.lit(0), length - 1)
    skipped = F.transform(places, lambda at: F.struct(
        rotation(at, 1).alias("shared"), F.lit(True).alias("skipped"),
        ((at == 0) | (F.substring(word, at, F.lit(1)) != F.substring(word, at + 1, F.lit(1)))).alias("once")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda at: F.struct(
        rotation(at, 0).alias("shared"), F.lit(False).alias("skipped"), F.lit(True).alias("once")))
    return words.select("word", "n", F.inline(F.concat(skipped, whole)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours of each word within its groups; rows come sorted by ``shared``, then the most frequent first."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        # The last group may go on in the next batch.
        last = pc.index(rows["shared"], rows["shared"][-1]).as_py()
        rest = rows.slice(last)
        yield from _neighbours(rows.slice(0, last))
    if rest is not None:
        yield from _neighbours(rest)


def _neighbours(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    same = pc.equal(rows["shared"][1:], rows["shared"][:-1]).to_numpy(zero_copy_only=False)
    grouped = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    start = ~np.concatenate([[False], same])[grouped]
    rows = rows.filter(pa.array(grouped))
    if not len(rows):
        return
    skipped, once = (rows[c].to_numpy() for c in ("skipped", "once"))
    group = np.cumsum(start) - 1
    # A longer word sees the others of its length, and the shorter word where it counts; the shorter word sees those longer ones.
    n_near, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for sees, seen in ((skipped, skipped), (skipped & once, ~skipped), (~skipped, skipped & once)):
        at = np.flatnonzero(seen)
        counts = np.bincount(group[at], minlength=group[-1] + 1)
        first = np.searchsorted(group[at], np.arange(len(counts)))
        me = np.flatnonzero(sees & (counts[group] > 0))
        top = at[first[group[me]]]
        own = seen[me]
        n_near[me] += counts[group[me]] - own
        # The most frequent one is the group's first, or the second for the first itself.
        second = np.minimum(first[group[me]] + 1, len(at) - 1)
        top = np.where(top == me, np.where(counts[group[me]] > 1, at[second], -1), top)
        # Rows of a group are in order of frequency, so the earlier of two is the better.
        best[me] = np.where(best[me] < 0, top, np.where(top < 0, best[me], np.minimum(best[me], top)))
    near = np.flatnonzero(n_near)
    found = rows.take(pa.array(best[near]))
    out = pa.table({"word": rows["word"].take(pa.array(near)), "n_near": n_near[near], "near_n": found["n"], "near": found["word"]})
    yield from out.combine_chunks().to_batches()


def spelling_variants(words: DataFrame, least_ratio: int = 10) -> DataFrame:
    """The form that each word is probably a misspelling of.

    Reads distinct ``word`` with their counts ``n`` and returns ``word``,
    ``n``, ``n_near`` (its neighbours), ``form``, ``form_n`` and ``root``.
    The form is the most frequent neighbour (of equal ones the first in
    code-point order) if it is at least ``least_ratio`` times as frequent as
    the word, else null.  The root is where following forms ends; a word
    without a form is its own root.  Rows without a word are left out.
    """
    words = stored(words.where("word is not null").select("word", "n"))
    rotations = _rotations(words).repartition("shared").sortWithinPartitions("shared", F.desc("n"), "word")
    found = rotations.mapInArrow(_scan, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    close = F.coalesce(-F.col("best.less") >= least_ratio * F.col("n"), F.lit(False))
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(close, F.col("best.near")).alias("form"),
        F.when(close, -F.col("best.less")).alias("form_n")))
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(steps: DataFrame) -> DataFrame:
    """Where each ``word`` ends when ``root`` is followed on; each round doubles the steps taken.

    Counts grow at each step, so no chain is longer than the digits of the largest count allow.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
