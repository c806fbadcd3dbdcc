"""Rank all documents for a set of items by the terms that they share.

Terms are letters and digits with A-Z in lower case; every non-ASCII character
counts as a letter.  Rare terms weigh more, repeated ones add less each time,
and long documents need more of them.  All scores are whole numbers.

Only terms of the items can score, so each document is cut down to its bag:
how often it has each of these terms.  Documents with equal bags and an equal
length factor have the same score for every item.  They form a class, which is
scored once; the classes that an item ranks highest are then expanded to their
documents by ascending id.  Spark groups bags by their hash and compares the
bytes of those that agree, so a class never mixes different bags.

The items' terms go to every task as one table.  It is bounded by
``SHARD_TERMS``: more items are ranked in several passes over the bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.llm.decontamination import NOT_ALPHANUMERIC
from podlens.llm.tables import stored
from podlens.llm.words import Words, text_blocks

#: Terms of one pass's items, repeats included: 8 MB as a table of 64-bit hashes.
SHARD_TERMS = 1_000_000
#: Cells of the tables of classes x terms and terms x items that a task holds at once (32 MB each).
CELLS = 4_000_000
#: Candidates that a task gathers before it keeps the best of them.
CANDIDATES = 1_000_000
BAG = pa.struct([("n", pa.int64()), ("bag", pa.binary())])
#: Whole numbers up to here are exact in floating point.
EXACT = 2**53


def _bags(vocabulary: np.ndarray) -> Column:
    """Number of terms of a text, and its bag: pairs of 32-bit term number and count, by term."""

    def bags(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [pa.array([], BAG)]
            for block in text_blocks(texts):
                words = Words(block, NOT_ALPHANUMERIC, lower=True)
                hashes, text = words.hashes(), words.text_of()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique((text[known].astype(np.int64) << 32) | at[known], return_counts=True)
                packed = np.stack([pairs & 0xFFFFFFFF, counts], axis=1).astype("<u4").tobytes()
                stops = 8 * np.searchsorted(pairs, np.arange(1, len(block) + 1, dtype=np.int64) << 32)
                starts = np.concatenate([[0], stops[:-1]])
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(words.first)), pa.array([packed[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
                                                              pa.binary())], fields=list(BAG)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(bags, "struct<n:bigint,bag:binary>").asNondeterministic()


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term is; tasks count their own, and the counts are added up by term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[1], minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found.astype(np.int32), "n": total[found]})

    out = np.zeros(terms, np.int64)
    for row in bags.select("bag").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of everything in a column of bags."""
    term, count = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64).T
    return np.repeat(np.arange(len(bags)), pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8), term, count


class _Scorer:
    """Scores classes for all items and keeps the best of each item."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int) -> None:
        self.items, self.weights, self.k = items, weights, k

    def tables(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Groups of items: number of the first, their terms, and the weight of each term for each item."""
        at = 0
        while at < len(self.items):
            stop, size = at, 0
            while stop < len(self.items) and (stop == at or (size + len(self.items[stop])) * (stop + 1 - at) <= CELLS):
                size += len(self.items[stop])
                stop += 1
            group = self.items[at:stop]
            terms = np.unique(np.concatenate(group))
            most = max(int(self.weights[own].sum()) for own in group) * 1_000_000
            table = np.zeros((len(terms), len(group)), np.float64 if most < EXACT else np.int64)
            for i, own in enumerate(group):
                np.add.at(table[:, i], np.searchsorted(terms, own), self.weights[own])
            yield at, terms, table
            at = stop

    def best(self, found: list[np.ndarray]) -> np.ndarray:
        """The k best (item, score, first document, class) of each item, equal scores by first document."""
        rows = np.concatenate(found) if found else np.empty((0, 4), np.int64)
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.searchsorted(rows[:, 0], rows[:, 0])
        return rows[np.arange(len(rows)) - starts < self.k]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(self.tables())
        floor, found, held = np.ones(len(self.items), np.int64), [], 0
        rows_at_once = max(1, CELLS // max([1, *(max(table.shape) for _, _, table in tables)]))
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                row, term, count = _pairs(part.column("bag"))
                factor, first_doc, same = (part.column(c).to_numpy(zero_copy_only=False) for c in ("m", "first", "class"))
                value = 1_000_000_000 * count // (1000 * count + 12 * factor[row])
                for first, terms, table in tables:
                    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                    own = terms[at] == term
                    values = np.zeros((part.num_rows, len(terms)), table.dtype)
                    values[row[own], at[own]] = value[own]
                    scores = (values @ table).astype(np.int64)
                    least = floor[first: first + table.shape[1]]
                    if len(scores) >= self.k:  # what k others of the block surpass isn't needed
                        np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k], out=least)
                    doc, item = np.nonzero(scores >= least)
                    found.append(np.stack([item + first, scores[doc, item], first_doc[doc], same[doc]], axis=1))
                    held += len(doc)
                if held > CANDIDATES:
                    found = [self.best(found)]
                    held = len(found[0])
        kept = self.best(found)
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, i]) for i in range(4)], ["item", "score", "first", "class"])


def _first(rows: DataFrame, k: int, by: list[str], *order: Column | str) -> DataFrame:
    """The k first rows of each value, with their ``rank``; tasks drop what can't be among them before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``.  Equal scores are ranked by ascending ``doc_id``.  Documents
    without a common term have no score and aren't listed.  A null text has no
    terms.  Repeated document rows are ranked each; rows without a ``doc_id``
    count in the statistics but can't be found.  Texts that repeat an
    ``item_id`` are one item with the terms of all its different texts; items
    without an id are ignored.
    """
    named = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // (2 * SHARD_TERMS)) or 1  # a term takes two bytes at least
    results = [_search(documents, named.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == i), k) for i in range(shards)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    rows = sorted(items.groupBy("item_id").agg(F.array_sort(F.collect_list("text")).alias("texts")).collect())
    words = [Words([t.encode() for t in row.texts], NOT_ALPHANUMERIC, lower=True).hashes() for row in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *words]))
    terms = [np.searchsorted(vocabulary, own) for own in words]

    bags = stored(documents.select("doc_id", _bags(vocabulary)("text").alias("b")).select("doc_id", "b.*"))
    total = bags.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    counts = _document_counts(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)

    # Exact with 38 digits: terms x documents can pass 64 bits in a very large corpus.
    length = F.expr(f"cast(25 * cast(n as decimal(18,0)) * {total.documents} div {total.terms or 1} as bigint)")
    bags = bags.where("doc_id is not null and octet_length(bag) > 0").select("doc_id", "bag", (75 + length).alias("m"))
    bags = bags.withColumn("class", F.xxhash64("m", "bag"))
    classes = bags.groupBy("class", "m", "bag").agg(F.min("doc_id").alias("first"))
    scored = classes.mapInArrow(_Scorer(terms, weights, k), "item bigint, score bigint, first bigint, class bigint")
    best = stored(_first(scored, k, ["item"], F.desc("score"), "first").drop("rank"))

    # The documents of these classes: found by hash, then compared with the class's own bag.
    wanted = stored(best.select("first", "class").distinct())
    near = stored(bags.join(wanted.select("class").distinct(), "class", "left_semi"))
    own = near.withColumnRenamed("doc_id", "first").join(wanted, ["first", "class"]).distinct()
    members = _first(near.join(own, ["class", "m", "bag"]), k, ["first", "class"], "doc_id").select("first", "class", "doc_id")
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    ranked = _first(best.join(members, ["first", "class"]), k, ["item"], F.desc("score"), "doc_id")
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")
