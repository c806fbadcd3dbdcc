"""Join texts whose sets of word n-grams are nearly equal, and group them.

Two texts link when the Jaccard similarity of their sets reaches
``percent`` / 100.  Sets are sorted rarest first, so two linked texts must
share an n-gram near the start of both lists.  The join therefore looks only
at these prefixes:

* equal sets are one class from the start, however many texts have them;
* a pair must fit in length, and at the n-gram that brings it together enough
  must still follow in both lists (the positional filter);
* each n-gram first brings its members together with one of them only, the
  one in which it stands earliest.  That text has the fewest rare n-grams of
  its own, and so is the closest to what the group has in common;
* after these links, only pairs from different components are left to try,
  and all of them are tried, so that no link between groups is lost;
* each pair is verified once, on the whole texts, after a suffix filter that
  compares how the lists divide around a middle n-gram.

How rare an n-gram is comes from counts of all n-grams in a table of fixed
size.  The order only steers how much work there is, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.llm.components import connected_components
from podlens.llm.tables import stored
from podlens.llm.words import Words, list_column, sequence_hashes, text_blocks

COUNT_BITS = 20
#: Up to so many document ids (32 MB) go to every executor; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000
LOW, HIGH = np.uint64(COUNT_BITS), np.uint64(64 - COUNT_BITS)
MASK = np.uint64((1 << COUNT_BITS) - 1)
SIGNED = pa.struct([("n", pa.int64()), ("same", pa.binary()), ("prefix", pa.list_(pa.int64()))])


def ngram_sets(texts: list[bytes], size: int, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, and how many each has.

    With ``ranks`` they are rewritten, one to one, so that sorting them puts
    the rarest first.  A text with fewer words is one n-gram of all its words.
    """
    words = Words(texts, lower=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    grams = sequence_hashes(hashes, size)
    text = words.text_of()
    at = np.flatnonzero(text[: len(grams)] == text[size - 1:]) if len(grams) else np.empty(0, int)
    grams, owner = [grams[at]], [text[at]]
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        grams.append(sequence_hashes(hashes, short)[words.first[few]] if len(few) else np.empty(0, np.uint64))
        owner.append(few)
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    if ranks is not None:
        grams = (ranks[(grams & MASK).astype(np.int64)] << HIGH) | (grams >> LOW)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    if len(grams):
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])])
        grams, owner = grams[new], owner[new]
    return grams, np.bincount(owner, minlength=len(texts))


def count_ngrams(documents: DataFrame, size: int) -> np.ndarray:
    """The rank of each of 2**COUNT_BITS groups of n-grams, the least frequent first.

    Every task counts its own texts, and the tables are added up slice by slice.
    """
    slices = 64

    def send(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": np.arange(slices, dtype=np.int32),
                                           "counts": [part.tobytes() for part in np.split(total, slices)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                grams, _ = ngram_sets(block, size)
                total += np.bincount((grams & MASK).astype(np.int64), minlength=len(total))
        yield send(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         ["slice", "counts"])

    kind = "slice int, counts binary"
    found = documents.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect()
    total = np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(found)] or [np.zeros(1 << COUNT_BITS, np.int64)])
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return ranks


def _sign(size: int, percent: int, ranks: np.ndarray) -> Column:
    """Size, digest and prefix of each text's set; no digest for an empty set."""

    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [pa.array([], SIGNED)]
            for block in text_blocks(texts):
                grams, counts = ngram_sets(block, size, ranks)
                stops = np.cumsum(counts)
                starts = stops - counts
                same = [hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest() if b > a else None
                        for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                taken = np.where(counts > 0, counts - -(-percent * counts // 100) + 1, 0)
                inside = np.arange(len(grams)) - np.repeat(starts, counts) < np.repeat(taken, counts)
                prefix = list_column(pa.array(grams[inside].view(np.int64)), taken)
                parts.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(same, pa.binary()), prefix], fields=list(SIGNED)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(sign, "struct<n:bigint,same:binary,prefix:array<bigint>>").asNondeterministic()


def _may_share(a: np.ndarray, b: np.ndarray, apart: int, depth: int = 3) -> bool:
    """Suffix filter: False if two sorted sets surely have more than ``apart`` elements not in common."""
    if abs(len(a) - len(b)) > apart:
        return False
    if depth == 0 or not len(a) or not len(b):
        return True
    middle = len(a) // 2
    split = int(np.searchsorted(b, a[middle]))
    left, right = abs(middle - split), abs(len(a) - middle - (len(b) - split))
    return left + right <= apart and _may_share(a[:middle], b[:split], apart - right, depth - 1) and _may_share(
        a[middle:], b[split:], apart - left, depth - 1)


def _similar(size: int, percent: int) -> Column:
    """Whether two texts reach the similarity."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out: list[bool] = []
        for a, b in zip(left.cast(pa.large_binary()), right.cast(pa.large_binary()), strict=True):
            grams, (first, _) = ngram_sets([a.as_py() or b"", b.as_py() or b""], size)
            x, y = grams[:first], grams[first:]
            total = len(x) + len(y)
            least = -(-percent * total // (100 + percent))
            shared = len(np.intersect1d(x, y, assume_unique=True)) if _may_share(x, y, total - 2 * least) else 0
            out.append(shared > 0 and 100 * shared >= percent * (total - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean").asNondeterministic()


def _fits(percent: int, a: str, b: str) -> Column:
    """Length and positional filter for two entries (``n``, ``pos``) of one n-gram."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def _verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose texts are similar."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = stored(documents.join(wanted, documents["doc_id"] == wanted["id"]).select("id", "text"))
    texts = texts.hint("merge")  # texts have no size bound, so they are never broadcast
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.where(_similar(size, percent)("text_a", "text_b")).select("a", "b"))


def similar_texts(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Each document's class of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    Reads ``doc_id`` and ``text``.  A-Z are folded; ``component_id`` is the
    smallest id that links reach.  Texts without words are linked with
    nothing.  Rows with one id count as one document: what one links to, all
    do.  Rows without an id take no part and have no component.
    """
    texts = documents.select("doc_id", "text")
    signed = stored(texts.select("doc_id", _sign(size, percent, count_ngrams(texts, size))("text").alias("s")).select("doc_id", "s.*"))
    classes = signed.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    entries = classes.select("node", "n", F.posexplode("prefix").alias("pos", "gram"))
    entry = F.struct("node", "n", "pos")
    own = Window.partitionBy("gram").orderBy("pos", "n", "node")
    shared = stored(entries.select("gram", entry.alias("x"), F.first(entry).over(own).alias("hub"), F.lead("node").over(own).alias("next"))
                    .where("next is not null or x != hub").drop("next"))

    def pair(a: str, b: str) -> list[Column]:
        return [F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")]

    tried = stored(shared.where((F.col("x.node") != F.col("hub.node")) & _fits(percent, "x", "hub")).select(*pair("x", "hub")).distinct())
    same_id = signed.where("same is not null and doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("a")).join(
        signed.where("same is not null and doc_id is not null").select("same", F.col("doc_id").alias("b")), "same").where("a != b").select("a", "b")
    links = _verified(tried, texts, size, percent)
    components = stored(connected_components(links))

    placed = shared.select("gram", "x").join(components.withColumnRenamed("node", "id"), F.col("x.node") == F.col("id"), "left").select(
        "gram", "x", F.coalesce("component", "x.node").alias("component"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    placed = stored(placed.join(mixed, "gram"))
    others = placed.toDF("gram", "y", "other")
    rest = placed.join(others, "gram").where((F.col("component") < F.col("other")) & _fits(percent, "x", "y")).select(*pair("x", "y")).distinct()
    more = _verified(stored(rest.join(tried, ["a", "b"], "left_anti")), texts, size, percent)
    final = connected_components(links.union(more).union(same_id))
    return signed.join(final, signed["doc_id"] == final["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Documents without near-duplicates: of each class, the one with the smallest id stays.

    Rows without an id stay; of rows that repeat an id and a text one stays.
    """
    first = similar_texts(documents, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(
        documents.where("doc_id is null")).select(documents.columns)
