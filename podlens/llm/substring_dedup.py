"""Remove passages that an earlier document already holds.

A window is ``min_words`` consecutive words of one document.  Every word
covered by a window that also occurs in a document with a smaller id is
removed; windows are judged on the input, not on what is left of it.

Suffix automata of reference passages find the matches, and documents are
streamed through them.  No automaton of a whole corpus fits a machine, and
sending every document to every part of one would cost the square of the
corpus, so the reference is cut into shards that only the documents concerned
reach.  Each window is filed under its anchor, the word sequence of
``ANCHOR_WORDS`` with the smallest hash in it: equal windows have equal
anchors.  Anchors found in one document only are dropped.  What remains is
sorted by anchor and document, and each anchor's automaton grows document by
document, so that it always holds exactly the smaller ids.

An anchor shared by more than ``SHARD_PASSAGES`` passages would make one task
too large.  Its windows are instead counted one by one under their digests,
which Spark aggregates before the shuffle; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.llm.automaton import SuffixAutomaton
from podlens.llm.tables import stored
from podlens.llm.words import Words, list_column, sequence_hashes, text_blocks

ANCHOR_WORDS = 10
SHARD_PASSAGES = 2000
LAST_ID = 2**63 - 1

RUNS = "array<struct<anchor:bigint,start:int,stop:int>>"
PASSAGES = "array<struct<anchor:bigint,start:int,passage:string>>"
WINDOWS = "array<struct<digest:binary,start:int>>"
KEPT = "struct<n_words:bigint,n_removed:bigint,kept_text:string>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of width consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span:]) if span < width else values


def _anchored_runs(min_words: int) -> Column:
    """Per text, the runs of consecutive windows that share an anchor."""
    anchor_words = min(ANCHOR_WORDS, min_words)

    def runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
        for column in columns:
            parts = [pa.array([], pa.list_(kind))]
            for block in text_blocks(column):
                words = Words(block)
                n = len(words.starts) - min_words + 1
                if n <= 0:
                    parts.append(list_column(pa.array([], kind), np.zeros(len(block), int)))
                    continue
                anchors = _smallest(sequence_hashes(words.hashes(), anchor_words), min_words - anchor_words + 1)
                text = words.text_of()
                at = np.flatnonzero(text[:n] == text[min_words - 1:])
                anchors = anchors[at]
                changes = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
                heads = np.flatnonzero(np.concatenate([[True], changes])) if len(at) else at
                tails = np.concatenate([heads[1:], [len(at)]])[: len(heads)] - 1
                owner = text[at[heads]]
                fields = (anchors[heads].view(np.int64), at[heads] - words.first[owner], at[tails] - words.first[owner])
                rows = pa.StructArray.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(fields, kind, strict=True)], fields=list(kind))
                parts.append(list_column(rows, np.bincount(owner, minlength=len(block))))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(runs, RUNS).asNondeterministic()


def _passages(min_words: int) -> Column:
    """The text of each run of windows."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.large_binary()), runs, strict=True):
            words = text.as_py().split()
            out.append([{"anchor": r["anchor"], "start": r["start"],
                         "passage": b" ".join(words[r["start"]: r["stop"] + min_words]).decode()} for r in found.as_py()])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("passage", pa.string())])))

    return F.arrow_udf(cut, PASSAGES).asNondeterministic()


def _window_digests(min_words: int) -> Column:
    """A 128-bit digest of each window of a passage."""

    def digests(passages: pa.Array) -> pa.Array:
        out = []
        for passage in passages.cast(pa.large_binary()):
            words = passage.as_py().split(b" ")
            out.append([{"digest": hashlib.blake2b(b" ".join(words[i: i + min_words]), digest_size=16).digest(), "start": i}
                        for i in range(len(words) - min_words + 1)])
        return pa.array(out, pa.list_(pa.struct([("digest", pa.binary()), ("start", pa.int32())])))

    return F.arrow_udf(digests, WINDOWS).asNondeterministic()


class _Shard:
    """The passages of one anchor, from documents with smaller ids than the current one."""

    def __init__(self, min_words: int) -> None:
        self.min_words = min_words
        self.automaton = SuffixAutomaton()
        self.known: set[str] = set()
        self.waiting: list[str] = []
        self.unbuilt: list[str] = []

    def next_document(self) -> None:
        fresh = set(self.waiting) - self.known
        self.known |= fresh
        self.unbuilt += sorted(fresh)
        self.waiting = []

    def repeated(self, passage: str) -> list[tuple[int, int]]:
        """Word ranges of the passage that windows of smaller ids cover."""
        self.waiting.append(passage)
        if not self.known:
            return []
        words = passage.split(" ")
        if passage in self.known:
            return [(0, len(words))]
        for earlier in self.unbuilt:
            self.automaton.add(earlier.split(" "))
        self.unbuilt = []
        ranges: list[tuple[int, int]] = []
        for at, (_, matched) in enumerate(self.automaton.matches(words), 1):
            if matched >= self.min_words:
                start = at - self.min_words
                if ranges and start <= ranges[-1][1]:
                    start = ranges.pop()[0]
                ranges.append((start, at))
        return ranges


def _match_shards(min_words: int):
    """Stream passages sorted by anchor and document through one automaton for each anchor."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, anchor, document = _Shard(min_words), None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["anchor"] != anchor:
                    shard, anchor, document = _Shard(min_words), row["anchor"], row["doc"]
                elif row["doc"] != document:
                    shard.next_document()
                    document = row["doc"]
                found += [(row["doc"], row["version"], row["start"] + a, row["start"] + b)
                          for a, b in shard.repeated(row["passage"])]
            columns = zip(*found, strict=True) if found else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                             ["doc", "version", "start", "stop"])

    return match


def _keep_rest() -> Column:
    """Counts of all and of removed words, and the other words joined by one space."""

    def keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.large_binary()), ranges, strict=True):
            words = (text.as_py() or b"").split()
            kept, at = [], 0
            for r in sorted((r["start"], r["stop"]) for r in found.as_py() or ()):
                kept += words[at: r[0]]
                at = max(at, r[1])
            kept += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    return F.arrow_udf(keep, KEPT).asNondeterministic()


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Each document's text without passages that smaller ids already hold.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.
    A null text has no words.  Rows with one id never remove each other's
    words.  Rows without an id come after all others, and remove nothing.
    """
    docs = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
                            F.xxhash64("text").alias("version"))
    runs = docs.select("doc", "version", F.explode(_anchored_runs(min_words)("text")).alias("run")).select(
        "doc", "version", "run.*")
    shared = runs.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n")).where(
        "low < high").select("anchor", (F.col("n") > SHARD_PASSAGES).alias("hot"))
    run = F.struct("anchor", "start", "stop")
    wanted = stored(runs.join(shared, "anchor").groupBy("doc", "version").agg(
        F.collect_set(F.when(~F.col("hot"), run)).alias("runs"), F.collect_set(F.when(F.col("hot"), run)).alias("hot_runs")))

    def passages(column: str) -> DataFrame:
        chosen = wanted.where(F.size(column) > 0).select("doc", "version", F.col(column).alias("runs"))
        return docs.select("doc", "version", "text").join(chosen, ["doc", "version"]).select(
            "doc", "version", F.explode(_passages(min_words)("text", "runs")).alias("p")).select("doc", "version", "p.*")

    matched = passages("runs").repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(
        _match_shards(min_words), "doc bigint, version bigint, start int, stop int")
    windows = stored(passages("hot_runs").select(
        "doc", "version", "start", F.explode(_window_digests(min_words)("passage")).alias("w")).select(
        "doc", "version", (F.col("start") + F.col("w.start")).alias("start"), "w.digest"))
    firsts = windows.groupBy("digest").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    counted = windows.join(firsts, "digest").where("doc > low").select(
        "doc", "version", "start", (F.col("start") + min_words).alias("stop"))
    removed = matched.unionByName(counted).groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "stop")).alias("removed"))
    return docs.join(removed, ["doc", "version"], "left").select(
        "doc_id", _keep_rest()("text", "removed").alias("kept")).select("doc_id", "kept.*")
