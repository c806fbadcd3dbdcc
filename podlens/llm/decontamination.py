"""Find and remove passages of benchmark items in training documents.

Words are letters and digits with A-Z in lower case; every non-ASCII character
counts as a letter.  A window is ``window`` consecutive words of one item; an
item with fewer words is one window.  A document word is hit when any
occurrence of a window covers it.

The items go into one generalised suffix automaton, which tracks the longest
match ending at each word.  A word that no item has resets every match, so
only runs of known words long enough to hold a window are streamed through it;
numpy finds those runs.  One automaton holds ``SHARD_CHARACTERS`` of item text
at most, so what is sent to the executors is bounded; more items make more
automata, and the documents pass them one after another.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.llm.automaton import SuffixAutomaton
from podlens.llm.tables import stored
from podlens.llm.words import Words, text_blocks

SHARD_CHARACTERS = 4_000_000

#: Everything in ASCII but digits and letters ends a word; A-Z are folded first.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("start_byte", pa.int32()), ("stop_byte", pa.int32())])
FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.int64()))])
FOUND_SQL = ("struct<n_words:bigint,spans:array<struct<start:int,stop:int,start_byte:int,stop_byte:int>>,"
             "items:array<bigint>>")


class ItemMatcher:
    """Finds the windows of a set of (item id, UTF-8 text) in word hashes."""

    def __init__(self, items: list[tuple[int, bytes]], window: int) -> None:
        words = Words([text for _, text in items], NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        self.vocabulary = np.unique(hashes)
        codes = np.searchsorted(self.vocabulary, hashes).tolist()
        sequences = [codes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.automaton = SuffixAutomaton()
        for sequence in sequences:
            self.automaton.add(sequence)
        self.shortest = min((min(len(s), window) for s in sequences if s), default=window)
        #: For each state, the windows it stands for: their length and the items that have them.
        self.windows: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for (item, _), sequence in zip(items, sequences, strict=True):
            size = min(len(sequence), window)
            for state, matched in self.automaton.matches(sequence):
                if size and matched >= size:
                    while self.automaton.length[self.automaton.link[state]] >= size:
                        state = self.automaton.link[state]
                    self.windows[state][size].add(item)
        self.endings: dict[int, list[tuple[int, set[int]]]] = {}

    def ending_at(self, state: int) -> list[tuple[int, set[int]]]:
        """Windows that end where a match in this state ends, longest first."""
        if state not in self.endings:
            found, at = [], state
            while at > 0:
                found += self.windows[at].items() if at in self.windows else ()
                at = self.automaton.link[at]
            self.endings[state] = sorted(found, key=lambda x: -x[0])
        return self.endings[state]

    def search(self, texts: list[bytes]) -> list[dict]:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        counts = np.diff(words.first)
        out = [{"n_words": n, "spans": [], "items": []} for n in counts.tolist()]
        if not len(self.vocabulary) or not len(words.starts):
            return out
        hashes, text = words.hashes(), words.text_of()
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == hashes
        breaks = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (text[1:] != text[:-1])]))
        stops = np.append(breaks[1:], len(known))
        for start, stop in zip(*(x[known[breaks] & (stops - breaks >= self.shortest)].tolist() for x in (breaks, stops)),
                               strict=True):
            spans, items = [], set()
            for at, (state, matched) in enumerate(self.automaton.matches(codes[start:stop].tolist()), start + 1):
                if matched >= self.shortest:
                    fitting = [x for x in self.ending_at(state) if x[0] <= matched]
                    if fitting:
                        first = at - fitting[0][0]
                        while spans and first <= spans[-1][1]:
                            first = min(first, spans.pop()[0])
                        spans.append((first, at))
                        items.update(*(x[1] for x in fitting))
            if spans:
                row, base, offset = out[text[start]], words.first[text[start]], words.text_starts[text[start]]
                row["items"] = sorted({*row["items"], *items})
                row["spans"] += [{"start": a - base, "stop": b - base, "start_byte": words.starts[a] - offset,
                                  "stop_byte": words.ends[b - 1] - offset} for a, b in spans]
        return out


def _find(matcher: ItemMatcher) -> Column:
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([row for block in text_blocks(texts) for row in matcher.search(block)], FOUND)

    return F.arrow_udf(find, FOUND_SQL).asNondeterministic()


def find_item_passages(documents: DataFrame, items: DataFrame, window: int = 10, found: str = "found") -> DataFrame:
    """Documents with a column ``found`` (or another name): ``n_words``, hit ``spans`` and the ``items`` they come from.

    ``documents`` needs ``text``; ``items`` needs ``item_id`` and ``text``.
    Spans of one item set don't overlap and are in text order, as word numbers
    and as byte offsets in UTF-8.  Null texts have no words; items without an
    id are ignored.  An input column of that name is replaced.
    """
    named = items.where("item_id is not null and text is not null").select("item_id", "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // SHARD_CHARACTERS) or 1
    rows = documents
    for k in range(shards):
        shard = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == k).collect()
        matcher = ItemMatcher(sorted({(r.item_id, r.text.encode()) for r in shard}), window)
        if k == 0:
            rows = rows.withColumn(found, _find(matcher)("text"))
            continue
        more = _find(matcher)("text")
        rows = stored(rows).withColumn("__more", more).withColumn(found, F.struct(
            F.col(f"{found}.n_words").alias("n_words"), F.concat(f"{found}.spans", "__more.spans").alias("spans"),
            F.array_union(f"{found}.items", "__more.items").alias("items"))).drop("__more")
    return rows


def hit_words(found: str = "found") -> Column:
    """Number of words inside the spans of a match column; spans of several item sets may overlap."""
    covered = F.aggregate(
        F.array_sort(f"{found}.spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct((seen["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], seen["end"]))).alias("n"),
                                 F.greatest(seen["end"], s["stop"]).alias("end")))
    return covered["n"].cast("bigint")


def _without_spans(found: str) -> Column:
    """``text`` without the bytes of its spans."""
    raw = F.encode("text", "UTF-8")

    def between(start: Column, stop: Column) -> Column:
        return F.substring(raw, start + 1, F.greatest(F.lit(0), stop - start))

    def cut(done: Column, span: Column) -> Column:
        return F.struct(F.concat(done["kept"], between(done["at"], span["start_byte"])).alias("kept"),
                        F.greatest(done["at"], span["stop_byte"]).alias("at"))

    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(F.array_sort(f"{found}.spans"), start, cut,
                       lambda done: F.decode(F.concat(done["kept"], between(done["at"], F.octet_length(raw))), "UTF-8"))


def decontaminate(documents: DataFrame, items: DataFrame, window: int = 10, most_hit: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, with their own columns.

    Hit spans are cut out of the text.  A document goes when more than
    ``most_hit`` of its words are hit; documents without hits stay as they
    are, null and empty texts among them.  Repeated rows are judged alike.
    """
    rows = find_item_passages(documents, items, window, "__found").withColumn("__hit", hit_words("__found"))
    rows = rows.where(F.col("__hit") <= most_hit * F.col("__found.n_words"))
    return rows.withColumn("text", F.when(F.col("__hit") > 0, _without_spans("__found")).otherwise(F.col("text"))).select(documents.columns)
