"""Source mixing: targets, exact word counts, spread of the schedule, odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from podlens.llm.mixing import mix_sources, sized_documents, source_targets, words_taken
from tests.llm.brute import WORD

SCHEMA = "doc_id bigint, source string, text string, slot string, place int"


def made_up():
    """A large source, small ones that run out, an empty one, a null one, repeated rows."""
    rows = [(i, "big", " ".join(["w"] * (i % 37 + 1)), "x", 1) for i in range(600)]
    rows += [(1000 + i, "small", "a b\tc", None, None) for i in range(20)]
    rows += [(2000 + i, "Été", "one two " * 40, None, None) for i in range(10)]
    rows += [(3000, "empty", "", None, None), (3001, "empty", None, None, None)]
    return rows + [(4000 + i, None, "x " * 90, None, None) for i in range(9)] + [rows[5]] * 3 + [(None, "big", "a b", None, None)] * 2


def shared_out(sizes, weights, passes):
    """Targets by sharing the excess again until no source is above its most."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        above = [s for s in open_ if share[s] > passes * sizes[s]]
        if not above:
            return full | share
        full |= {s: passes * sizes[s] for s in above}
        left = sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("weights, passes", [((1, 2, 3), 3), ((5, 1), 2), ((1,), 1)])
def test_sources_reach_their_targets(spark, weights, passes):
    rows = made_up()
    sizes = defaultdict(int)
    for _, source, text, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    found = words_taken(spark.createDataFrame(rows, SCHEMA), weights, passes, block_words=50).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((k, len(WORD.findall(t or ""))) for k, _, t, *_ in rows)
    targets, taken = shared_out(sizes, weights, passes), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= passes * r["size"]
        taken[r.source] += r.taken
    assert {s: pytest.approx(n, abs=0.51) for s, n in targets.items()} == taken


def test_schedule_is_spread_and_repeatable(spark):
    documents = spark.createDataFrame(made_up(), SCHEMA)

    def run(rows):
        sized = sized_documents(rows)
        return mix_sources(sized, source_targets(sized), block_words=50).where("slot is not null and words > 0")

    pieces = run(documents).collect()
    assert Counter(pieces) == Counter(run(documents.repartition(5, "text")).collect())
    last, total = max(r.slot for r in pieces), Counter()
    early = Counter()
    for r in pieces:
        total[r.source] += r.words
        early[r.source] += r.words * (r.slot <= last // 2)
    for source, words in total.items():
        assert abs(early[source] - words / 2) <= 150, source
    assert all(r.start + r.words <= r["size"] for r in pieces)


def test_empty_table(spark):
    assert words_taken(spark.createDataFrame([], SCHEMA)).collect() == []


def test_word_pattern_is_that_of_the_other_operators(spark):
    text = "a\x0bb\x0cc\xa0d  e\n"
    row = sized_documents(spark.createDataFrame([(1, "s", text, None, None)], SCHEMA)).first()
    assert row["size"] == len(re.findall(WORD, text)) == 4
