"""Ranked search: every score and rank equals a plain count over all documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from podlens.llm import lexical_search
from podlens.llm.lexical_search import search
from tests.llm.brute import ITEM_WORD, fold

DOCUMENTS = "doc_id bigint, text string, score int, `class` string"


def ranked(documents, items, k):
    """(item, rank, document, score), each document scored for each item."""
    bags = [(key, Counter(ITEM_WORD.findall(fold(text)))) for key, text in documents]
    total, length = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    out = []
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 100 - 25 + 25 * sum(bag.values()) * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * m))
                        for term in ITEM_WORD.findall(fold(text)) if bag[term])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up(seed=5):
    """Invented texts: many copies, equal bags in another order, long, empty and null ones."""
    rnd = random.Random(seed)
    words = [f"t{i}" for i in range(60)] + ["Été", "日本", "A-b"]
    texts = [None, "", "!!", "t1", "T1 t1", "t1 " * 3000]
    texts += [" ".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(150)]
    texts += ["t3 t4 t5"] * 30 + ["t5, T4\nt3"] * 30
    documents = [(3 * i % 1009, text) for i, text in enumerate(texts)]
    items = [(f"q{i}", " ".join(rnd.choices(words + ["never"], k=rnd.randint(1, 12)))) for i in range(15)]
    return documents, items + [("q97", "t3 t4 t3"), ("q98", "..."), ("q99", None)]


@pytest.mark.parametrize("k, cells, terms", [(20, 4_000_000, 1_000_000), (3, 50, 60)])
def test_equals_a_plain_ranking(spark, monkeypatch, k, cells, terms):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", terms)
    documents, items = made_up()
    rows = spark.createDataFrame([(key, text, 1, "x") for key, text in documents], DOCUMENTS)
    found = search(rows, spark.createDataFrame(items + items[:2], "item_id string, text string"), k)
    assert sorted(map(tuple, found.collect())) == ranked(documents, items, k)


def test_rows_without_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b", 1, None), (4, "a c", 1, None), (4, "a a", 1, None)], DOCUMENTS)
    items = spark.createDataFrame([(7, "c"), (7, "a"), (None, "a")], "item_id int, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search(documents, items).orderBy("rank").collect()] == [(7, 1, 4), (7, 2, 4)]
    assert search(documents.limit(0), items).collect() == []
    assert search(documents, items.limit(0)).collect() == []
