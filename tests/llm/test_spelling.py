"""Spelling variants: every count, form and root equals a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from podlens.llm.spelling import count_words, spelling_variants


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts, ratio):
    forms, out = {}, []
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if others and -others[0][0] >= ratio * n:
            forms[word] = others[0][1]
        out.append((word, n, len(others)))
    rows = []
    for word, n, count in out:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, n, count, form, counts.get(form), root))
    return sorted(rows)


@pytest.mark.parametrize("alphabet, size, longest, ratio", [("ab", 200, 6, 2), ("aé日b", 400, 5, 3), ("abcdefgh", 1500, 4, 10)])
def test_equals_a_comparison_of_all_words(spark, alphabet, size, longest, ratio):
    rnd = random.Random(size)
    words = {"".join(rnd.choices(alphabet, k=rnd.randint(1, longest))) for _ in range(size)}
    counts = {word: int(10 ** rnd.uniform(0, 4)) for word in words}
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # groups then go on in the next batch
    try:
        found = spelling_variants(rows, ratio).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == grouped(counts, ratio)


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Straße STRAßE straße42Émile", "émile\nÉmile ×÷ō", "Émile " * 5000]
    rows = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    found = {r.word: r.n for r in count_words(rows, least_length=3, least_count=2).collect()}
    assert found == Counter({"straße": 3, "Émile": 5002})
    assert spelling_variants(count_words(rows.limit(0))).collect() == []
