"""Quality rules: counts over each text, and gradient-boosted trees that judge them.

The trees learn from labelled documents (quality 1 or 0), at most
``LABELLED_ROWS`` of them, chosen by a hash of their id.  More symbols,
capitals, exclamation marks or repetition can never raise a text's score:
those features carry monotonic constraints.  A fitted forest is a set of flat
numpy node arrays, so scoring a block of texts is a few array lookups for each
level of each tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.llm.words import MULTIPLIER, Words, mix, sequence_hashes, text_blocks

LABELLED_ROWS = 20_000
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_digits",
          "n_stops", "n_lines")
#: Features of the trees, and whether the score may only fall as they rise (-1) or is free (0).
FEATURES = {"log_words": 0, "mean_word_length": 0, "symbols_per_word": -1, "marks_per_word": -1, "capital_share": -1,
            "digit_share": 0, "stops_per_word": 0, "duplicate_line_share": -1, "repeat_share": -1}
COUNTS_SQL = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ",score:double>"


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS, MARKS, DIGITS, STOPS = map(_bytes, ("#*$%&|<>", "!?", "0123456789", ".,;:"))
CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: UTF-8 bytes that continue a character.
CONTINUED = np.arange(256) & 0xC0 == 0x80


def count_texts(texts: list[bytes]) -> np.ndarray:
    """The COUNTS of each text, one row each."""
    words = Words(texts)
    text, hashes, n = words.text_of(), words.hashes(), len(texts)
    parts = words.text_starts[:-1]

    def total(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[words.data], parts, dtype=np.int64)

    lengths = np.cumsum(np.concatenate([[0], ~CONTINUED[words.data]]))
    word_chars = np.bincount(text, lengths[words.ends] - lengths[words.starts], n)
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    repeated = np.zeros(len(hashes) + 1, np.int64)
    grams = sequence_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(text[: len(grams)] == text[REPEAT_WINDOW - 1:]) if len(grams) else np.empty(0, int)
    keys = mix(grams[at] + text[at].astype(np.uint64) * MULTIPLIER)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    np.add.at(repeated, twice, 1)
    np.add.at(repeated, twice + REPEAT_WINDOW, -1)
    covered = np.cumsum(repeated[:-1]) > 0
    return np.column_stack([
        np.diff(words.first), word_chars, total(SYMBOLS), [len(x) - len(set(x)) for x in lines],
        np.bincount(text, covered, n), total(MARKS), total(CAPITALS), total(DIGITS), total(STOPS), [len(x) for x in lines],
    ]).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, duplicates, repeats, marks, capitals, digits, stops, lines = counts.T.astype(float)
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / w, symbols / w, marks / w, capitals / c, digits / c, stops / w,
                            duplicates / np.maximum(lines, 1), repeats / w])


@dataclass
class Forest:
    """Trees of one depth as node arrays: node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row is of good quality."""
        total = np.full(len(rows), self.bias)
        each = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, good: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
               bins: int = 64, least_weight: float = 2.0) -> Forest:
    """Boosted trees for the logistic loss; without both labels, the score is the same for every row."""
    inner, share = 2**depth - 1, (good.sum() + 0.5) / (len(good) + 1) if len(good) else 0.99
    forest = Forest(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                    float(np.log(share / (1 - share))), depth)
    if not 0 < good.sum() < len(good):
        return forest
    directions = list(FEATURES.values())
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)]
    total = np.full(len(rows), forest.bias)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = good - chance, chance * (1 - chance)
        node, bounds = np.zeros(len(rows), int), {0: (-np.inf, np.inf)}
        for at in range(inner):
            own = np.flatnonzero(node == at)
            low, high = bounds[at]
            best, chosen, middle = 1e-6, None, 0.0
            for f, (cut, codes) in enumerate(zip(cuts, binned, strict=True)):
                if not len(own) or not len(cut):
                    continue
                g = np.cumsum(np.bincount(codes[own], slope[own], len(cut) + 1))
                h = np.cumsum(np.bincount(codes[own], weight[own], len(cut) + 1))
                left, right = (np.clip(a / (b + 1), low, high) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                gain = (2 * g[:-1] * left - (h[:-1] + 1) * left**2 + 2 * (g[-1] - g[:-1]) * right
                        - (h[-1] - h[:-1] + 1) * right**2 - g[-1] ** 2 / (h[-1] + 1))
                gain[(h[:-1] < least_weight) | (h[-1] - h[:-1] < least_weight) | (directions[f] * (right - left) < 0)] = 0
                if (k := int(np.argmax(gain))) is not None and gain[k] > best:
                    best, chosen, middle = gain[k], (f, k), (left[k] + right[k]) / 2
            falling = chosen is not None and directions[chosen[0]] < 0
            bounds[2 * at + 1] = (max(low, middle), high) if falling else (low, high)
            bounds[2 * at + 2] = (low, min(high, middle)) if falling else (low, high)
            if chosen is None:
                node[own] = 2 * at + 1
            else:
                f, k = chosen
                forest.feature[tree, at], forest.threshold[tree, at] = f, cuts[f][k]
                node[own] = 2 * at + 1 + (binned[f][own] > k)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        limits = np.array([bounds[inner + i] for i in range(inner + 1)])
        forest.leaf[tree] = rate * np.clip(g / (h + 1), limits[:, 0], limits[:, 1])
        total += forest.leaf[tree][leaf]
    return forest


def judge(text: Column | str, forest: Forest | None = None) -> Column:
    """The COUNTS of a text and its score; a null text has no words."""

    def run(texts: pa.Array) -> pa.Array:
        counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(count_texts, text_blocks(texts))])
        score = forest.score(features(counts)) if forest else np.ones(len(counts))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), pa.array(score)], [*COUNTS, "score"])

    return F.arrow_udf(run, COUNTS_SQL).asNondeterministic()(text)


def fit_quality(documents: DataFrame, labels: DataFrame) -> Forest:
    """Fit the trees on labelled documents; ``labels`` has ``doc_id`` and ``quality``."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", judge("text").alias("of")).select("doc_id", "quality", "of.*").toPandas().sort_values(
        ["doc_id", *COUNTS])
    return fit_forest(features(rows[list(COUNTS)].to_numpy(np.int64)), rows["quality"].to_numpy(float))


def apply_quality_rules(documents: DataFrame, forest: Forest, least_score: float = 0.5, rules: str = "rules") -> DataFrame:
    """Documents with a column ``rules`` (or another name): the COUNTS, ``score``, ``base_failed`` and ``kept``.

    The base rules reject texts of under 10 words, and texts with more than a
    fifth of their words in repeated 5-word windows.  The trees decide on the
    rest.  An input column of that name is replaced.
    """
    judged = F.col(rules)
    failed = (judged["n_words"] < 10) | (100 * judged["n_repeat_words"] > 20 * judged["n_words"])
    return documents.withColumn(rules, judge("text", forest)).withColumn(rules, judged.withField("base_failed", failed).withField(
        "kept", ~failed & (judged["score"] >= least_score)))
