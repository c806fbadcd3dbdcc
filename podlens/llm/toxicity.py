"""Score texts for toxicity with a small convolutional network, trained in numpy.

Each word is the sum of two hashed embeddings, of the whole word and of its
first four bytes, so that inflected forms share what is learnt.  Filters over
one, two and three consecutive words are max-pooled over the whole text: one
insult in a long text counts as much as in a short one.  For scoring, the
embeddings and filters are multiplied out once into a table with a row for
each hash, and a text costs two look-ups and a few sums a word.

The network learns from ``LABELLED_ROWS`` labelled documents at most, chosen
by a hash of their id.  A quarter of them is kept apart to calibrate, for each
language, the score from which a text counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.llm.decontamination import NOT_ALPHANUMERIC
from podlens.llm.words import Words, list_column, text_blocks

LABELLED_ROWS = 8_000
BUCKETS = 1 << 15
PREFIX_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
DEFAULT_THRESHOLD = 0.3
#: Empty places after each text, so that the widest filter fits everywhere.  A text without words has one more.
PADDING = max(WIDTHS) - 1


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows for each word, and where each text starts; BUCKETS is an empty place."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    starts = np.concatenate([[0], np.cumsum(np.maximum(np.diff(words.first), 1) + PADDING)])
    codes = np.full((starts[-1], 2), BUCKETS, np.int32)
    at = np.arange(len(words.starts)) + (starts - words.first)[words.text_of()]
    codes[at, 0] = words.hashes() % np.uint64(BUCKETS)
    codes[at, 1] = words.hashes(PREFIX_BYTES) % np.uint64(BUCKETS)
    return codes, starts[:-1]


def _columns() -> Iterator[tuple[int, int, int]]:
    """Width, place in the filter and column block of each part of the folded table."""
    yield from ((width, place, block) for block, (width, place) in enumerate((w, p) for w in WIDTHS for p in range(w)))


@dataclass
class Network:
    embeddings: np.ndarray
    filters: np.ndarray  # (parts of all widths, DIMENSIONS, FILTERS)
    offsets: np.ndarray  # (widths, FILTERS)
    weights: np.ndarray  # (widths * FILTERS)
    bias: np.ndarray

    def fold(self) -> np.ndarray:
        """What each embedding row adds to each filter at each place."""
        return np.concatenate([self.embeddings @ part for part in self.filters], axis=1).astype(np.float32)


def pooled(folded: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Filter outputs at each word, and their highest for each text."""
    parts = folded[codes[:, 0]]
    parts += folded[codes[:, 1]]
    n = len(codes) - PADDING
    outputs = {width: np.zeros((n, FILTERS), np.float32) for width in WIDTHS}
    for width, place, block in _columns():
        outputs[width] += parts[place: place + n, block * FILTERS: (block + 1) * FILTERS]
    for output in outputs.values():  # from the places after a text, filters would reach into the next one
        output[(starts[1:, None] - 1 - np.arange(PADDING)).ravel()] = -np.inf
    return list(outputs.values()), np.concatenate([np.maximum.reduceat(o, starts) for o in outputs.values()], axis=1)


def score_texts(network: Network, folded: np.ndarray, texts: list[bytes]) -> np.ndarray:
    _, highest = pooled(folded, *word_codes(texts))
    logits = np.maximum(highest + network.offsets.ravel(), 0) @ network.weights + network.bias
    return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))


def train(codes: list[np.ndarray], toxic: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.1,
          seed: int = 7) -> Network:
    """Adagrad on the logistic loss; only the place of each text's maximum gets a gradient."""
    random = np.random.default_rng(seed)
    parts = sum(WIDTHS)
    network = Network(random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)), random.normal(0, 0.5, (parts, DIMENSIONS, FILTERS)),
                      np.zeros((len(WIDTHS), FILTERS)), random.normal(0.3, 0.1, len(WIDTHS) * FILTERS), np.zeros(1))
    network.embeddings[BUCKETS] = 0
    if not 0 < toxic.sum() < len(toxic):
        network.weights[:] = 0
        network.bias[:] = 5.0 if len(toxic) and toxic.all() else -5.0
        return network
    squares = {name: np.full_like(value, 1e-3) for name, value in vars(network).items()}

    def step(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += gradient**2
        vars(network)[name][rows] -= rate * gradient / np.sqrt(squares[name][rows])

    for _ in range(epochs):
        order = random.permutation(len(codes))
        for begin in range(0, len(order), batch):
            chosen = order[begin: begin + batch]
            joined = np.concatenate([codes[i] for i in chosen])
            starts = np.concatenate([[0], np.cumsum([len(codes[i]) for i in chosen])[:-1]])
            used, local = np.unique(joined, return_inverse=True)
            own = Network(network.embeddings[used], network.filters, network.offsets, network.weights, network.bias)
            outputs, highest = pooled(own.fold(), local.reshape(joined.shape), starts)
            active = highest + network.offsets.ravel()
            logits = np.maximum(active, 0) @ network.weights + network.bias
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[chosen]) / len(chosen)
            back = (error[:, None] * network.weights) * (active > 0)
            filters, touched, pulls = np.zeros_like(network.filters), [], []
            text = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(joined) - PADDING)))
            for k, output in enumerate(outputs):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                at, column = np.nonzero(output == highest[text, columns])
                _, first = np.unique(text[at] * FILTERS + column, return_index=True)
                at, column = at[first], column[first]
                pull = back[text[at], k * FILTERS + column]
                for width, place, block in _columns():
                    if width == WIDTHS[k]:
                        rows = joined[at + place]
                        np.add.at(filters[block].T, column, pull[:, None] * network.embeddings[rows].sum(axis=1))
                        touched.append(rows.ravel())
                        pulls.append(np.repeat(pull[:, None] * network.filters[block].T[column], 2, axis=0))
            rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            gradient = np.zeros((len(rows), DIMENSIONS))
            np.add.at(gradient, inverse, np.concatenate(pulls))
            gradient[rows == BUCKETS] = 0
            step("weights", np.maximum(active, 0).T @ error)
            step("bias", error.sum(keepdims=True))
            step("offsets", back.sum(axis=0).reshape(network.offsets.shape))
            step("filters", filters)
            step("embeddings", gradient, rows)
    return network


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Halfway between the two scores that separate the labels with the highest F1."""
    if not 0 < toxic.sum() < len(toxic):
        return DEFAULT_THRESHOLD
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    k = int(np.argmax(f1))
    below = scores[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((scores[order[k]] + below) / 2)


@dataclass
class ToxicityModel:
    network: Network
    thresholds: dict[str, float]


def _codes() -> Column:
    def codes(texts: pa.Array) -> pa.Array:
        rows = [pa.array([], pa.list_(pa.int32()))]
        for block in text_blocks(texts):
            found, starts = word_codes(block)
            rows.append(list_column(pa.array(found.ravel()), 2 * np.diff(np.append(starts, len(found)))))
        return pa.concat_arrays(rows)

    return F.arrow_udf(codes, "array<int>").asNondeterministic()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents`` (``doc_id``, ``text``, ``lang``)."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    rows = documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", "lang", _codes()("text").alias("codes")).toPandas().sort_values("doc_id", kind="stable")
    codes = [np.asarray(c, np.int32).reshape(-1, 2) for c in rows["codes"]]
    toxic = rows["toxic"].to_numpy(float)
    apart = np.arange(len(codes)) % 4 == 3
    network = train([c for c, a in zip(codes, apart, strict=True) if not a], toxic[~apart])
    folded, thresholds = network.fold(), {}
    scores = np.array([_score(network, folded, c) for c in codes])
    for language in rows["lang"].dropna().unique():
        own = apart & (rows["lang"] == language).to_numpy()
        thresholds[language] = best_threshold(scores[own], toxic[own])
    return ToxicityModel(network, thresholds)


def _score(network: Network, folded: np.ndarray, codes: np.ndarray) -> float:
    _, highest = pooled(folded, codes, np.array([0]))
    logit = np.maximum(highest[0] + network.offsets.ravel(), 0) @ network.weights + network.bias[0]
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """``double`` from 0 to 1; a null text scores as an empty one."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folded = model.network.fold()
        for texts in columns:
            yield pa.array(np.concatenate([np.empty(0), *(score_texts(model.network, folded, b) for b in text_blocks(texts))]))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def language_threshold(lang: Column | str, model: ToxicityModel) -> Column:
    """The calibrated threshold of a language, or the default for one without labels."""
    pairs = [F.lit(x) for item in sorted(model.thresholds.items()) for x in item]
    known = F.try_element_at(F.create_map(*pairs), F.coalesce(lang, F.lit(""))) if pairs else F.lit(None).cast("double")
    return F.coalesce(known, F.lit(DEFAULT_THRESHOLD))
