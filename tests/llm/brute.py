"""Plain versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def keep_first_passages(rows, size):
    """(id, words, removed, kept text) of each (id, text)."""
    first = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - size + 1):
            window = tuple(words[at: at + size])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            if first[tuple(words[at: at + size])] < key:
                gone[at: at + size] = [True] * size
        out.append((key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return sorted(out)


def item_hits(rows, items, size):
    """(id, words, hit words, item ids) of each (id, text)."""
    windows = defaultdict(set)
    for item, text in items:
        words = ITEM_WORD.findall(fold(text))
        n = min(size, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at: at + n])].add(item)
    out = []
    for key, text in rows:
        words = ITEM_WORD.findall(fold(text))
        hit, found = [False] * len(words), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if own := windows.get(tuple(words[at: at + n])):
                    found |= own
                    hit[at: at + n] = [True] * n
        out.append((key, len(words), sum(hit), sorted(found)))
    return sorted(out)


def components(rows, size, percent):
    """(id, set size, smallest id that links reach) of each (id, text)."""
    sets, holders = {}, defaultdict(list)
    for key, text in rows:
        words = WORD.findall(fold(text))
        short = {tuple(words)} if words else set()
        sets[key] = {tuple(words[i: i + size]) for i in range(len(words) - size + 1)} or short
    root = {key: key for key in sets}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for key in sorted(sets):
        for other, shared in Counter(o for gram in sets[key] for o in holders[gram]).items():
            if 100 * shared >= percent * (len(sets[key]) + len(sets[other]) - shared):
                low, high = sorted((top(key), top(other)))
                root[high] = low
        for gram in sets[key]:
            holders[gram].append(key)
    return sorted((key, len(sets[key]), top(key)) for key in sets)


def rule_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated 5-word windows."""
    words, seen, lines = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    places = defaultdict(list)
    for at in range(len(words) - 4):
        places[tuple(words[at: at + 5])].append(at)
    repeated = {i for own in places.values() if len(own) > 1 for at in own for i in range(at, at + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated)
