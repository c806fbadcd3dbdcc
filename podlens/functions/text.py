"""Column expressions for keys, text cleaning and pattern extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a NULL value hashes to inside a surrogate key, so that NULL and an
# empty string give different keys.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex md5 of the values as text joined by '-' (NULL as a sentinel)."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing whitespace of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def extract_or_null(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First capture of ``pattern``; NULL when nothing matches.

    Every pattern used here needs at least one character in its capture, so an
    empty result can only mean "no match".
    """
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def slug(c: str | Column) -> Column:
    """Lower-case title with each space replaced by '_' (no trimming)."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))


# Fixed lexicon for description sentiment: each word counts once when it
# occurs anywhere in the lower-cased text as a substring.
POSITIVE_WORDS = ("amazing", "great", "excellent", "fantastic", "awesome", "best")
NEGATIVE_WORDS = ("bad", "terrible", "awful", "worst", "horrible", "disappointing")


def lexicon_hits(c: str | Column, words: tuple[str, ...]) -> Column:
    """How many of ``words`` occur in the lower-cased text (NULL text is '')."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    total = F.lit(0)
    for word in words:
        total = total + F.contains(text, F.lit(word)).cast("int")
    return total


def lexicon_score(c: str | Column) -> Column:
    """Positive hits over all hits, 0.5 when the text has none."""
    pos = lexicon_hits(c, POSITIVE_WORDS)
    neg = lexicon_hits(c, NEGATIVE_WORDS)
    return F.when(pos + neg == 0, F.lit(0.5)).otherwise(
        pos.cast("double") / (pos + neg).cast("double"))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(r"\S+"))
