"""Data-quality checks: each returns violating rows, or counts them in bulk.

A check passes when it finds no rows.  NULL values pass every check except
``not_null``.  ``failure_counts`` evaluates many checks of one table with as
few passes as possible: all row-level checks (not-null, accepted values,
ranges) are fused into a single aggregate, and each uniqueness or
relationship check adds one aggregate or anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL value appears on several rows (all of them)."""
    dupes = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return df.join(dupes.select(col), col, "left_semi")


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent."""
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


@dataclass
class Check:
    """One declared test: rule, column and its arguments."""

    rule: str
    column: str
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    parent: DataFrame | None = field(default=None, repr=False)
    parent_field: str | None = None

    def name(self, table: str) -> str:
        return f"{self.rule}:{table}.{self.column}"


def _row_violation(check: Check) -> Column | None:
    c = F.col(check.column)
    if check.rule == "not_null":
        return c.isNull()
    if check.rule == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.rule == "between":
        return c.isNotNull() & ~c.between(check.lo, check.hi)
    return None


def failure_counts(table: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """(test, failing_rows) for every check of one table."""
    fused = [(ch, _row_violation(ch)) for ch in checks]
    row_level = [(ch, v) for ch, v in fused if v is not None]
    parts: list[DataFrame] = []
    if row_level:
        agg = df.agg(*[F.count_if(v).alias(f"c{i}") for i, (_, v) in enumerate(row_level)])
        stack = ", ".join(f"'{ch.name(table)}', c{i}" for i, (ch, _) in enumerate(row_level))
        parts.append(agg.selectExpr(f"stack({len(row_level)}, {stack}) AS (test, failing_rows)"))
    for ch, v in fused:
        if v is not None:
            continue
        if ch.rule == "unique":
            counts = df.where(F.col(ch.column).isNotNull()).groupBy(ch.column).count()
            failing = counts.where(F.col("count") > 1).agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failing_rows"))
        elif ch.rule == "relationships":
            failing = relationships(df, ch.column, ch.parent, ch.parent_field).agg(
                F.count(F.lit(1)).alias("failing_rows"))
        else:
            raise ValueError(f"unknown rule {ch.rule}")
        parts.append(failing.select(F.lit(ch.name(table)).alias("test"), "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test", F.col("failing_rows").cast("long"))


def null_profile(table: str, df: DataFrame, max_null_fraction: float = 0.05,
                 min_rows: int = 100) -> DataFrame:
    """Per column: total rows, NULL rows, NULL share and whether it passes the limits."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("_total", f"stack({len(cols)}, {stack}) AS (column_name, null_rows)")
    fraction = F.try_divide(F.col("null_rows").cast("double"), F.col("_total").cast("double"))
    return long.select(
        F.lit(table).alias("table_name"), "column_name",
        F.col("_total").cast("long").alias("total_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        fraction.alias("null_fraction"),
        (F.coalesce(fraction <= max_null_fraction, F.lit(False))
         & (F.col("_total") >= min_rows)).alias("passes"))
