"""Generic relational building blocks shared by the warehouse and reports.

They are thin compositions of DataFrame calls, chosen for how they behave at
scale:

* ``latest_per_key`` keeps the greatest packed row inside a ``groupBy``, so
  it runs as a partial (map-side) aggregate followed by a merge.  A key that holds a large
  share of all rows is collapsed before the shuffle instead of being sorted in
  one task, which a ``row_number`` window would do.
* ``top_n`` is ``orderBy().limit()``, which Spark plans as a
  ``TakeOrderedAndProject``: each partition keeps its own n best rows and only
  those reach the final merge.
* ``top_n_per_group`` is a ``row_number`` filter, which Spark plans with a
  window group limit so each group keeps only n rows before the window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ids that one task can hold in memory besides its own work, about 100 bytes each.
FEW_IDS = 3_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    The row is packed into one struct led by the ordering values and the
    greatest struct is kept, a single value per key in the aggregation
    buffer.  Rows that tie on ``order`` but differ elsewhere are decided by
    the rest of the row, so the choice never depends on how the input happened
    to be partitioned and a rerun gives the same table.  Columns that cannot
    be ordered (maps) are carried alongside with ``max_by``.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = [c for c in others if _orderable(df.schema[c].dataType)]
    extra = [c for c in others if c not in ordered]
    lead = [col.alias(f"_o{i}") for i, col in enumerate(_cols(order))]
    packed = F.struct(*lead, *[F.col(c) for c in ordered])
    aggs = [F.max(packed).alias("_row")]
    if extra:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in extra]), packed).alias("_extra"))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col("_row")[c].alias(c) if c in ordered else F.col("_extra")[c].alias(c)
              for c in others]
    return out.select(*keys, *picked).select(*df.columns)


def broadcast_few(ids: DataFrame) -> DataFrame:
    """Stored or cached ids to join to a large table: if they are few, every task gets them all.

    The large table then stays where it is.  Spark decides this by itself only
    for ids whose size it knows, and often after it has shuffled both tables.
    """
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows in ``order``; ``order`` must end in a unique key."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first n rows per group, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def share_pct(count_col: str | Column, total: Column) -> Column:
    """100 x part / whole as a double (NULL when the whole is 0)."""
    part = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.try_divide(part.cast("double") * 100.0, total.cast("double"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("double"), places)


def exact_avg(c: str | Column, places: int) -> Column:
    """Mean rounded half away from zero, summed exactly in decimal.

    Each double enters through its shortest decimal form, so a mean that lies
    exactly on a rounding boundary rounds the same way however the rows were
    partitioned (a floating-point sum depends on the order of addition).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col.cast("decimal(38,18)")), places).cast("double")


def breakdown(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column],
              dim_name: str = "dimension", value_name: str = "value") -> DataFrame:
    """The same aggregates grouped separately by each of several columns.

    Returns one row per (dimension, value).  Each column is aggregated in its
    own partial + final aggregate and the small results are stacked, which
    keeps the plan to one scan per dimension instead of an expanded copy of
    the input per dimension.
    """
    parts = [
        df.groupBy(F.col(d).cast("string").alias(value_name)).agg(*aggs)
        .select(F.lit(d).alias(dim_name), "*")
        for d in dims
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def page(df: DataFrame, order: Sequence[Column], limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of rows in ``order`` (which must end in a unique key)."""
    ordered = df.orderBy(*order)
    return (ordered.offset(offset) if offset else ordered).limit(limit)


def where_optional(df: DataFrame, **conditions) -> DataFrame:
    """AND together only the equality filters whose value is given (not None)."""
    out = df
    for column, value in conditions.items():
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def run_sql(spark, text: str, tables: dict[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run SQL with named parameters (``:name``) over DataFrames exposed as views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or None)
