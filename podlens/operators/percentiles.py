"""Exact, linearly interpolated percentiles per group, by one method for every size.

Equal values are counted first, so ties cost one row however many there are.  A
sketch of the distinct values then cuts each group into ``BINS`` ranges of
similar length, whose counts tell which range holds a wanted rank.  Only the
values of such ranges are sorted and counted up to that rank.  No row and no
sort holds a whole group.  A percentile q lies at position q*(n-1), between the
values at the ranks around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 100


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Columns ``keys``, ``n`` (non-NULL values) and one column per q in ``names``."""
    group = F.struct(F.lit(0).alias("_all"), *keys)  # never NULL itself, so groups with NULL keys can be joined
    counted = df.where(F.col(value).isNotNull()).groupBy(group.alias("g"), F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    cuts = counted.groupBy("g").agg(F.sum("c").alias("n"), F.percentile_approx("v", [i / BINS for i in range(1, BINS)]).alias("cuts"))

    def ranks(q: float) -> tuple[Column, Column]:
        position = F.lit(q) * (F.col("n") - 1)
        return F.floor(position), F.ceil(position)

    ranges = counted.join(cuts, "g").groupBy("g", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("v")))).agg(
        F.sum("c").alias("inside"), F.min("v").alias("low"), F.max("v").alias("high"))
    upto = F.sum("inside").over(Window.partitionBy("g").orderBy("low"))
    wanted = ranges.withColumn("below", upto - F.col("inside")).withColumn(
        "rank", F.explode(F.array_distinct(F.array(*(rank for q in qs for rank in ranks(q)))))).where(
        (F.col("below") <= F.col("rank")) & (F.col("rank") < F.col("below") + F.col("inside")))
    near = counted.join(wanted, "g").where(F.col("v").between(F.col("low"), F.col("high")))
    counted_up = F.col("below") + F.sum("c").over(Window.partitionBy("g", "rank").orderBy("v"))
    found = near.withColumn("upto", counted_up).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("c") <= F.col("rank")))
    at = found.groupBy("g", "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def percentile(q: float) -> Column:
        first, second = ranks(q)
        low, high = F.try_element_at("at", first), F.try_element_at("at", second)
        return low + (high - low) * (F.lit(q) * (F.col("n") - 1) - first)

    return at.select(*(F.col("g")[k].alias(k) for k in keys), "n", *(percentile(q).alias(name) for q, name in zip(qs, names)))
