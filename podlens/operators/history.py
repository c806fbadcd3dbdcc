"""Type-2 history: replay loads of a keyed table into versioned rows.

A version opens when a key first appears and whenever a later load's tracked
attributes differ (NULL-safe) from the open version; the open version is then
closed at that load's time.  Because an unchanged load leaves the open
version as it is, the open version always equals the previous load's values,
so change points are found with one ``lag`` over each key's loads, and each
version's end is the next version's start (``lead``).  Both windows are per
key, whose load count grows with time rather than with data volume.

Re-running with stored history is incremental and idempotent: closed
versions are kept unchanged, the open version re-enters the replay as the
first "load" of its key, and loads at or before its start are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def _tracked_text(tracked: Sequence[str]):
    """Exact, NULL-aware text of the tracked values (NULL fields are written as null)."""
    return F.to_json(F.struct(*[F.col(c) for c in tracked]),
                     {"ignoreNullFields": "false"})


def replay_history(loads: DataFrame, key: str, load_ts: str, tracked: Sequence[str],
                   columns: Sequence[str], history: DataFrame | None = None,
                   with_change_type: bool = True) -> DataFrame:
    """Versions of each key from one row per (key, load) in ``loads``.

    ``columns`` are the value columns carried by a version (taken from the
    load that opened it).  Returns ``key``, ``columns``, ``valid_from``,
    ``valid_to`` (NULL while open), ``is_current`` and, optionally,
    ``change_type`` (INSERT for a key's first version, UPDATE otherwise).
    """
    value_cols = [c for c in columns if c != key]
    incoming = loads.select(key, *value_cols, F.col(load_ts).alias(VALID_FROM),
                            F.lit(False).alias("_seed"), F.lit(None).cast("string").alias("_type"))
    closed = None
    if history is not None:
        open_rows = history.where(F.col(VALID_TO).isNull())
        closed = history.where(F.col(VALID_TO).isNotNull())
        seeds = open_rows.select(
            key, *value_cols, VALID_FROM, F.lit(True).alias("_seed"),
            (F.col("change_type") if "change_type" in history.columns
             else F.lit(None).cast("string")).alias("_type"))
        starts = open_rows.select(key, F.col(VALID_FROM).alias("_open_from"))
        incoming = incoming.join(starts, key, "left").where(
            F.col("_open_from").isNull() | (F.col(VALID_FROM) > F.col("_open_from"))
        ).drop("_open_from")
        incoming = seeds.unionByName(incoming)
        earlier = closed.select(key).distinct().withColumn("_has_closed", F.lit(True))
        incoming = incoming.join(earlier, key, "left")
    else:
        incoming = incoming.withColumn("_has_closed", F.lit(None).cast("boolean"))

    by_key = Window.partitionBy(key).orderBy(VALID_FROM, F.col("_seed").desc())
    marked = incoming.withColumn("_t", _tracked_text(tracked)).withColumn(
        "_prev", F.lag("_t").over(by_key)).withColumn(
        "_rank", F.row_number().over(by_key))
    starts_only = marked.where(F.col("_seed") | F.col("_prev").isNull()
                               | (F.col("_prev") != F.col("_t")))
    by_version = Window.partitionBy(key).orderBy(VALID_FROM)
    first_of_key = (F.col("_rank") == 1) & F.col("_has_closed").isNull()
    versions = starts_only.select(
        key, *value_cols, VALID_FROM,
        F.lead(VALID_FROM).over(by_version).alias(VALID_TO),
        F.when(F.col("_seed") & F.col("_type").isNotNull(), F.col("_type"))
        .when(first_of_key, "INSERT").otherwise("UPDATE").alias("change_type"))
    versions = versions.withColumn("is_current", F.col(VALID_TO).isNull())
    out_cols = [key, *value_cols, VALID_FROM, VALID_TO, "is_current"]
    if with_change_type:
        out_cols.append("change_type")
    result = versions.select(*out_cols)
    if closed is not None:
        result = closed.select(*out_cols).unionByName(result)
    return result
