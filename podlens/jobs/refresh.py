"""Keep a stored warehouse current, and report from what is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.jobs import AS_OF
from podlens.operators import day_tables, tables
from podlens.plans import catalog as ca
from podlens.plans import refresh as rf
from podlens.plans import reports as rp
from podlens.plans import rollups
from podlens.plans import warehouse as wh

#: Stored tables in the order in which a refresh writes them, with their keys.
KEYS = {
    "fct_listening_events": ["event_id"],
    "dim_podcast_current": ["podcast_id"],
    "podcast_snapshot": ["podcast_id", "valid_from"],
    "dim_episodes": ["episode_id"],
    "podcast_performance": ["podcast_id"],
}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The stored tables below ``root``; None for those that no refresh has written yet."""
    stored = {name: tables.read_latest(spark, f"{root}/{name}") for name in KEYS if name != "fct_listening_events"}
    fact = day_tables.read(spark, f"{root}/fct_listening_events")
    return {"fct_listening_events": None if fact is None else fact.select(*wh.FACT_COLUMNS)} | stored


def refresh_warehouse(feeds: DataFrame, episodes: DataFrame, events: DataFrame, root: str, as_of: str = AS_OF) -> DataFrame:
    """Merge newly arrived raw rows into the warehouse below ``root`` and count the changed keys of each table.

    The fact is written before the dimensions that it was joined to.  If a
    refresh fails midway, offering the same rows again therefore finds the same
    changed episodes and completes it.  Offering rows again, or none, changes
    nothing.  The warehouse's data tests run on the stored tables, and on the
    raw rows of this load; ``read_tests`` returns their counts.
    """
    spark, fact_root = feeds.sparkSession, f"{root}/fct_listening_events"
    raw = {"rss_feeds": feeds, "rss_episodes": episodes, "listening_events": events}
    staged = {"stage_podcasts": wh.stage_podcasts(feeds), "stage_episodes": wh.stage_episodes(episodes),
              "stage_events": wh.stage_events(events)}
    before = read_warehouse(spark, root)
    podcasts = rf.merge_podcasts(before["dim_podcast_current"], staged["stage_podcasts"], as_of).persist()
    catalogue = rf.merge_episodes(before["dim_episodes"], staged["stage_episodes"], podcasts).persist()
    try:
        changed = rf.changed_episodes(before["dim_episodes"], catalogue)
        days, held = rf.merge_events(staged["stage_events"], catalogue, fact_root, changed)
        rollups.refresh_daily_rollup(spark, fact_root, f"{root}/daily_podcast_metrics")
        tables.write_next(podcasts, f"{root}/dim_podcast_current")
        tables.write_next(wh.podcast_snapshot(staged["stage_podcasts"], before["podcast_snapshot"]), f"{root}/podcast_snapshot")
        tables.write_next(catalogue, f"{root}/dim_episodes")
    finally:
        catalogue.unpersist()
        podcasts.unpersist()
    stored = read_warehouse(spark, root)
    if stored["fct_listening_events"] is None:
        stored["fct_listening_events"] = wh.build_fact_rows(staged["stage_events"].limit(0), stored["dim_episodes"])
    models = stored | {"dim_podcast": stored["dim_podcast_current"]} | staged
    tables.write_next(wh.podcast_performance(models["dim_podcast"], models["dim_episodes"], models["fct_listening_events"]),
                      f"{root}/podcast_performance")
    stored["podcast_performance"] = models["podcast_performance"] = tables.read_latest(spark, f"{root}/podcast_performance")
    tables.write_next(ca.warehouse_data_tests(raw, models), f"{root}/warehouse_data_tests")

    def report(name: str) -> DataFrame:
        after, columns = stored[name], [c for c in stored[name].columns if c not in ("ingestion_timestamp", "is_current")]
        if name != "fct_listening_events":
            return rf.count_changes(before[name], after, KEYS[name], columns)
        written = day_tables.read(spark, fact_root, days)
        rows = rf.count_changes(held, after.limit(0) if written is None else written, KEYS[name], wh.FACT_COLUMNS)
        total = F.lit(day_tables.count_rows(spark, fact_root)).cast("bigint")
        return rows.withColumn("unchanged", total - F.col("inserted") - F.col("updated"))

    counts = [report(name).select(F.lit(name).alias("table_name"), "inserted", "updated", "unchanged") for name in KEYS]
    tables.write_next(reduce(DataFrame.unionByName, counts), f"{root}/refresh_report")
    return tables.read_latest(spark, f"{root}/refresh_report")


def read_tests(spark: SparkSession, root: str) -> DataFrame | None:
    """Failing-row counts of the data tests that the last refresh ran."""
    return tables.read_latest(spark, f"{root}/warehouse_data_tests")


def dashboard_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The dashboard's reports, read from the stored tables instead of raw rows."""
    stored = read_warehouse(spark, root)
    fact, episodes = stored["fct_listening_events"], stored["dim_episodes"]
    return {
        "warehouse_kpis": ca.warehouse_kpis(stored["dim_podcast_current"], episodes, fact),
        "list_podcasts": ca.list_podcasts(stored["podcast_performance"]),
        "platform_engagement": rp.platform_engagement(fact),
        "event_mix": rp.event_mix(fact),
        "top_scored_episodes": rp.top_scored_episodes(fact, episodes),
        "daily_podcast_metrics": rollups.read_daily_rollup(spark, f"{root}/daily_podcast_metrics"),
        "episode_metrics": rp.episode_metrics(fact),
    }
