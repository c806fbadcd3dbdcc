"""Warehouse jobs: staged views, dimensions, the fact and the flagship mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.jobs import AS_OF
from podlens.operators import day_tables, tables
from podlens.operators.incremental import rows_past_mark
from podlens.plans import refresh
from podlens.plans import warehouse as wh
from podlens.session import run_dir
from podlens.sources.tables import Sources


def models(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return wh.build(src.rss_feeds, src.rss_episodes, src.listening_events, as_of)


def stage_podcasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.stage_podcasts(Sources(spark, source_dir).rss_feeds)


def stage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.stage_episodes(Sources(spark, source_dir).rss_episodes)


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.stage_events(Sources(spark, source_dir).listening_events)


def dim_podcast_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.store(models(spark, source_dir)["dim_podcast"], "dim_podcast")


def dim_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.store(models(spark, source_dir)["dim_episodes"], "dim_episodes")


def fct_listening_events(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    events = wh.find_latest_events(m["stage_events"].drop("episode_key"))
    return tables.store(wh.build_fact_rows(events, m["dim_episodes"]), "fct_listening_events")


def podcast_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.store(models(spark, source_dir)["podcast_performance"], "podcast_performance")


def load_fact(spark: SparkSession, load: DataFrame, episodes: DataFrame, table: str) -> DataFrame:
    """Merge one load of raw events into the stored event fact and return the fact.

    Loads at or below the fact's high-water mark change nothing, so a load may
    be offered again.  Only days that the load touches are written.
    """
    new = rows_past_mark(day_tables.read(spark, table), wh.stage_events(load), "ingestion_timestamp")
    refresh.merge_events(new, episodes, table)
    fact = day_tables.read(spark, table)
    return wh.build_fact_rows(new.limit(0), episodes) if fact is None else fact.select(*wh.FACT_COLUMNS)


def build_warehouse(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Build the whole warehouse and return per-podcast performance.

    Staged models are published as temporary views (silver).  Dimensions,
    the fact and the mart are written as Parquet tables (gold) below
    ``out_dir`` (default: a fresh folder in the session's work folder); each
    later model reads the written tables, which cuts the lineage between
    stages.  The 46 data tests run on the written tables and their counts are
    stored next to them; failures never stop the build.
    """
    from podlens.plans import catalog as ca
    from podlens.plans import warehouse as wh
    from pyspark.sql import functions as F

    root = out_dir or run_dir(spark, "warehouse")
    src = Sources(spark, source_dir)
    raw = {"rss_feeds": src.rss_feeds, "rss_episodes": src.rss_episodes,
           "listening_events": src.listening_events}
    staged = {"stage_podcasts": wh.stage_podcasts(raw["rss_feeds"]),
              "stage_episodes": wh.stage_episodes(raw["rss_episodes"]),
              "stage_events": wh.stage_events(raw["listening_events"])}
    for name, df in staged.items():
        df.createOrReplaceTempView(name)

    def publish(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        path = f"{root}/gold/{name}"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        out = spark.read.parquet(path)
        return out.drop(partition_by) if partition_by else out

    dim_podcast = publish(wh.dim_podcast_current(staged["stage_podcasts"], as_of), "dim_podcast")
    dim_eps = publish(wh.dim_episodes(staged["stage_episodes"], dim_podcast), "dim_episodes")
    fact_rows = wh.build_fact_rows(wh.find_latest_events(staged["stage_events"].drop("episode_key")), dim_eps)
    fact = publish(fact_rows.withColumn("event_date", F.to_date("event_timestamp"))
                   .hint("rebalance", "event_date"), "fct_listening_events", "event_date")
    perf = publish(wh.podcast_performance(dim_podcast, dim_eps, fact), "podcast_performance")
    written = dict(staged, dim_podcast=dim_podcast, dim_episodes=dim_eps,
                   fct_listening_events=fact, podcast_performance=perf)
    publish(ca.warehouse_data_tests(raw, written), "warehouse_data_tests")
    return perf.select(*wh.podcast_performance(dim_podcast, dim_eps, fact).columns)


def warehouse_test_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The data-test counts stored by the last build in ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/gold/warehouse_data_tests")
