"""Feed parsing jobs: channel rows, episode rows and a quarantine of bad documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.session import run_dir
from podlens.sources import feeds as fd
from podlens.sources.tables import Sources


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return fd.parse_documents(fd.latest_documents(Sources(spark, source_dir).rss_feeds))


def parse_feed_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel rows of each feed's latest document; malformed ones go to quarantine."""
    root = run_dir(spark, "feeds")
    parsed = _parsed(spark, source_dir)
    fd.quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    fd.parse_feed_channels(parsed).write.mode("overwrite").parquet(f"{root}/channels")
    return spark.read.parquet(f"{root}/channels")


def parse_feed_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return fd.parse_feed_episodes(_parsed(spark, source_dir))


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeds whose latest document is not well-formed XML, with the document."""
    return fd.quarantine(_parsed(spark, source_dir))
