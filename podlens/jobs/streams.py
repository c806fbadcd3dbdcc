"""Stream jobs over listening-event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.session import run_dir
from podlens.sources.tables import Sources
from podlens.streaming import events as ev
from podlens.streaming import fact


def parse_event_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the stored messages as a batch, with the function that the stream uses."""
    return ev.parse_event_stream(Sources(spark, source_dir).event_stream)


def load_stream_into_fact(messages: DataFrame, episodes: DataFrame, root: str,
                          merge_share: float = fact.MERGE_SHARE) -> None:
    """Load what a message stream offers now into the event fact below ``root``, then merge it.

    The next run goes on where this one ended.  The episode dimension is read
    by every micro-batch, so it is written down once.
    """
    spark = messages.sparkSession
    dimension = run_dir(spark, "stream_episodes")
    episodes.write.parquet(dimension)
    query = fact.write_fact_stream(messages, spark.read.parquet(dimension), root, trigger={"availableNow": True},
                                   merge_share=merge_share)
    query.awaitTermination()
    fact.merge_changes(spark, root)
