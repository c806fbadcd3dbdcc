"""podlens: podcast listening analytics on Apache Spark.

Raw RSS feeds, app listening events, a listening-event message stream and
social mentions become a layered warehouse (bronze raw tables, silver staged
views, gold dimensions, facts and rollups), plus reports, streaming metrics,
listener segmentation, recommendations and episode forecasts.  Everything is
expressed as DataFrame, Structured Streaming and MLlib jobs so that Catalyst
plans the work and the cluster scales it.
"""

__version__ = "0.1.0"
