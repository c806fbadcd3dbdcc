"""Intermediate tables of long jobs, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podlens.session import run_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write rows once as Parquet below the shared work folder and read them back.

    Later steps then start from files that outlive a lost executor, and steps
    used twice are computed once.  The files stay for the cluster's own expiry.
    """
    path = run_dir(rows.sparkSession, "llm")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
