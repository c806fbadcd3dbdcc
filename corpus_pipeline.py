"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the
documents it keeps, with their columns; the last adds token ids.  Every stage
is written as Parquet before the next one reads it, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlens.llm.decontamination import decontaminate
from podlens.llm.ngram_join import keep_one_of_each
from podlens.llm.quality import apply_quality_rules, fit_quality
from podlens.llm.queries import piece_model
from podlens.llm.secrets import mask_secrets
from podlens.llm.sentencepiece import encode
from podlens.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject, null and empty ones among them."""
    forest = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return apply_quality_rules(docs, forest, rules="__rules").where("__rules.kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word sequences; texts without words stay."""
    return keep_one_of_each(docs, size=5, percent=80)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that are mostly such passages."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; null texts stay null."""
    return mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ids as ``token_ids``, the one column name that documents can't use themselves."""
    if "token_ids" in docs.columns:
        raise ValueError("documents already have a column token_ids")
    return docs.withColumn("token_ids", encode("text", piece_model()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
