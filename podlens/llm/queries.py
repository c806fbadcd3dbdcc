"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Each job applies one operator to the whole of its table.  Long results
(texts, token ids, spans) are reported as digests, so that two runs can be
compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.llm.decontamination import find_item_passages, hit_words
from podlens.llm.html_text import extract_text
from podlens.llm.lexical_search import search
from podlens.llm.mixing import words_taken
from podlens.llm.ngram_join import similar_texts
from podlens.llm.quality import apply_quality_rules, fit_quality
from podlens.llm.secrets import find_secrets
from podlens.llm.sentencepiece import encode_and_decode, read_model
from podlens.llm.spelling import count_words, spelling_variants
from podlens.llm.substring_dedup import remove_repeated_passages
from podlens.llm.toxicity import fit_toxicity, language_threshold, toxicity
from podlens.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that smaller ids hold."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, and the items they come from."""
    items = F.array_sort(F.col("found.items").cast("array<string>"))
    return find_item_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                              _table(spark, folder, "benchmark")).select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def piece_model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return _table(spark, folder, "documents").select("doc_id", encode_and_decode("text", piece_model()).alias("b")).select(
        "doc_id", F.size("b.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("b.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("b.decoded", 256).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind and where they are."""
    found = F.col("found")
    base = F.filter(found, lambda f: f["kind"] != "literal")

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def count(kind):
        return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return _table(spark, folder, "documents").select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(found).alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is worth keeping."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    forest = fit_quality(documents, _table(spark, folder, "labels"))
    return apply_quality_rules(documents, forest).select(
        "doc_id", *(F.col(f"rules.{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out to measure the scores."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return documents.select("doc_id", "lang", toxicity("text", model).alias("score")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(F.col("lang"), model)).alias("toxic_for_language"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return _table(spark, folder, "pages").select("page_id", "url", extract_text("html").alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def warc(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record."""
    pages = _table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    return read_archives(*write_archives(pages)).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, by 3-word shingles and a similarity of 0.9."""
    return similar_texts(_table(spark, folder, "documents"))


def spelling_groups(documents: DataFrame) -> DataFrame:
    """Words of all texts with the more frequent form that each is probably a misspelling of."""
    return spelling_variants(count_words(documents)).select("word", "form", "root", "n", "n_near", "form_n")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return words_taken(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for the terms of each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select("item_id", "rank", "doc_id", "score")
