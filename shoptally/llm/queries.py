"""Queries that run each text operator with fixed parameters on the full tables in a data directory.

Long texts and lists are replaced with digests so that runs are easy to compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm import (
    credentials,
    decontamination,
    lines,
    mixing,
    personal_data,
    quality,
    warc,
)
from shoptally.llm.frames import read_table
from shoptally.llm.html_extraction import extract_main_text
from shoptally.llm.near_duplicates import MinHash, group_near_duplicates
from shoptally.llm.spans import summarize_spans
from shoptally.llm.substrings import remove_repeated_spans
from shoptally.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
CAPTURED_AT = datetime(2026, 1, 21, 12, 0)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the page index."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule counts and a verdict per document, using well-labelled documents as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, quality.fit_log_ratios(trusted_docs, docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, MinHash(shingle_words=4, percent=80))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, including weaker matches that together form a credential."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_spans(
        docs, credentials.find_credentials(docs), credentials.STRONG_DETECTORS
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data in each document, whether matched directly or inferred from context."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_spans(
        docs, personal_data.find_personal_data(docs), personal_data.SEED_DETECTORS
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take per document for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, share=1.5, max_epochs=2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and summarize each document's remaining text."""
    docs = read_table(spark, data_dir, "documents")
    return _with_text_digest(remove_repeated_spans(docs, window=35))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents, keeping each in only one."""
    docs = read_table(spark, data_dir, "documents")
    return _with_text_digest(lines.dedup_lines(docs, min_chars=40, min_docs=5))


def _with_text_digest(kept: DataFrame) -> DataFrame:
    return kept.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
