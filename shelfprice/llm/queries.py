"""Ready-made jobs over stored tables: ``f(spark, folder)`` reads ``<folder>/<table>.parquet``.

Each job applies one operator of this package to its whole table and returns digest columns
that downstream checks can compare without moving texts or token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import (decontamination, mixing, packing, perplexity, site_quality, token_files, token_histogram, toxicity,
                            url_filter)
from shelfprice.llm.near_duplicates import near_duplicate_classes
from shelfprice.llm.repeated_spans import removal_report
from shelfprice.llm.workers import stored_table
from shelfprice.session import scratch_path


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as ORC and describe what the files hold."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(stored_table(spark, folder, "documents"), path)
    return token_files.token_checksums(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(stored_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents with totals for every context limit."""
    return token_histogram.context_limits(token_histogram.length_histogram(stored_table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, as their labels mark it."""
    return toxicity.score_toxicity(stored_table(spark, folder, "documents"), stored_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by repetition rules and their language's perplexity band."""
    return perplexity.judge_quality(stored_table(spark, folder, "documents"))


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by text and site; a source's languages are its paths."""
    return site_quality.judge_sites(stored_table(spark, folder, "documents"), stored_table(spark, folder, "labels"),
                                    F.col("source"), F.col("lang"))


#: Site rules: (host, path, verdict).
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(stored_table(spark, folder, "pages"), rules)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items whose passages each document holds."""
    found = decontamination.find_passages(stored_table(spark, folder, "documents"), stored_table(spark, folder, "benchmark"))
    return found.drop("item_ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the class of its near duplicates."""
    return near_duplicate_classes(stored_table(spark, folder, "documents"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report what is left of each document without the 100-byte strings that occur earlier."""
    return removal_report(stored_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that the sources give their shares: how many words of each document the mix takes."""
    mix = mixing.mix_sources(stored_table(spark, folder, "documents"), F.array("source"))
    return mix.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")
