"""Document quality from text evidence and the record of the site it comes from.

A logistic classifier on text counts gives each document its own evidence. Hosts and the paths below
them then get posteriors by hierarchical empirical Bayes: a host's share of good documents is shrunk toward the global share, a
path's toward its host's. How much depends on the documents it has and on how far hosts, paths and documents differ
among themselves, which is estimated from all of them. The path's posterior replaces the global share as the document's prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.logistic import fit_logistic, log_odds
from shelfprice.llm.text_batches import slices
from shelfprice.llm.text_stats import STATS, text_stats
from shelfprice.llm.workers import shielded
from shelfprice.session import materialize

#: Labelled rows that the classifier is fitted on, at most.
SAMPLE_ROWS = 100_000
#: No site is taken to be wholly good or wholly bad.
LEAST_RATE = 0.001
KEYS = ["doc_id", "host", "path", "version"]


def _features(stats: dict[str, np.ndarray]) -> np.ndarray:
    words, chars = (np.maximum(stats[c], 1).astype(float) for c in ("n_words", "word_chars"))
    share = lambda name, of: np.minimum(stats[name] / of, 1)
    return np.column_stack([
        np.log(words), chars / words, share("n_repeat_words", words), np.sqrt(share("n_symbols", chars)),
        np.sqrt(share("n_upper", chars)), np.sqrt(share("n_marks", chars)), share("n_distinct_words", words),
        np.sqrt(share("n_dup_lines", words)), stats["n_words"] < 20])


def variances(groups: DataFrame) -> tuple[float, float, float, float]:
    """Mean quality, and its variances between hosts, between paths of a host and between documents of a path.

    ``groups`` has a row per path: (host, n, good, squares), with the sum of the qualities and of their squares. The three sums
    of squares of a nested analysis of variance are set to what they are expected to be. Variances under zero are zero.
    """
    hosts = groups.groupBy("host").agg(
        F.count("*").alias("paths"), F.sum("n").alias("m"), F.sum("good").alias("g"), F.sum("squares").alias("squares"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("path_squares"), F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"))
    m, g = F.col("m").cast("double"), F.col("g")
    sums = hosts.agg(F.count("*"), F.sum("paths"), F.sum(m), F.sum(g), F.sum("squares"), F.sum("path_squares"), F.sum(g * g / m),
                     F.sum("nn"), F.sum(F.col("nn") / m), F.sum(m * m)).first()
    n_hosts, n_paths, n, total, squares, by_path, by_host, nn, nn_host, mm = (float(x or 0) for x in sums)
    if not n:
        return 0.5, 0.0, 0.0, 0.0
    share = lambda part, of: max(part, 0.0) / of if of > 1e-9 else 0.0
    documents = share(squares - by_path, n - n_paths)
    paths = share(by_path - by_host - (n_paths - n_hosts) * documents, n - nn_host)
    hosts = share(by_host - total * total / n - (n_hosts - 1) * documents - (nn_host - nn / n) * paths, n - mm / n)
    return total / n, hosts, paths, documents


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample_rows: int) -> DataFrame:
    """All columns of ``judge_sites`` and ``version``, a hash of the text."""
    def describe(batches):
        for batch in slices(batches):
            stats = text_stats(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEYS), *(pa.array(stats[c], pa.int64()) for c in STATS)], names=[*KEYS, *STATS])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), host.cast("string").alias("host"),
                       path.cast("string").alias("path"), F.xxhash64("text").alias("version"), "text")
    keys = "doc_id long, host string, path string, version long, "
    counted = materialize(docs.mapInArrow(describe, keys + ", ".join(f"{c} long" for c in STATS)))

    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (counted.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select("quality", *STATS).toArrow())
    columns = {c: sample.column(c).to_numpy() for c in sample.column_names}
    quality = columns["quality"].astype(float)
    both = len(quality) and 0 < quality.sum() < len(quality)
    model = fit_logistic(_features(columns), quality) if both else None

    def judge(batches):
        for batch in batches:
            value = np.full(batch.num_rows, 3.0)
            if model:
                value = log_odds(model, _features({c: batch.column(c).to_numpy() for c in STATS}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.clip(value, -12, 12))], names=[*KEYS, "evidence"])

    judged = counted.mapInArrow(judge, keys + "evidence double")
    good = 1 / (1 + F.exp(-F.col("evidence")))
    # A path's row goes into its host's and all rows into the global share, so documents are summed once.
    paths = materialize(judged.groupBy("host", "path").agg(F.sum(good).alias("good"), F.sum(good * good).alias("squares"), F.count("*").alias("n")))
    prior, between_hosts, between_paths, within = variances(paths)
    prior = min(max(prior, LEAST_RATE), 1 - LEAST_RATE)

    def posterior(rate: Column, center: Column, spread: float, noise: Column) -> Column:
        trust = spread / (spread + noise) if spread else F.lit(0.0)
        return F.least(F.greatest(center + trust * (rate - center), F.lit(LEAST_RATE)), F.lit(1 - LEAST_RATE))

    m, n = F.col("m"), F.col("n")
    noise = between_paths * F.col("nn") / (m * m) + within / m
    hosts = (paths.groupBy("host").agg(F.sum("good").alias("g"), F.sum("n").alias("m"), F.sum(n.cast("double") * n).alias("nn"))
             .select(F.col("host").alias("of"), posterior(F.col("g") / m, F.lit(prior), between_hosts, noise).alias("host_rate")))
    rates = (paths.join(hosts, F.col("host").eqNullSafe(F.col("of")))
             .select(F.struct("host", "path").alias("site"), "host_rate",
                     posterior(F.col("good") / n, F.col("host_rate"), between_paths, within / n).alias("path_rate")))
    odds = F.col("evidence") + _log_odds(F.col("path_rate")) - _log_odds(F.lit(prior))
    return (judged.join(rates, F.struct("host", "path").eqNullSafe(F.col("site")))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(*KEYS, "evidence", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept")))


def judge_sites(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document: (doc_id, host, path, evidence, host_rate, path_rate, score, kept).

    ``labels`` has (doc_id, quality 0/1). Documents with a score under one half are rejected. Null hosts and paths form groups of
    their own. Null and empty texts are judged by their zero counts; repeated rows are judged alike. Without
    labels of both kinds every document has the same evidence and is kept.
    """
    return _scores(docs, labels, host, path, sample_rows).drop("version")


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that ``judge_sites`` keeps, with all their columns."""
    rejected = _scores(docs, labels, host, path, sample_rows).where(~F.col("kept")).select("doc_id", "version")
    same = lambda a, b: a.eqNullSafe(b)
    docs, restore = shielded(docs)
    return restore(docs.join(rejected.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")),
                     same(docs["doc_id"], F.col("_id")) & same(F.xxhash64(docs["text"]), F.col("_version")), "left_anti"))
