"""Exact histogram of encoded document lengths, with suffix sums.

One pass counts documents by length. The suffix sums beside each length then give the
corpus size, any quantile and the tokens left at any context limit without another pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.tokens import encoded, share_tokenizer
from shelfprice.session import materialize

BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None, end_id: int | None = 2) -> DataFrame:
    """Documents by number of tokens: (n_tokens, n_docs). Null and empty texts have the end id only."""
    vocabulary = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batches):
        for _, ids in encoded(batches, vocabulary, end_id):
            lengths, n = np.unique([len(x) // 4 for x in ids], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(n, pa.int64())],
                                             names=["n_tokens", "n_docs"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Suffix sums over a length histogram, one row per length that occurs.

    Read as a context limit, each length has ``docs_longer`` and ``tokens_longer`` (documents
    beyond it and their tokens), ``tokens_kept`` (all tokens once documents are truncated to it) and
    ``share_fitting`` (documents no longer than it, as a share of all: the quantile it stands for).

    Lengths are summed in blocks, so no task sees more than one block of lengths plus one
    row per block. The histogram is saved first, so that texts are encoded once.
    """
    histogram = materialize(histogram)
    sums = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (sums.groupBy("block")
              .agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
              .select("block", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_after") for c in "dt")))
    total = histogram.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    inside = lambda value, after: F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col(after)
    return (sums.join(blocks, "block")
            .withColumn("docs_longer", inside(F.col("n_docs"), "d_after"))
            .withColumn("tokens_longer", inside(F.col("n_docs") * F.col("n_tokens"), "t_after"))
            .join(F.broadcast(total))  # one row
            .select("n_tokens", "n_docs", "docs_longer", "tokens_longer",
                    (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
                    (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_fitting")))


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that at least each share of documents fits in: (share, n_tokens)."""
    picks = [F.min(F.when(F.col("share_fitting") >= share - 1e-12, F.col("n_tokens"))) for share in shares]
    pairs = F.array(*(F.struct(F.lit(share).alias("share"), pick.alias("n_tokens")) for share, pick in zip(shares, picks)))
    return limits.agg(pairs.alias("pairs")).selectExpr("inline(pairs)")
