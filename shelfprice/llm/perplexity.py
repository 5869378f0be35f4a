"""Quality rules and an n-gram perplexity band.

A modified Kneser-Ney model over runs of five bytes is counted on all documents. Every text that is judged was counted, so
the model is one table with the chance of each run that occurs. No run is left out; tasks look the runs of their
texts up in a shared table. A document is rejected if its perplexity lies far outside what is usual for its language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.shared_tables import SharedTable, look_up, share_table
from shelfprice.llm.text_batches import slices, utf8
from shelfprice.llm.text_stats import text_stats
from shelfprice.session import materialize

BAND_WIDTH = 4.0
#: Texts that are nearly all alike are not told apart by less.
LEAST_DEVIATION = 0.001
ORDER = 5


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ORDER`` bytes that lie within a text, in text order, and how many each text has."""
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(64 - 8 * ORDER)
    inside = np.ones(len(data), bool)
    for i in range(1, ORDER):
        inside[np.maximum(bounds[1:] - i, bounds[:-1])[np.diff(bounds) > 0]] = False
    return keys[inside].astype(np.uint64, copy=False), np.maximum(np.diff(bounds) - ORDER + 1, 0)


def count_grams(docs: DataFrame) -> DataFrame:
    """Runs of ``ORDER`` bytes in all texts with their counts: (gram, n)."""
    def count(batches):
        for batch in slices(batches, limit=8 << 20):
            grams, n = np.unique(_grams(*utf8(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(rare: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many grams occur 1, 2, 3 and 4 times."""
    n = [max(1, x) for x in rare]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]


def _last_bytes(n: int):
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))


def run_chances(docs: DataFrame) -> DataFrame:
    """The chance of the last byte of every run after the bytes before it: (gram, chance).

    The highest order counts how often a run occurs; each lower one, after how many different bytes. Every order
    discounts its counts and leaves the rest of each context to the order below.
    """
    levels = [materialize(count_grams(docs))]
    for order in range(ORDER - 1, 0, -1):
        levels.insert(0, materialize(levels[0].groupBy(_last_bytes(order).alias("gram")).agg(F.count("*").alias("n"))))
    n, context = F.col("n"), Window.partitionBy(F.shiftright("gram", 8))  # at most 256 runs each
    chances = None
    for order, level in enumerate(levels, 1):
        once, twice, more = _discounts(level.agg(*(F.count_if(n == i) for i in (1, 2, 3, 4))).first())
        taken = F.when(n == 1, once).when(n == 2, twice).otherwise(more)
        level = level.select("gram", ((n - taken) / F.sum("n").over(context)).alias("gain"),
                             (F.sum(taken).over(context) / F.sum("n").over(context)).alias("backoff"), _last_bytes(order - 1).alias("shorter"))
        if chances is None:
            chances = level.select("gram", (F.col("gain") + F.col("backoff") / 256).alias("chance"))
        else:
            lower = chances.toDF("shorter", "lower")
            chances = level.join(lower, "shorter").select("gram", (F.col("gain") + F.col("backoff") * F.col("lower")).alias("chance"))
    return chances


def _log_chances(model: SharedTable, grams: np.ndarray) -> np.ndarray:
    """Log-probability of every run, looked up once for equal ones."""
    out = np.zeros(len(grams))
    low = np.uint64(64 - 8 * ORDER)  # bits beside a run, which hold its place while both are sorted as one number
    for first in range(0, len(grams), 1 << int(low)):
        part = grams[first:first + (1 << int(low))]
        pairs = np.sort(part << low | np.arange(len(part), dtype=np.uint64))
        runs = pairs >> low
        new = np.append(True, runs[1:] != runs[:-1])
        place = (pairs & np.uint64((1 << int(low)) - 1)).astype(np.int64)
        out[first + place] = look_up(model, runs[new].view(np.int64), np.nan)[np.cumsum(new) - 1]
    return out


def log_perplexity(model: SharedTable, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean negative log-probability per byte of each text; NaN for texts under five bytes."""
    grams, n = _grams(data, bounds)
    doc = np.repeat(np.arange(len(n)), n)
    with np.errstate(invalid="ignore"):
        return np.bincount(doc, -_log_chances(model, grams), len(n)) / n


def judge_quality(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Text counts, perplexity and verdict of every document.

    ``base_failed``: under 20 words, or over 30 % of them in repeated 8-word windows. ``kept``: not base_failed,
    and log-perplexity within ``band_width`` robust standard deviations of the median. Both are taken from the documents
    of the same language and length class, a doubling of the number of words, since short texts vary more; where all of
    these fail the base rules, there is no band. Null languages form one group; null and empty texts fail the base rules.
    """
    model = share_table(run_chances(docs).select("gram", F.log("chance")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches):
        for batch in slices(batches, limit=1 << 20):  # small arrays are reused instead of mapped anew
            stats = text_stats(batch.column("text"))
            value = log_perplexity(model, *utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("lang"), *(pa.array(stats[c], pa.int64()) for c in counts),
                 pa.array(value, from_pandas=True)], names=["doc_id", "lang", *counts, "log_perplexity"])

    scored = materialize(docs.select("doc_id", "lang", "text").mapInArrow(
        score, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts) + ", log_perplexity double"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    scored = scored.withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))

    # A language and length is one row of sketches, so this table is as small as the list of languages.
    bands = (scored.where(~F.col("base_failed")).groupBy("lang", "length")
             .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
             .select(F.col("lang").alias("of"), F.col("length").alias("of_length"), F.col("q")[1].alias("middle"),
                     F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(LEAST_DEVIATION)).alias("deviation")))
    middle, reach = F.col("middle"), band_width * F.col("deviation")
    inside = F.abs(F.col("log_perplexity") - middle) <= reach
    own = F.col("lang").eqNullSafe(F.col("of")) & (F.col("length") == F.col("of_length"))
    return scored.join(F.broadcast(bands), own, "left").select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"), F.exp(middle - reach).alias("lowest"),
        F.exp(middle + reach).alias("highest"))
