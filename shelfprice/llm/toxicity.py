"""Toxicity from class-conditional language models.

Word counts of toxic and of ordinary labelled documents each form a Kneser-Ney model that backs off to
shared counts of all documents: the number of texts a word occurs in, its contexts. A word that
is rare in both classes then says little, and an expression that is usual in one class says much. Every word of a labelled
text counts, however rare; tasks look its ratio up in a shared table. A document's score
is its length-normalised difference of log-likelihoods, calibrated on labelled documents that the counts leave out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.logistic import fit_logistic, log_odds
from shelfprice.llm.shared_tables import SharedTable, look_up, share_table
from shelfprice.llm.text_batches import byte_set, find_words, lower_ascii, mix, slices, utf8
from shelfprice.session import materialize

#: Labelled rows that the four weights of the calibration are fitted on, at most.
LABELLED_ROWS = 200_000
DISCOUNT = 0.75
#: A word's ratio counts in full if it has many labelled texts, and by half if it has as many as this.
DOUBT_TEXTS = 1
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 1


def _distinct_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each word of each text once: (row, hash)."""
    data, bounds = utf8(batch.column("text"))
    words = find_words(lower_ascii(data), bounds, byte_set("alnum"))
    _, first = np.unique(mix(words.hash + words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    first.sort()
    return words.doc[first], words.hash[first]


def _fold():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS


def _look_up(table: SharedTable, keys: np.ndarray, default: float) -> np.ndarray:
    own, which = np.unique(keys, return_inverse=True)
    return look_up(table, own, default)[which]


def _fit(docs: DataFrame, known: DataFrame) -> SharedTable:
    """The log-likelihood ratio of each word that a labelled text holds, weighed by how many do. Other words tell nothing."""
    labels = share_table(known.select("doc_id", "toxic"))

    def count(batches):
        for batch in slices(batches, limit=8 << 20):
            doc, word = _distinct_words(batch)
            ids = batch.column("doc_id").cast(pa.int64())
            label = np.where(ids.is_valid().to_numpy(zero_copy_only=False),
                             _look_up(labels, ids.fill_null(0).to_numpy(zero_copy_only=False), -1), -1)[doc]
            words, which = np.unique(word, return_inverse=True)
            sums = [np.bincount(which[pick], minlength=len(words)) for pick in (slice(None), label == 0, label == 1)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *(pa.array(s, pa.int32()) for s in sums)],
                                             names=["word", "texts", "ordinary", "toxic"])

    counts = materialize(docs.select("doc_id", "text").mapInArrow(count, "word long, texts int, ordinary int, toxic int")
                         .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("texts", "ordinary", "toxic"))))
    classes = ("toxic", "ordinary")
    contexts, *sums = counts.agg(F.sum("texts"), *(F.sum(c) for c in classes), *(F.count_if(F.col(c) > 0) for c in classes)).first()
    logs = []
    for name, n, kinds in zip(classes, sums[:2], sums[2:]):
        whole = (n or 0) + 1
        left = (DISCOUNT * kinds + 1) / whole
        logs.append(F.log(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / whole + left * F.col("texts") / (contexts or 1)))
    labelled = F.col("ordinary") + F.col("toxic")
    return share_table(counts.where(labelled > 0).select("word", (logs[0] - logs[1]) * labelled / (labelled + DOUBT_TEXTS)))


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Score every text: (doc_id, held_out, score, predicted, log_ratio).

    ``labels`` has (doc_id, toxic 0/1). Only labels outside the held-out fold, ``crc32(doc_id) mod 5 = 0``, are
    used. Texts without words have no evidence and get the score of a zero ratio, as do all texts if there are no labels of both kinds.
    A null doc_id is not held out.
    """
    known = materialize(labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                        .withColumn("fold", _fold()).where(F.col("fold") != HELD_OUT))
    ratios = _fit(docs, known.where(F.col("fold") != CALIBRATION))

    def rate(batches):
        for batch in slices(batches):
            doc, word = _distinct_words(batch)
            ratio = _look_up(ratios, word.view(np.int64), 0)
            rows = batch.num_rows
            strong = np.zeros(rows)
            np.maximum.at(strong, doc, ratio)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.bincount(doc, minlength=rows), pa.int64()),
                 pa.array(np.bincount(doc, ratio, rows)), pa.array(strong)], names=["doc_id", "n", "total", "strongest"])

    rated = materialize(docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, n long, total double, strongest double"))
    sample = (rated.join(known.where(F.col("fold") == CALIBRATION), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(labelled_rows).toArrow())
    features = lambda t: np.column_stack([t.column("total").to_numpy(), t.column("total").to_numpy() / np.maximum(t.column("n").to_numpy(), 1),
                                          t.column("strongest").to_numpy()])
    calibration = fit_logistic(features(sample), sample.column("toxic").to_numpy().astype(float))

    def decide(batches):
        for batch in batches:
            chance = 1 / (1 + np.exp(-np.clip(log_odds(calibration, features(batch)), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32)),
                                              pa.array(features(batch)[:, 1])], names=["doc_id", "score", "predicted", "log_ratio"])

    held_out = F.coalesce(_fold() == HELD_OUT, F.lit(False))
    return (rated.mapInArrow(decide, "doc_id long, score double, predicted int, log_ratio double")
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"))
