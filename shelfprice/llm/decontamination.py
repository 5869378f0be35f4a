"""Benchmark decontamination: documents that hold passages of benchmark items.

An item's windows are runs of 13 consecutive words. A document can only hold a window if it
holds the window's rarest word, so documents are probed for these words alone. Their places
and the window's length then bound where the window can lie, and every remaining candidate is
compared word for word.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.shared_arrays import map_array, probe, share_array, spread
from shelfprice.llm.text_batches import Words, byte_set, find_words, lower_ascii, slices, utf8

#: Items are indexed in blocks of about this many words, so neither the driver nor a task holds them all.
BLOCK_WORDS = 5_000_000

RESULT = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "item_ids array<string>")


class Windows(NamedTuple):
    """Names of a block's shared arrays; windows are in the order of their rarest word."""

    rarest: str  # that word's hash
    place: str  # its place in the window
    size: str  # words in the window
    first: str  # where the window begins in ``words``
    words: str  # word hashes of all items in turn
    item: str  # item of the window, as text


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    data, bounds = utf8(batch.column("text"))
    words = find_words(lower_ascii(data), bounds, byte_set("alnum"))
    return words, np.searchsorted(words.doc, np.arange(batch.num_rows + 1))


def _item_words(items: DataFrame) -> DataFrame:
    def split(batches):
        for batch in slices(batches):
            words, first = _words(batch)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists], names=["item_id", "words"])

    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(split, "item_id string, words array<long>").where("item_id is not null and size(words) > 0")


def _word_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    def count(batches):
        known = map_array(vocabulary)
        for batch in slices(batches):
            found = _words(batch)[0].hash
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            at, n = np.unique(at[known[at] == found], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(n, pa.int64())], names=["at", "n"])

    return docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))


def index_items(items: DataFrame, docs: DataFrame, size: int = 13) -> list[Windows]:
    """Index all items' windows by the word that is rarest over all documents.

    An item with fewer than ``size`` words is one window; one without words, without text or
    without an id has none.
    """
    spark = items.sparkSession
    items = _item_words(items)
    blocks = 1 + (items.agg(F.sum(F.size("words").cast("long"))).first()[0] or 0) // BLOCK_WORDS
    index = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        lists = [x.to_numpy(zero_copy_only=False).view(np.uint64) for x in map(lambda v: v.values, rows.column("words"))]
        if not lists:
            continue
        words, length = np.concatenate(lists), np.array([len(x) for x in lists])
        vocabulary, word = np.unique(words, return_inverse=True)
        counts = np.zeros(len(vocabulary), np.int64)
        for at, n in _word_counts(docs, share_array(spark, vocabulary)).collect():  # a block's words at most
            counts[at] = n
        owner, first = spread(np.cumsum(length) - length, np.cumsum(length) - np.minimum(length, size) + 1)
        span = np.minimum(length, size)[owner]
        # Places past a short window count as frequent, so they are never the rarest.
        each = first[:, None] + np.arange(size)
        frequency = np.where(np.arange(size) < span[:, None], counts[word[np.minimum(each, len(words) - 1)]], np.iinfo(np.int64).max)
        place = frequency.argmin(axis=1)
        rarest = words[first + place]
        order = np.argsort(rarest, kind="stable")
        names = np.array(rows.column("item_id").to_pylist())
        index.append(Windows(*(share_array(spark, x) for x in (
            rarest[order], place[order], span[order], first[order], words, names[owner[order]]))))
    return index


def _scanner(docs: DataFrame, items: DataFrame, size: int, share: float):
    """A function that judges the texts of a slice and returns the columns of ``RESULT`` after ``doc_id``."""
    index = index_items(items, docs, size)

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        words, first = _words(batch)
        n, n_words = len(words.hash), np.diff(first)
        change = np.zeros(n + 1, np.int64)
        found = [set() for _ in range(batch.num_rows)]
        for block in index:
            rarest, place, span, begin, item_words, item = (map_array(x) for x in block)
            at, window = spread(*probe(rarest, words.hash))
            start = at - place[window]
            end = start + span[window]
            doc = words.doc[at]
            fits = (start >= first[doc]) & (end <= first[doc + 1])
            start, end, window, doc = start[fits], end[fits], window[fits], doc[fits]
            for i in range(size):
                more = i < span[window]
                same = ~more | (words.hash[np.minimum(start + i, n - 1)] ==
                                item_words[np.minimum(begin[window] + i, len(item_words) - 1)])
                start, end, window, doc = start[same], end[same], window[same], doc[same]
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            for d, name in set(zip(doc.tolist(), item[window].tolist())):
                found[d].add(name)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
        n_hit = hit[first[1:]] - hit[first[:-1]]
        names = [sorted(x) for x in found]
        return [
            pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array([len(x) for x in names], pa.int64()),
            pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]),
            pa.array((n_hit > 0) & (n_hit >= share * n_words - 1e-9)), pa.array(names, pa.list_(pa.string())),
        ]

    return scan


def find_passages(docs: DataFrame, items: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they are from.

    ``contaminated`` holds if words are hit and they make up at least ``share`` of the document. A null or
    empty text has no words and is clean. Every row is judged alone, so repeated rows and ids are fine.
    """
    scan = _scanner(docs, items, size, share)
    names = [x.split()[0] for x in RESULT.split(", ")]

    def report(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *scan(batch)], names=names)

    return docs.select("doc_id", "text").mapInArrow(report, RESULT)


def keep_clean(docs: DataFrame, items: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    scan = _scanner(docs, items, size, share)

    def keep(batches):
        for batch in slices(batches):
            yield batch.filter(pc.invert(scan(batch)[4]))

    return docs.mapInArrow(keep, docs.schema)
