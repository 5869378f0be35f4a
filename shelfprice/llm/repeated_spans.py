"""Removing byte strings that already occur earlier in the corpus.

Equal strings are found by grouping hashes at chosen positions. Within every 100-byte string the 48-byte string with the least hash is its
anchor, so equal strings have equal anchors at the same place, and about one position in 27 is an anchor. Spark sorts the
positions by the rank of their anchor and of the longer span around it. Anchors that are unique drop out at once, equal spans
settle all their strings together, and only strings near the edge of a repeat are sorted once more at full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfprice.llm.text_batches import RangeHashes, mix, slices, utf8
from shelfprice.llm.workers import release_shuffles, saved, shielded

ANCHOR = 48
#: Positions carry 23 bits of a hash of the text above the byte offset, so different texts under one doc_id stay apart.
OFFSET_BITS = 40
_OFFSETS = (1 << OFFSET_BITS) - 1
#: What is known of a run of strings: all occur earlier, or some may.
EARLIER, OPEN = 0, 1


def spans(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """Runs of neighbouring string starts with the same anchor: first start, last start, anchor."""
    n, hashes = len(data), RangeHashes(data)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(n) + size <= ends)
    if not len(starts):
        return starts, starts, starts, hashes
    at = np.arange(n - ANCHOR + 1)
    bits = np.uint64(n.bit_length())
    least = hashes.of(at, at + ANCHOR) >> bits << bits | at.astype(np.uint64)
    reach, width = 1, size - ANCHOR + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    anchor = (least[starts] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new], hashes


def _places(batch: pa.RecordBatch, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and position columns for byte starts of a slice."""
    doc = np.searchsorted(bounds, starts, side="right") - 1
    ids = batch.column("doc").to_numpy()
    return ids[doc], (batch.column("version").to_numpy()[doc] << OFFSET_BITS) + starts - bounds[doc]


def _anchored(size: int):
    """Rows for all runs: anchor and span hash, the span's low 16 bits being its further starts, and the place.

    Copies of a span within a slice are settled here: all but the first get a span hash of zero and an anchor of their own, so a
    passage in a third of all documents does not meet in one task.
    """
    def find(batches):
        for batch in slices(batches):
            data, bounds = utf8(batch.column("text"))
            first, last, anchor, hashes = spans(data, bounds, size)
            doc, at = _places(batch, first, bounds)
            more = (last - first).astype(np.uint64)
            span = (hashes.of(first, last + size) | np.uint64(1 << 16)) & ~np.uint64(0xFFFF) | more
            anchor = hashes.of(anchor, anchor + ANCHOR)
            order = np.lexsort((at, doc, span, anchor))
            joins = np.append(False, (anchor[order][1:] == anchor[order][:-1]) & (span[order][1:] == span[order][:-1]))
            later = order[_later(joins, doc[order], at[order], None)[2]]
            span[later], anchor[later] = more[later], mix(anchor[later] + at[later].astype(np.uint64) + mix(doc[later].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)), pa.array(doc), pa.array(at)],
                                             names=["anchor", "span", "doc", "at"])
    return find


def _settle(batches):
    """Rows sorted by (anchor, span, doc, at): repeated spans are earlier, first spans of a shared anchor stay open.

    Keeps the last place of each batch and one waiting row, so a group of any size streams through.
    """
    seen_anchor = seen_span = place = None  # the current group's anchor and span, and where the span is first
    waiting = None  # the only span of its anchor so far
    for batch in batches:
        anchor, span, doc, at = (c.to_numpy() for c in batch.columns)
        if not len(anchor):
            continue
        joins_anchor = np.concatenate([[anchor[0] == seen_anchor], anchor[1:] == anchor[:-1]])
        joins_span = joins_anchor & np.concatenate([[span[0] == seen_span], span[1:] == span[:-1]])
        more = span & 0xFFFF
        first_doc, first_at, later = _later(joins_span, doc, at, place)
        later = np.union1d(later, np.flatnonzero(span == more))
        heads = np.flatnonzero(~joins_span)
        follows = joins_anchor[heads]  # a second or later span of its anchor
        is_open = follows | np.append(follows[1:], False)
        rows = np.concatenate([later, heads[is_open]])
        out = [doc[rows], at[rows], more[rows], np.repeat([EARLIER, OPEN], [len(later), is_open.sum()])]
        if len(heads):
            if waiting and follows[0]:
                out = [np.append(c, v) for c, v in zip(out, (*waiting, OPEN))]
            i = heads[-1]
            waiting = None if is_open[-1] else (doc[i], at[i], more[i])
        seen_anchor, seen_span, place = anchor[-1], span[-1], (first_doc[-1], first_at[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                         names=["doc", "at", "more", "kind"])


def _later(joins: np.ndarray, doc: np.ndarray, at: np.ndarray, place: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's group is first, and the rows that lie elsewhere; ``place`` begins a group of the batch before."""
    head = np.maximum.accumulate(np.where(joins, -1, np.arange(len(joins))))
    own = np.maximum(head, 0)
    first_doc, first_at = (np.where(head < 0, place[i] if place else 0, c[own]) for i, c in enumerate((doc, at)))
    return first_doc, first_at, np.flatnonzero(joins & ((doc != first_doc) | (at != first_at)))


def _repeats(batches):
    """Rows sorted by (string, doc, at): every place of a string but its first."""
    seen = place = None
    for batch in batches:
        string, doc, at = (c.to_numpy() for c in batch.columns)
        if not len(string):
            continue
        joins = np.concatenate([[string[0] == seen], string[1:] == string[:-1]])
        first_doc, first_at, later = _later(joins, doc, at, place)
        seen, place = string[-1], (first_doc[-1], first_at[-1])
        yield pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(at[later])], names=["doc", "at"])


def _runs(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A column of run lists: row, first and last string start in the row's text, and kind; see ``_listed``."""
    lists = batch.column(name)
    row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
    flat = lists.flatten().to_numpy()
    return row, flat >> 18, (flat >> 18) + (flat >> 2 & 0xFFFF), flat & 3


def _listed(places: DataFrame, more: Column, kind: Column) -> DataFrame:
    """One row per document version with all its runs, each as one number: first start, further starts and kind."""
    run = F.shiftleft(F.col("at").bitwiseAND(F.lit(_OFFSETS)), 18) + F.shiftleft(more, 2) + kind
    return places.groupBy("doc", F.shiftright("at", OFFSET_BITS).alias("version")).agg(F.collect_list(run).alias("runs"))


def _strings(size: int):
    """Every string of the open runs."""
    def expand(batches):
        for batch in _texts(batches):
            data, bounds = utf8(batch.column("text"))
            row, first, last, kind = _runs(batch, "runs")
            row, first, width = (c[kind == OPEN] for c in (row, first, last - first + 1))
            string = np.repeat(bounds[row] + first - (np.cumsum(width) - width), width) + np.arange(width.sum())
            doc, at = _places(batch, string, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(RangeHashes(data).of(string, string + size).view(np.int64)), pa.array(doc), pa.array(at)],
                                             names=["string", "doc", "at"])
    return expand


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with compressed texts, for joins that have to move them, and with what places a document:
    ``doc``, its id with null first, and ``version``, a hash of its text."""
    def pack(batches):
        press = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches):
            texts = [press.compress(t.encode()) if t else None for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()) if n == "text" else batch.column(n) for n in names], names=names)

    names = ["doc", "version", *docs.columns]
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 41).alias("version"), *docs.columns)
    return docs.mapInArrow(pack, StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo ``_packed``, some rows at a time."""
    press = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = pa.array([press.decompress(t).decode() if t else "" for t in part.column("text").to_pylist()], pa.string())
            yield from slices([part.set_column(part.schema.get_field_index("text"), "text", texts)])


def _with_repeats(docs: DataFrame, size: int) -> DataFrame:
    """Packed documents with ``runs`` and ``singles``: starts of the strings that also start earlier."""
    packed = _packed(docs)
    plain = docs.select("doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    plain = plain.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                         F.shiftrightunsigned(F.xxhash64("text"), 41).alias("version"), "text")
    anchors = plain.mapInArrow(_anchored(size), "anchor long, span long, doc long, at long")
    settled = (anchors.repartition("anchor").sortWithinPartitions("anchor", "span", "doc", "at")
               .mapInArrow(_settle, "doc long, at long, more int, kind int"))
    shared = saved(_listed(settled, F.col("more").cast("long"), F.col("kind")), "shared-runs")
    edges = packed.select("doc", "version", "text").join(shared.where(F.exists("runs", lambda r: r.bitwiseAND(F.lit(3)) == OPEN)), ["doc", "version"])
    strings = edges.mapInArrow(_strings(size), "string long, doc long, at long")
    singles = strings.repartition("string").sortWithinPartitions("string", "doc", "at").mapInArrow(_repeats, "doc long, at long")
    singles = saved(_listed(singles, F.lit(0).cast("long"), F.lit(EARLIER)).withColumnRenamed("runs", "singles"), "single-strings")
    earlier = shared.select("doc", "version", F.filter("runs", lambda r: r.bitwiseAND(F.lit(3)) == EARLIER).alias("runs"))
    release_shuffles(docs.sparkSession)
    return packed.join(earlier.join(singles, ["doc", "version"], "full"), ["doc", "version"], "left")


def _kept(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Flags of the bytes that no repeated string covers."""
    change = np.zeros(len(data) + 1, np.int64)
    for name in ("runs", "singles"):
        row, first, last, _ = _runs(batch, name)
        np.add.at(change, bounds[row] + first, 1)
        np.add.at(change, bounds[row] + last + size, -1)
    return np.cumsum(change)[:-1] == 0


def removal_report(docs: DataFrame, size: int = 100) -> DataFrame:
    """Per document: its UTF-8 bytes, those removed, the runs they form and the SHA-256 of what is left.

    A byte is removed if a ``size``-byte string over it also starts earlier, in a document with a smaller id or
    further left in the same one. Strings never cross documents. Null texts are empty. Null ids come first; rows that share
    an id are ordered by a hash of their text, and equal rows count as one document.
    """
    def report(batches):
        for batch in _texts(batches):
            data, bounds = utf8(batch.column("text"))
            keep = _kept(batch, data, bounds, size)
            begins = ~keep & np.concatenate([[True], keep[:-1]]) if len(keep) else keep
            inner = bounds[:-1][np.diff(bounds) > 0]
            begins[inner] = ~keep[inner]
            gone, runs = (np.concatenate([[0], np.cumsum(x)]) for x in (~keep, begins))
            sums = [hashlib.sha256(data[a:b][keep[a:b]].tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(x[bounds[1:]] - x[bounds[:-1]], pa.int64()) for x in (np.arange(len(data) + 1), gone, runs)),
                 pa.array(sums)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_repeats(docs.select("doc_id", "text"), size).select("doc_id", "text", "runs", "singles")
    return found.mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """The documents with repeated strings cut from ``text``; characters that a string covers only in part stay whole.

    All other columns are kept as they are. Null texts become empty.
    """
    def cut(batches):
        for batch in _texts(batches):
            data, bounds = utf8(batch.column("text"))
            keep = _kept(batch, data, bounds, size)
            lead = np.flatnonzero((data & 0xC0) != 0x80)
            if len(lead):
                keep = np.repeat(np.add.reduceat(keep, lead, dtype=np.int64) > 0, np.diff(np.append(lead, len(data))))
            left = np.concatenate([[0], np.cumsum(keep)])[bounds]
            texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[keep].tobytes()))
            columns = [texts.cast(pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    docs, restore = shielded(docs)
    names = docs.columns
    found = _with_repeats(docs, size).select(*names, "runs", "singles")
    return restore(found.mapInArrow(cut, docs.schema))
