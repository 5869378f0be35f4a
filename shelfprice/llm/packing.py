"""Packing documents into fixed-length training sequences.

Texts are encoded, cut at the sequence length, and packed by shortest-pack-first over the
histogram of piece lengths: the driver handles counts of at most ``size`` lengths, whatever
the corpus. Pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.tokens import encoded, share_tokenizer
from shelfprice.session import materialize

PIECES = "part int, nth long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_histogram(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, first sequence, offset).

    Lengths go longest first, each into the packs that are shortest so far; packs with the same
    pattern are one entry with a count. It begins with as many empty packs as the tokens need
    at least, so packs fill evenly, and opens more only for pieces that fit in none. Each
    length splits at most one entry, so the number of patterns never exceeds the number of
    lengths by much.
    """
    total = sum(length * n for length, n in counts.items())
    # fill -> entries of (count, last piece, shift); pack i of an entry has the piece's rank plus shift plus i.
    packs: dict[int, list] = {0: [(-(-total // size), None, 0)]}
    fills = [0]
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            while fills and not packs.get(fills[0]):
                packs.pop(heapq.heappop(fills), None)
            if not fills or fills[0] + length > size:
                packs.setdefault(0, []).append((-(-left // (size // length)), None, 0))
                heapq.heappush(fills, 0)
            fill = fills[0]
            count, piece, shift = packs[fill].pop()
            n = min(left, count)
            if n < count:
                packs[fill].append((count - n, piece, shift + n))
            if fill + length not in packs:
                packs[fill + length] = []
                heapq.heappush(fills, fill + length)
            packs[fill + length].append((n, (piece, shift, length, fill, rank), 0))
            rank, left = rank + n, left - n
    rows, sequence = [], 0
    for fill, entries in sorted(packs.items()):
        for n, piece, shift in entries if fill else []:
            while piece:
                piece, earlier, length, offset, rank = piece
                rows.append((length, rank + shift, sequence, offset))
                shift += earlier
            sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, size: int, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode whole texts and cut them every ``size`` ids; ``nth`` counts a task's pieces of equal length."""
    vocabulary = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch, ids in encoded(batches, vocabulary, end_id):
            rows = []
            for doc, raw in zip(batch.column("doc_id").to_pylist(), ids):
                n = len(raw) // 4
                for start in range(0, n, size):
                    length = min(size, n - start)
                    rows.append((part, int(seen[length]), doc, start, length, zlib.crc32(raw[4 * start:4 * (start + length)]), n))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.int64()] * 6)],
                names=["part", "nth", "doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, size: int = 4096, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, one row per piece.

    Only documents longer than that are cut. Every document ends with the end id; a null or empty text is that id alone. Repeated rows
    and repeated or null ids are packed as separate documents.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, size, tokenizer, end_id))
    counts = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # size rows at most
    places = spark.sparkContext.broadcast(pack_histogram(histogram, size))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("nth")).alias("rank"))

    def place(batches):
        length, rank, sequence, offset = places.value.T
        keys = (length << 48) + rank
        for batch in batches:
            own_rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + own_rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + own_rank - rank[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")
