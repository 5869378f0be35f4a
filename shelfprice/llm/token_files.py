"""Token ids stored as ORC files in document order.

ORC packs the integer ids with its run-length encoding, keeps row indexes and a Bloom
filter on ``doc_id`` in every stripe, and lets readers take stripes in parallel or skip
them from their metadata. Each writing task holds one range of document ids.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.llm.tokens import encoded, share_tokenizer

STORED = "shard int, doc_id long, shard_start long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      stripe_bytes: int = 64 << 20) -> None:
    """Encode every whole text and write (doc_id, ids) in ascending doc_id order.

    A null text has only the end id. Null document ids come first; rows with equal ids are
    ordered by text. ``shard_start`` counts the ids before a document in its own file.
    """
    vocabulary = share_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches):
        shard, start = TaskContext.get().partitionId(), 0
        for part, ids in encoded(batches, vocabulary, end_id):
            sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), shard, np.int32)), part.column("doc_id").cast(pa.int64()),
                pa.array(start + bounds[:-1]), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values),
            ], names=["shard", "doc_id", "shard_start", "ids"])
            start += int(bounds[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(encode, STORED).write.format("orc")
     .option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.create.index", "true").option("orc.row.index.stride", 1000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .save(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows; a list of ids lets the reader skip stripes by range and Bloom filter."""
    stored = spark.read.schema(STORED).orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ids of all documents before it, its number of ids and their CRC-32."""
    stored = read_token_files(spark, path)

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            raw = lists.flatten().to_numpy(zero_copy_only=False).astype("<i4").tobytes()
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.concatenate([[0], np.cumsum(sizes * 4)]).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), batch.column("shard_start"), pa.array(sizes),
                 pa.array(sums, pa.int64())], names=["shard", "doc_id", "shard_start", "n_tokens", "ids_crc32"])

    rows = stored.mapInArrow(check, "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long")
    # One row per written file, so this table is as small as the list of files.
    files = stored.groupBy("shard").agg(F.sum(F.size("ids").cast("long")).alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(files), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
