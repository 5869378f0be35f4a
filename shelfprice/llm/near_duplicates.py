"""Near-duplicate documents by ProbMinHash, banding and verification.

Each distinct text gets a signature of its set of five-word shingles. A shingle arrives at random times, and every arrival
falls on one of the signature's places; a place keeps the shingle that arrives first. All shingles weigh the same, however
often a text repeats them, so two signatures agree in as many places as the sets overlap, which is what the comparison
measures. Shingles stop as soon as they would come too late for every place, so most arrive once.
Texts that agree on a band of places are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.components import connected_components
from shelfprice.llm.text_batches import byte_set, find_words, lower_ascii, mix, slices, utf8, window_hashes
from shelfprice.llm.workers import shielded
from shelfprice.session import materialize

SHINGLE_WORDS = 5
#: Texts of similarity 0.8 share no band with a chance of 3e-5.
BANDS, BAND_PLACES = 20, 4
#: Members of a group that one task compares at a time.
GROUP_BLOCK = 500
#: Members of a larger group that all others are compared with first.
PIVOTS = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (row, hash), by row.

    Words are lower-cased runs of letters and digits. A text of fewer than five words is one shingle.
    """
    data, bounds = utf8(batch.column("text"))
    words = find_words(lower_ascii(data), bounds, byte_set("alnum"))
    hashes, at = window_hashes(words, SHINGLE_WORDS)
    doc = words.doc[at]
    first = np.searchsorted(words.doc, np.arange(batch.num_rows + 1))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    whole = np.array([mix(np.cumsum(words.hash[first[d]:first[d + 1]] * _STEP))[-1] for d in short.tolist()], np.uint64)
    doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])])) if len(doc) else order
    return doc[new], hashes[new]


def signatures(doc: np.ndarray, hashes: np.ndarray, rows: int, places: int) -> np.ndarray:
    """ProbMinHash signatures: per row and place, the shingle with the first arrival there."""
    first = np.full(rows * places, np.inf)
    winner = np.zeros(rows * places, np.uint64)
    time = np.zeros(len(doc))
    turn = np.zeros(1, np.uint64)
    while len(doc):
        turn += _STEP
        draw = mix(hashes + turn)
        time = time - np.log((draw.astype(np.float64) + 1) / 2.0**64)
        place = doc * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        early = np.flatnonzero(time < first[place])
        np.minimum.at(first, place[early], time[early])
        won = early[time[early] == first[place[early]]]
        winner[place[won]] = hashes[won]
        go_on = time < first.reshape(rows, places).max(axis=1)[doc]
        doc, hashes, time = doc[go_on], hashes[go_on], time[go_on]
    return winner.reshape(rows, places)


def _band_keys(batches):
    for batch in slices(batches):
        doc, hashes = shingles(batch)
        rows = batch.num_rows
        places = signatures(doc, hashes, rows, BANDS * BAND_PLACES).reshape(rows, BANDS, BAND_PLACES)
        keys = np.zeros((rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_PLACES):
            keys = mix(keys * _STEP + places[:, :, i])
        some = np.bincount(doc, minlength=rows) > 0
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()),
                                         pa.array(keys[some].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), lists], names=["doc_id", "digest", "bands"])


def _shingle_sets(batches):
    for batch in slices(batches):
        doc, hashes = shingles(batch)
        bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
        sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.astype(np.uint32).view(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), sets], names=["digest", "shingles"])


def similar_members(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that connect all members whose sets have a Jaccard similarity of ``least`` or more, directly or through others.

    Every member is compared with all others unless both are known to be connected, so no link between groups is lost,
    while a group of n members gives n - 1 links.
    """
    size = np.array([len(s) for s in sets])
    vocabulary, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(size) - size
    common = np.add.reduceat(np.bincount(code)[code], starts) / size
    group, links = np.arange(len(sets)), []
    for i in np.argsort(-common, kind="stable").tolist():
        if (group == group[i]).sum() * 2 > len(sets) and links:
            continue  # the largest group's members are reached from all others
        own = np.zeros(len(vocabulary), bool)
        own[code[starts[i]:starts[i] + size[i]]] = True
        shared = np.add.reduceat(own[code], starts)
        near = np.flatnonzero((shared >= least * (size + size[i] - shared) - 1e-9) & (group != group[i]))
        for g, j in zip(*np.unique(group[near], return_index=True)):
            links.append((i, int(near[j])))
            group[group == g] = group[i]
    return links


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds what names a text: ``digest``, and ``id`` with the least number for null."""
    return (docs.withColumn("digest", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
            .withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))))


def _groups(n: int, links: list[tuple[int, int]]) -> np.ndarray:
    """The group of each of ``n`` members that the links leave."""
    group = np.arange(n)
    for i, j in links:
        group[group == group[j]] = group[i]
    return group


def _compare(members: DataFrame, docs: DataFrame, texts: DataFrame, least: float, *task: str) -> DataFrame:
    """Links (a, b) among the members (band, digest, pivot and ``task``) that share a task.

    Rows with a band say that member b is connected with the pivot a of this band.
    """
    wanted = members.select("digest").distinct().join(texts, "digest").select("digest", "first.id")
    sets = (docs.select("digest", "id", "text").join(wanted, ["digest", "id"], "left_semi")
            .mapInArrow(_shingle_sets, "digest string, shingles array<int>").dropDuplicates(["digest"]))

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("digest").to_pylist()
        values = [x.values.to_numpy(zero_copy_only=False) for x in table.column("shingles")]
        links = similar_members(values, least) if len(names) > 1 else []
        rows = [(names[i], names[j], None) for i, j in links]
        pivots = np.flatnonzero(table.column("pivot").to_numpy(zero_copy_only=False)).tolist()
        if pivots:
            band, group = table.column("band")[0].as_py(), _groups(len(names), links)
            rows += [(names[p], names[i], band) for p in pivots for i in np.flatnonzero(group == group[p]).tolist()]
        a, b, bands = zip(*rows) if rows else ((), (), ())
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "band": pa.array(bands, pa.int64())})

    return members.join(sets, "digest").groupBy("band", *task).applyInArrow(compare, "a string, b string, band long")


def _slot(parts: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("digest", "band", F.lit(salt)), parts).cast("int")


def _links(docs: DataFrame, signed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between distinct texts that connect all that are similar.

    Large buckets are cut into blocks, and each block is compared together with a few pivots of the whole bucket. Members
    that reach the pivot with the largest following are connected. Only the others are then compared with all blocks.
    """
    # A bucket whose members are the same as another's adds nothing, so each set of members is compared once.
    members = signed.select("digest", F.explode("bands").alias("band")).distinct()
    buckets = (members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("n") / GROUP_BLOCK).cast("int")
    members = materialize(members.join(buckets.select("band", blocks.alias("blocks")), "band")
                          .select("band", "digest", "blocks", _slot(F.col("blocks"), 0).alias("block")))
    large = members.where("blocks > 1")
    pivots = (large.groupBy("band", "blocks", _slot(F.lit(PIVOTS), 1)).agg(F.min("digest").alias("digest"))
              .select("band", "digest", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("pivot")))
    with_pivots = (large.select("band", "digest", "block", F.lit(False).alias("pivot")).unionByName(pivots)
                   .groupBy("band", "digest", "block").agg(F.max("pivot").alias("pivot")))
    small = members.where("blocks = 1").select("band", "digest", "block", F.lit(False).alias("pivot"))
    found = materialize(_compare(small.unionByName(with_pivots), docs, texts, least, "block"))
    links = found.where("band is null").select("a", "b")

    followers = found.where("band is not null").select("band", F.col("a").alias("pivot"), F.col("b").alias("digest")).distinct()
    best = (followers.groupBy("band", "pivot").agg(F.count("*").alias("n"))
            .groupBy("band").agg(F.max(F.struct("n", "pivot")).alias("best")).select("band", "best.pivot"))
    others = materialize(large.join(followers.join(best, ["band", "pivot"]), ["band", "digest"], "left_anti"))
    if others.isEmpty():
        return links
    parts = others.groupBy("band").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("parts"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    everyone = large.join(parts, "band").select("band", "digest", "block", each("parts").alias("part"))
    others = others.join(parts, "band").select("band", "digest", each("blocks").alias("block"), _slot(F.col("parts"), 2).alias("part"))
    pairs = everyone.unionByName(others).distinct().withColumn("pivot", F.lit(False))
    return links.union(_compare(pairs, docs, texts, least, "block", "part").select("a", "b"))


def _classes(docs: DataFrame, least: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows as (doc_id, digest), each text's class, and for each class the document that stands for it."""
    signed = materialize(docs.select("doc_id", "digest", "text").mapInArrow(_band_keys, "doc_id long, digest string, bands array<long>"))
    nameless = F.col("doc_id").isNull()
    rows = signed.groupBy("digest", "doc_id").agg(F.count("*").alias("rows"))
    texts = materialize(rows.groupBy("digest").agg(F.min(F.struct(
        nameless.alias("nameless"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "digest", "rows")).alias("first")))
    roots = connected_components(_links(docs, signed, texts, least))
    grouped = texts.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    classes = materialize(grouped.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("class_texts")))
    class_id = F.when(~F.col("c.first.nameless"), F.col("c.first.id")).alias("class_id")
    named = grouped.join(classes.alias("c"), "root").select("digest", class_id, "class_texts")
    return signed.select("doc_id", "digest"), named, classes.select("first.*")


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: (doc_id, class_id, class_texts), with the class's least doc_id and its number of distinct texts.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of ``least`` or more; a class
    holds everything linked. Equal texts are copies. Null and empty texts are copies of each other, and texts without
    words match only equal texts. Null ids never name a class that has another id.
    """
    rows, named, _ = _classes(_keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), least)
    return rows.join(named, "digest").select("doc_id", "class_id", "class_texts")


def keep_one_per_class(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that stand for their class of near duplicates, with all their columns.

    That is the one with the least doc_id. Of several rows with this id and text, one stays.
    """
    docs, restore = shielded(docs)
    keyed = _keyed(docs)
    _, _, first = _classes(_keyed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), least)
    kept = keyed.join(first.select("digest", "id", "rows"), ["digest", "id"])
    return restore(kept.where("rows = 1").unionByName(kept.where("rows > 1").dropDuplicates(["digest", "id"])))
