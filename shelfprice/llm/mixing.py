"""Mixing overlapping sources to target weights by a min-cost flow.

Documents are added up by membership pattern, the set of sources that they belong to. A flow then routes the words of
each pattern to the targets of its sources; every further repetition of the same words costs more, so none is repeated
while words that were used less can fill the same target. What a pattern has to give is then shared out evenly over its text lengths, and a
seeded order picks the documents of each length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.llm.text_batches import byte_set, utf8
from shelfprice.llm.workers import saved
from shelfprice.operators.joins import join_unique_dimension
from shelfprice.operators.numbering import number_rows

MIX_COLUMNS = "sources array<string>, targets array<double>, source_sizes array<long>, whole long, rest long, words long"


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text, split at blanks and control white space; a null text has none."""
    data, bounds = utf8(texts)
    inside = byte_set("space")[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    return pa.array(np.diff(np.concatenate([[0], np.cumsum(first)])[bounds]))


def source_targets(sizes: dict, weights: Sequence[float], share: float, repeats: int, total: int) -> dict:
    """Words wanted of each source: ``share * total`` by weight, at most ``repeats`` times the source's size.

    Sources take the weights in code-point order, null last, again from the first once they run out. What a source
    can't give is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, order, share * total
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if each * weight[s] > repeats * sizes[s]]
        targets |= {s: float(repeats * sizes[s]) for s in full} if full else {s: each * weight[s] for s in open_}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(words: Sequence[int], members: Sequence[Sequence], targets: dict, repeats: int) -> list[int]:
    """Words to take of each pattern: the fullest targets with the fewest repetitions.

    ``members`` holds each pattern's sources. Words used for the r-th time cost r, so the flow is extended one repetition
    at a time along shortest paths. A path can let another pattern fill part of a source's target, so that the pattern it starts
    from gets room, but no pattern ever gives less in the end.
    """
    room = {s: round(t) for s, t in targets.items()}
    flow = [dict.fromkeys(m, 0) for m in members]
    giving: dict = {s: {} for s in targets}  # source -> patterns whose words it holds
    taken = [0] * len(words)
    for repeat in range(1, repeats + 1):
        for start in range(len(words)):
            while (spare := repeat * words[start] - taken[start]) > 0:
                # from a pattern to any of its sources; from a source back to a pattern whose words it holds
                before, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "s" and room[at] > 0:
                        end = node
                    for step in ([("s", s) for s in flow[at]] if kind == "p" else [("p", p) for p in giving[at]]):
                        if step not in before:
                            before[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while before[path[-1]]:
                    path.append(before[path[-1]])
                path = [at for _, at in reversed(path)]  # pattern, source, pattern, ..., source
                back = list(zip(path[1::2], path[2::2]))
                amount = min(spare, room[path[-1]], *(flow[p][s] for s, p in back))
                for p, s in zip(path[::2], path[1::2]):
                    flow[p][s] += amount
                    giving[s][p] = True
                for s, p in back:
                    flow[p][s] -= amount
                    if not flow[p][s]:
                        del giving[s][p]
                room[path[-1]] -= amount
                taken[start] += amount
    return taken


def _picks(lengths: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length one pattern gives once more than the others, to reach its remaining words."""
    lengths = lengths.sort_values("size", ascending=False)
    rest, words = int(lengths["rest"].iloc[0]), int(lengths["words"].iloc[0])
    size, n = lengths["size"].tolist(), lengths["n"].tolist()
    picked = [c * rest // words if words else 0 for c in n]
    left = rest - sum(s * p for s, p in zip(size, picked))
    for i, s in enumerate(size):
        more = min(n[i] - picked[i], left // s) if s else 0
        picked[i], left = picked[i] + more, left - more * s
    spare = [i for i, s in enumerate(size) if s and picked[i] < n[i]]
    if spare and 2 * left > size[spare[-1]]:  # one document more comes nearer
        picked[spare[-1]] += 1
    return lengths.assign(picked=picked)[["class", "first", "whole", "picked", "targets", "source_sizes"]]


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """How often to take each document so that every source gives its share of the mix.

    ``sources`` is an array of the names that a document belongs to; null is a name like any other. The mix has ``share`` times the
    words of all documents, divided among the sources by ``source_targets``. Documents are taken whole, at most ``repeats`` times.

    Returns (doc_id, size, sources, source_sizes, targets, times, taken): the words of the text, its distinct sources with their
    sizes and targets in words, how often it is taken, and the words this gives. Null and empty texts give none.
    Repeated rows are documents of their own. Documents without any source are never taken. One row for each distinct
    pattern passes through the driver. The same rows and seed give the same mix.
    """
    names = F.coalesce(sources.cast("array<string>"), F.array().cast("array<string>"))
    sized = saved(docs.select("doc_id", F.array_sort(F.array_distinct(names)).alias("sources"), count_words("text").alias("size")), "sizes")
    patterns = [(r.sources, r.words) for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()]
    sizes: dict = {}
    for names, words in patterns:
        for s in names:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, share, repeats, sum(words for _, words in patterns))
    taken = route([w for _, w in patterns], [names for names, _ in patterns], targets, repeats)
    plan = sized.sparkSession.createDataFrame(
        [(names, [targets[s] for s in names], [sizes[s] for s in names], *divmod(t, w or 1), w) for (names, w), t in zip(patterns, taken)],
        MIX_COLUMNS)

    sized = sized.withColumn("class", F.struct("sources", "size")).drop("sources", "size")
    placed = number_rows(sized, ["class", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], 0, "place")
    lengths = placed.groupBy("class").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    lengths = lengths.join(plan, F.col("class.sources") == plan["sources"]).select(
        "class", "class.size", "n", "first", "whole", "rest", "words", F.to_json("sources").alias("pattern"), "targets", "source_sizes")
    picks = lengths.groupBy("pattern").applyInPandas(
        _picks, "class struct<sources:array<string>,size:long>, first long, whole long, picked long, targets array<double>, source_sizes array<long>")
    times = F.col("whole") + (F.col("place") - F.col("first") < F.col("picked")).cast("long")
    return (join_unique_dimension(placed, picks, "class").withColumn("times", times)
            .select("doc_id", "class.size", "class.sources", "source_sizes", "targets", "times", (F.col("times") * F.col("class.size")).alias("taken")))
