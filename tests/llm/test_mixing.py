"""Source mixes: targets, flows against exhaustive search, and the chosen documents."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import mixing


def test_targets_share_out_what_small_sources_lack():
    got = mixing.source_targets({"a": 100, "b": 10, None: 50, "c": 40}, (5, 2, 1), 1.5, 2, 200)
    assert got == {"a": 150, "b": 20, "c": 30, None: 100}  # null comes last and takes the first weight again
    assert mixing.source_targets({}, (1,), 1.5, 2, 0) == {}
    assert mixing.source_targets({"a": 0}, (1,), 1.5, 2, 0) == {"a": 0}


def _cheapest(words, members, targets, repeats):
    """(-words taken, cost) of the best flow, by trying every one."""
    best = None
    ways = [[split for split in itertools.product(range(repeats * w + 1), repeat=len(m)) if sum(split) <= repeats * w]
            for w, m in zip(words, members)]
    for flows in itertools.product(*ways):
        used = dict.fromkeys(targets, 0)
        for m, split in zip(members, flows):
            for s, f in zip(m, split):
                used[s] += f
        if all(used[s] <= targets[s] for s in targets):
            key = -sum(map(sum, flows)), _cost(words, list(map(sum, flows)))
            best = key if best is None else min(best, key)
    return best


def _cost(words, taken):
    return sum(sum(i // w for i in range(t)) for w, t in zip(words, taken) if w)


@pytest.mark.parametrize("seed", range(12))
def test_flow_is_largest_and_cheapest(seed):
    rng = random.Random(seed)
    members = [["a"], ["a", "b"], ["b", "c"], ["c"]]
    words = [rng.randint(0, 3) for _ in members]
    targets = {s: rng.randint(0, 6) for s in "abc"}
    taken = mixing.route(words, members, targets, 2)
    assert all(t <= 2 * w for t, w in zip(taken, words))
    assert (-sum(taken), _cost(words, taken)) == _cheapest(words, members, targets, 2)


def test_mix_of_odd_documents(docs, texts, no_docs):
    sources = F.when(F.col("doc_id") % 5 == 0, F.array("source", "lang")).otherwise(F.array("source"))
    got = mixing.mix_sources(docs, sources).collect()
    assert sorted(got, key=repr) == sorted(mixing.mix_sources(docs.repartition(5), sources).collect(), key=repr)
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in texts)
    assert all(r.times in (0, 1, 2) and r.taken == r.times * r.size for r in got)
    targets = {s: t for r in got for s, t in zip(r.sources, r.targets)}
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in got)) < 1e-6

    taken, longest = Counter(), Counter()
    for r in mixing.mix_sources(docs, F.array("source")).collect():
        taken[r.sources[0], r.targets[0]] += r.taken
        longest[r.sources[0]] = max(longest[r.sources[0]], r.size)
    assert all(abs(n - target) <= longest[source] / 2 for (source, target), n in taken.items())
    assert mixing.mix_sources(no_docs, F.array("source")).count() == 0


def test_documents_without_source_or_words(spark, docs):
    rows = [(1, "a b c", None), (2, None, ["x"]), (3, "", ["x"]), (4, "one", []), (None, "two three", ["x", "x"])]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, s array<string>"), F.col("s")).collect()
    assert {(r.doc_id, r.size, r.taken) for r in got} == {(1, 3, 0), (2, 0, 0), (3, 0, 0), (4, 1, 0), (None, 2, 4)}
