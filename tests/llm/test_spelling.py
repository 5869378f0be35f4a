"""Spelling variants against a search through all strings one letter away. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shelfprice.llm import spelling


def _expected(counts: dict[str, int], factor: int = 10) -> set:
    places, near, form = defaultdict(set), defaultdict(set), {}
    for w in counts:
        for i in range(len(w) + 1):
            places[w[:i], w[i:]].add(w)
            if i < len(w):
                places[w[:i], w[i + 1:]].add(w)
    for group in places.values():
        for w in group:
            near[w] |= group - {w}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= factor * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _words(seed: int, n: int) -> dict[str, int]:
    rng, counts = random.Random(seed), {}
    for _ in range(n):
        word = "".join(rng.choices("aabé", k=rng.randint(1, 7)))
        counts[word] = rng.choice([2, 3, 30, 40, 500])
    return counts


def test_groups_equal_exhaustive_search(spark, docs):
    counts = _words(1, 600) | {"x" * 3000: 5, "x" * 2999: 70, "x" * 2998 + "y": 2, "𝄞a": 2, "𝄞": 40}
    words = spark.createDataFrame([*counts.items(), (None, 3), ("", 9)], "word string, n long").repartition(5)
    assert {tuple(r) for r in spelling.variant_groups(words).collect()} == _expected(counts)
    assert spelling.variant_groups(words.limit(0)).count() == 0


def test_nodes_are_prefixes(spark, docs):
    """Over all partitions, two prefixes have the same node exactly if they are equal."""
    words = list(_words(2, 300))
    table = spark.createDataFrame(list(enumerate(words)), "id long, word string").repartition(4)
    node, seen = {}, set()
    for r in spelling.trie_nodes(table).collect():
        word = words[r.id]
        assert r.new_letter == [i == 0 or word[i] != word[i - 1] for i in range(len(word))]
        for i, at in enumerate(r.nodes):
            assert node.setdefault(word[:i], at) == at
        seen.add(r.id)
    assert len(set(node.values())) == len(node) and len(seen) == len(words)


def test_word_counts(docs, texts):
    runs = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    lower = Counter()
    for w, n in runs.items():
        lower["".join(c.lower() if c.isascii() else c for c in w)] += n
    got = {r.word: r.n for r in spelling.count_words(docs, 5, 2).collect()}
    assert got == {w: n for w, n in lower.items() if n >= 2}
