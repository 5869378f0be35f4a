"""Near duplicates, repeated spans and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from shelfprice.llm import decontamination, near_duplicates, repeated_spans
from tests.llm.conftest import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingles(text: str) -> frozenset:
    words = WORD.findall(text.lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset([text])


def _classes(texts) -> dict[str, str]:
    distinct = sorted({t or "" for _, t in texts})
    root = {t: t for t in distinct}
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            x, y = _shingles(a), _shingles(b)
            if len(x & y) >= 0.8 * len(x | y) and root[a] != root[b]:
                old = root[a]
                root = {t: root[b] if r == old else r for t, r in root.items()}
    return root


def test_classes_hold_all_similar_texts(docs, texts, no_docs):
    root = _classes(texts)
    first = {}
    for i, t in texts:
        r = root[t or ""]
        first[r] = min((x for x in (first.get(r), i) if x is not None), default=None)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in got) == Counter((i, first[root[t or ""]]) for i, t in texts)
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len(first) and {r.doc_id for r in rows} == set(first.values()) and {(r.digest, r.version) for r in rows} == {("own", 7)}


def test_repeated_lines_do_not_hide_near_copies(spark, docs):
    """Texts whose near copy repeats one line a hundred times. All words are made up."""
    rng, rows = random.Random(8), []
    for i in range(40):
        text, line = " ".join(words(rng, 160)), " ".join(words(rng, 20))
        rows += [(2 * i, text), (2 * i + 1, text + f"\n{line}" * 100)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(i, i - i % 2) for i in range(80)}


def test_large_groups_are_compared_through_pivots(spark, docs, texts, monkeypatch):
    """Groups far larger than a block: copies of one text with a few words changed, and a chain whose ends differ. All words are made up."""
    rng = random.Random(12)
    base, chain = words(rng, 120), words(rng, 120)
    rows = []
    for i in range(60):
        near = list(base)
        near[rng.randrange(120)] = f"new{i}"
        rows.append(" ".join(near))
    for i in range(30):
        chain[4 * i] = f"step{i}"
        rows.append(" ".join(chain))
    for i in range(30):  # shares much of the first text, yet is similar to none
        rows.append(" ".join(base[:70] + words(rng, 50)))
    table = list(enumerate(rows)) + texts
    table = [(i, t) for i, (_, t) in enumerate(table)]
    root, first = _classes(table), {}
    for i, t in table:
        first.setdefault(root[t or ""], i)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(i, first[root[t or ""]]) for i, t in table}


def test_large_groups_are_compared_in_full():
    rng = np.random.default_rng(3)
    base = np.arange(200)
    sets = [np.unique(np.concatenate([base[n:], 1000 * i + np.arange(n)])) for i, n in enumerate(rng.integers(0, 40, 80))]
    links = near_duplicates.similar_members(sets, 0.8)
    group = list(range(80))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            assert group[i] == group[j] or common < 0.8 * (len(a) + len(b) - common)


def _kept(texts, size):
    """Kept bytes of each distinct (doc_id, text), in the order that the operator documents for ids; one text per id is checked."""
    seen, out = set(), {}
    for i, t in sorted(texts, key=lambda r: -1 if r[0] is None else r[0]):
        data = (t or "").encode()
        keep = np.ones(len(data), bool)
        for at in range(len(data) - size + 1):
            piece = data[at:at + size]
            if piece in seen:
                keep[at:at + size] = False
            seen.add(piece)
        out[i] = data, keep
    return out


def test_repeated_spans(spark, docs, texts, no_docs):
    unique = [(i, t) for i, t in dict(reversed(texts)).items() if i is not None]
    table = spark.createDataFrame(unique, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_spans.removal_report(table).collect()}
    for i, (data, keep) in _kept(unique, 100).items():
        runs = int((~keep & np.append(True, keep[:-1])).sum()) if len(keep) else 0
        left = hashlib.sha256(np.frombuffer(data, np.uint8)[keep].tobytes()).hexdigest()
        assert tuple(got[i]) == (i, len(data), int((~keep).sum()), runs, left)
    assert repeated_spans.removal_report(docs).count() == len(texts)
    cut = repeated_spans.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts) and cut.where("digest = 'own' and version = 7").count() == len(texts)
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_benchmark_passages(spark, docs, texts, no_docs):
    source = dict((i, t) for i, t in texts if t)
    words = WORD.findall(source[4])
    items = [(1, " ".join(words[5:30]).upper()), (2, "nothing of this occurs " * 5), (3, "One two"), (4, None), (5, ""), (None, source[6]),
             (10, " ".join(words[20:33])), (10, " ".join(words[20:33]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s or "")
    windows = {}
    for i, t in items:
        w = WORD.findall(lower(t))
        for at in range(max(1, len(w) - 12)) if w and i is not None else []:
            windows.setdefault(tuple(w[at:at + 13]), set()).add(str(i))
    want = Counter()
    for i, t in texts:
        w, hit, found = WORD.findall(lower(t)), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        want[i, len(w), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = decontamination.find_passages(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids), r.contaminated) for r in got) == want
    assert decontamination.keep_clean(docs, bench).count() == sum(n for k, n in want.items() if not k[4])
    assert decontamination.find_passages(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_passages(no_docs, bench).count() == 0
