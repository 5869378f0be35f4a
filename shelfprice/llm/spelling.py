"""Spelling variants of a corpus's words, found through a dictionary of trie-node pairs.

Every prefix of a word is a node of a trie, and every suffix a node of the trie of the reversed words. A place in a word
is then a pair of whole numbers. Words that differ in one letter share the nodes on both sides of it; a word without one letter of another has
the same nodes around the gap. Grouping these pairs gives all neighbours exactly, with no comparison of strings. A group holds
words that are equal but for one letter, so it is never larger than the alphabet.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.llm.text_batches import utf8
from shelfprice.llm.workers import saved
from shelfprice.operators.numbering import number_rows
from shelfprice.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
PART_BITS = 40


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, of this length or more, and how often they occur."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_letters},}}+)"), F.lit(1)))
    words = docs.select(runs.alias("run")).select(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class _Trie:
    """Numbers the nodes of sorted words, batch by batch: a word has those it shares with the word before, and new ones.

    A new node's number comes from its place among all letters of the partition.
    """

    def __init__(self, part: int, word: str = "", nodes: np.ndarray = np.zeros(1, np.int64)):
        self.letters, self.word, self.nodes = (part + 1) << PART_BITS, word, nodes

    def number(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nodes of each word's prefixes, from the empty one to the word; where each word's begin; all letters."""
        words = pa.concat_arrays([pa.array([self.word]), words.cast(pa.string())])
        data, bounds = utf8(words)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        length = np.diff(first)
        begin = first[:-1] + np.arange(len(length))  # one node more than letters
        nodes = np.zeros(len(codes) + len(length), np.int64)
        nodes[:len(self.nodes)] = self.nodes
        base = self.letters - length[0]
        active, same = np.arange(1, len(length)), np.ones(len(length), bool)
        for depth in range(1, int(length[1:].max(initial=0)) + 1):
            active = active[length[active] >= depth]
            at, before = first[active] + depth - 1, first[active - 1] + depth - 1
            same[active] &= (length[active - 1] >= depth) & (codes[np.minimum(before, len(codes) - 1)] == codes[at])
            owner = np.maximum.accumulate(np.where(same[active], 0, active))
            old = nodes[min(depth, length[0])]
            nodes[begin[active] + depth] = np.where(owner > 0, base + first[owner] + depth, old)
        self.letters = base + len(codes)
        self.word, self.nodes = words[-1].as_py(), nodes[begin[-1]:]
        return nodes[length[0] + 1:], np.append(begin[1:], len(nodes)) - length[0] - 1, codes[length[0]:]


def _shared(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def trie_nodes(words: DataFrame) -> DataFrame:
    """(id, nodes, new_letter) from (id, word) with distinct words: the trie node of every prefix, from the empty one on.

    ``new_letter`` tells for each letter whether it differs from the one before. The words are sorted over all tasks. Where a
    partition begins, the nodes on the way to the last word before it are handed on; only these border words reach the driver.
    """
    rows = materialize(words.orderBy("word").withColumn("part", F.spark_partition_id()))

    def ends(batches):
        trie = first = None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
                trie, first = trie or _Trie(part), batch.column("word")[0].as_py() if trie is None else first
                trie.number(batch.column("word"))
        if trie:
            yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [trie.word], "nodes": [trie.nodes.tolist()]})

    start, word, nodes = {}, "", np.zeros(1, np.int64)
    for r in sorted(rows.select("part", "word").mapInArrow(ends, "part long, first string, last string, nodes array<long>").collect()):
        start[r.part] = word, nodes
        inherited = min(_shared(word, r.first), _shared(r.first, r.last)) + 1
        word, nodes = r.last, np.concatenate([nodes[:inherited], np.array(r.nodes, np.int64)[inherited:]])

    def number(batches):
        trie = None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
                trie = trie or _Trie(part, *start[part])
                found, begin, codes = trie.number(batch.column("word"))
                new = np.append(True, codes[1:] != codes[:-1])
                letters = begin - np.arange(len(begin))
                new[letters[:-1][np.diff(letters) > 0]] = True
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), pa.LargeListArray.from_arrays(begin, found).cast(pa.list_(pa.int64())),
                    pa.LargeListArray.from_arrays(letters, pa.array(new)).cast(pa.list_(pa.bool_()))], names=["id", "nodes", "new_letter"])

    return rows.mapInArrow(number, "id long, nodes array<long>, new_letter array<boolean>")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) from (id, word): the words one inserted, deleted or replaced letter away, and the greatest id of them.

    ``best`` is only right where it is greater than the word's own id; no word without a near one appears.
    """
    before = trie_nodes(words).select("id", "nodes", "new_letter")
    after = trie_nodes(words.select("id", F.reverse("word").alias("word"))).select("id", F.reverse("nodes").alias("after"))
    places = before.join(after, "id").select("id", F.posexplode(F.arrays_zip("nodes", "after", "new_letter")), "after")
    # A letter skipped joins the nodes on both of its sides; an insertion point is a place with nothing between them.
    # Of equal letters in a row only the first counts as the one that a shorter word lacks.
    following = F.try_element_at("after", F.col("pos") + 2)
    pair = lambda after, kind: F.struct(F.col("col.nodes").alias("before"), after.alias("after"), kind.alias("kind"))
    pairs = places.select("id", F.inline(F.array(
        pair(F.col("col.after"), F.lit(0)), pair(following, F.when(F.col("col.new_letter"), 1).otherwise(2))))).where("after is not null")

    group = Window.partitionBy("before", "after")
    skipped, first, shorter = F.col("kind") > 0, F.col("kind") == 1, F.col("kind") == 0
    count = lambda rows: F.count(F.when(rows, 1)).over(group)
    best = lambda rows: F.max(F.when(rows, F.col("id"))).over(group)
    found = pairs.select("id", "kind", count(skipped).alias("n_skipped"), count(first).alias("n_first"), best(skipped).alias("best_skipped"),
                         best(first).alias("best_first"), best(shorter).alias("shorter"))
    n_near = (F.when(shorter, F.col("n_first")).otherwise(F.col("n_skipped") - 1)
              + F.when(first & F.col("shorter").isNotNull(), 1).otherwise(0))
    greatest = F.when(shorter, F.col("best_first")).when(first, F.greatest("best_skipped", "shorter")).otherwise(F.col("best_skipped"))
    return (found.select("id", n_near.alias("n_near"), greatest.alias("best")).where("n_near > 0")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best")))


def variant_groups(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) from (word, n) with distinct words.

    ``form`` is the usual spelling: the most frequent near word (on ties the first in code-point order) if it occurs at least ``factor``
    times as often, else null. ``root`` is where the forms lead to in the end, the word itself without one. Words are compared
    by code points. Null and empty words are left out.
    """
    words = words.where("word != ''").select("word", "n")
    # Ids rise with the count, and on ties fall in code-point order, so the best near word is the one with the greatest id.
    words = saved(number_rows(words, [F.col("n").asc(), F.col("word").desc()], 0, "id"), "words")
    near = saved(near_words(words.select("id", "word")), "near-words")
    target = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = saved(near.where("best > id").join(words, "id").join(target, "best").where(F.col("form_n") >= factor * F.col("n"))
                  .select("id", "best", "form", "form_n"), "forms")
    # Each form is at least ``factor`` times as frequent, so a chain is short; every round doubles the steps taken.
    roots = forms.select("id", F.col("best").alias("root"))
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.select("id", "root")
        if longer.where("moved").isEmpty():
            break
    named = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return (words.join(near.select("id", "n_near"), "id", "left").join(forms.join(named, "id"), "id", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
