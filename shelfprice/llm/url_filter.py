"""URL filtering against large rule lists in a sorted digest array.

A rule is a host with a path prefix. Its 64-bit xxHash lies in a sorted array that tasks
memory-map; urls are probed for every rule that could fit them by vectorised binary search, and a
match counts only if the stored rule text is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.shared_arrays import map_array, share_array, spread

BLOCK_RULES = 5_000_000


def _split(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    stop = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host, rest = rest[:stop], rest[stop:]
    path = rest[:min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def _digests(texts: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts], dtype=np.uint64)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every url by the longest rule that fits it, or by the default.

    ``rules`` has (host, path, verdict). A rule fits its host and all subdomains, if the url's path
    starts with the rule's. Rules without a host, path or verdict are ignored. Repeated rules count once, and
    block wins over allow. A null url or one without ``://`` has no host and gets the default.
    """
    spark = pages.sparkSession
    rules = (rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict")))
    blocks = 1 + rules.count() // BLOCK_RULES
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # path lengths, not rules
    index = []
    for block in range(blocks):
        rows = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == block).toArrow().to_pydict()
        texts = [h + "\n" + p for h, p in zip(rows["host"], rows["path"])]
        keys = _digests(texts)
        order = np.argsort(keys, kind="stable")
        raw = [texts[i].encode() + b"\n" + rows["verdict"][i].encode() for i in order]
        ends = np.cumsum([len(x) for x in raw], dtype=np.int64)
        index.append(tuple(share_array(spark, x) for x in (keys[order], ends, np.frombuffer(b"".join(raw), np.uint8))))

    def judge(batches):
        for batch in batches:
            parts = [_split(url) for url in batch.column("url").to_pylist()]
            wanted, owner = [], []
            for row, (host, path) in enumerate(parts):
                labels = host.split(".") if host else []
                for i in range(len(labels)):
                    parent = ".".join(labels[i:]) + "\n"
                    fitting = [parent + path[:n] for n in lengths if n <= len(path)]
                    wanted += fitting
                    owner += [row] * len(fitting)
            best: dict[int, tuple[int, str, str]] = {}
            probes = _digests(wanted)
            for names in index:
                keys, ends, raw = map(map_array, names)
                which, at = spread(np.searchsorted(keys, probes, "left"), np.searchsorted(keys, probes, "right"))
                for w, i in zip(which.tolist(), at.tolist()):
                    host, path, verdict = bytes(raw[ends[i - 1] if i else 0:ends[i]]).decode().split("\n", 2)
                    if host + "\n" + path == wanted[w]:
                        best[owner[w]] = max(best.get(owner[w], (0, "", "")), (len(host + path), host + path, verdict))
            verdicts = [best.get(row, (0, None, default)) for row in range(len(parts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(x, pa.string()) for x in (
                    [h for h, _ in parts], [p for _, p in parts], [v[1] for v in verdicts], [v[2] for v in verdicts]))],
                names=["page_id", "host", "path", "rule", "verdict"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url")
    return pages.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
