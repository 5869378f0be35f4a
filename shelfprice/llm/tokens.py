"""Token ids of whole texts from a public tokenizer file.

A tokenizer that drops white space gives a text the ids of its blank-separated chunks in
turn, so each task encodes every distinct chunk once and joins the remembered ids.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm.text_batches import slices

#: Letters whose lower case and byte form need no context.
_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Marks that a tokenizer takes as one run after a word; an apostrophe may begin an ending instead.
_MARKS = "".join(c for c in string.punctuation if c != "'")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few megabytes at any corpus size) to the tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as fh:
        return spark.sparkContext.broadcast(fh.read())


class ChunkEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering up to ``keep`` chunks."""

    def __init__(self, spec: str, keep: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(spec)
        self.letters = Tokenizer.from_str(spec)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.keep = keep
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        probe = "Añb, cd.\nef"
        if self.encode([probe])[0] != np.array(self.whole.encode(probe, add_special_tokens=False).ids, "<u4").tobytes():
            raise ValueError("the tokenizer must lower-case texts, drop white space and split marks from letters")

    @staticmethod
    def _ids(tokenizer, chunks: list[str]) -> list[bytes]:
        got = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        cuts = np.searchsorted(np.array(got.word_ids, dtype=np.int64), np.arange(len(chunks) + 1)) * 4
        raw, cuts = np.array(got.ids, dtype="<u4").tobytes(), cuts.tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, chunks: set[str]) -> None:
        plain, stems, ends, other = [], [], [], []
        for chunk in chunks:
            stem = chunk.rstrip(_MARKS)
            if stem.isalpha() and (stem.isascii() or _LATIN.fullmatch(stem)):
                plain.append(chunk)
                stems.append(stem.lower())
                ends.append(chunk[len(stem):])
            else:
                other.append(chunk)
        if len(self.stems) > self.keep:
            self.stems.clear()
        for known, tokenizer, parts in ((self.stems, self.letters, stems), (self.marks, self.whole, ends)):
            new = list(set(parts).difference(known))
            known.update(zip(new, self._ids(tokenizer, new)))
        self.known.update(zip(plain, map(bytes.__add__, map(self.stems.__getitem__, stems), map(self.marks.__getitem__, ends))))
        self.known.update(zip(other, self._ids(self.whole, other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*parts)
        if len(self.known) > self.keep:
            self.known.clear()
        self._learn(new.difference(self.known))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> ChunkEncoder:
    return ChunkEncoder(spec)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int | None
            ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with each text's ids; a null text counts as empty. Any end id is appended."""
    encoder = _encoder(tokenizer.value)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    for part in slices(batches):
        texts = [text or "" for text in part.column("text").to_pylist()]
        yield part, [ids + end for ids in encoder.encode(texts)]
