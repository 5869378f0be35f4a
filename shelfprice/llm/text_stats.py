"""Counts that describe the form of a text, for whole slices at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfprice.llm.text_batches import RangeHashes, byte_set, find_words, mix, utf8, window_hashes

SYMBOLS = b"#*$%&|<>"

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks"]


def _per_doc(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _in_doc(doc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes that are only equal for equal values of the same text."""
    return mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it equal to an earlier one, and does it occur more than once?"""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, often = np.ones(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        earlier[np.minimum.reduceat(order, np.flatnonzero(np.append(True, ~same)))] = False
    often[order[1:][same]] = often[order[:-1][same]] = True
    return earlier, often


def text_stats(column: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words split at white space and their characters, symbols, lines with a word that equal an
    earlier line, words inside 8-word windows that occur at least twice, distinct words, capitals and
    punctuation marks. A null text has none."""
    data, bounds = utf8(column)
    rows, n = len(column), len(data)
    words = find_words(data, bounds, byte_set("space"))
    first = np.searchsorted(words.doc, np.arange(rows + 1))
    inside = byte_set("space")[data]
    out = {"n_words": np.diff(first), "word_chars": _per_doc(inside & ((data & 0xC0) != 0x80), bounds)}
    out["n_symbols"] = _per_doc(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), bounds)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < n]
    ends = np.minimum(np.append(starts[1:], n), n)
    ends = ends - (data[ends - 1] == 10) if n else ends
    has_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_doc = np.searchsorted(bounds, starts, side="right") - 1
    hashes = RangeHashes(data) if n else None
    same = _again(_in_doc(line_doc, hashes.of(starts, ends)))[0] if n else np.zeros(0, bool)
    out["n_dup_lines"] = np.bincount(line_doc[same], minlength=rows)

    windows, at = window_hashes(words, 8)
    at = at[_again(_in_doc(words.doc[at], windows))[1]]
    change = np.zeros(len(words.hash) + 1, np.int64)
    change[at] += 1
    change[at + 8] -= 1
    out["n_repeat_words"] = _per_doc(np.cumsum(change)[:-1] > 0, first)

    new = ~_again(_in_doc(words.doc, words.hash))[0]
    out["n_distinct_words"] = np.bincount(words.doc[new], minlength=rows)
    out["n_upper"] = _per_doc((data >= 65) & (data <= 90), bounds)
    out["n_marks"] = _per_doc((data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 122) & (data < 127), bounds)
    return out
