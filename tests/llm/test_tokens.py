"""Token files, packing and length totals against direct encoding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfprice.llm import packing, token_files, token_histogram
from shelfprice.llm.tokens import ChunkEncoder, default_tokenizer


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_chunks_give_the_ids_of_whole_texts(encode):
    with open(default_tokenizer(), encoding="utf-8") as fh:
        encoder = ChunkEncoder(fh.read(), keep=5)
    odd = ["", " ", "Don't <|endoftext|> x's 'tis", "é ́a ÀÉß ΣΑΣ İ", "a.b,c -- d_e! #1 12a b c\r\n\td", "ªº º. :) ... '' ?!"]
    for text in odd * 2:
        assert encoder.encode([text])[0] == encode(text)[:-1].tobytes()


def test_token_files_round_trip(spark, docs, texts, encode, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path)
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    ids = [encode(t) for _, t in ordered]
    starts = np.cumsum([0] + [len(x) for x in ids])
    got = sorted(token_files.token_checksums(spark, path).collect(), key=lambda r: r.start)
    assert [tuple(r) for r in got] == [(i, s, len(x), zlib.crc32(x.tobytes())) for (i, _), s, x in zip(ordered, starts, ids)]
    found = token_files.read_token_files(spark, path, [9, 11]).collect()
    assert {r.doc_id: r.ids for r in found} == {i: encode(t).tolist() for i, t in texts if i in (9, 11)}


def test_packing_places_every_token_once(docs, texts, encode):
    size = 256
    pieces = packing.pack_documents(docs, size).collect()
    assert sum(p.length for p in pieces) == sum(len(encode(t)) for _, t in texts)
    sequences, own = defaultdict(list), Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        own[p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens] += 1
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    by_id = defaultdict(list)
    for i, t in texts:
        by_id[i].append(encode(t))
    for i, start, length, crc, total in own:
        assert any(len(x) == total and zlib.crc32(x[start:start + length].tobytes()) == crc for x in by_id[i])
    assert len(pieces) == sum(-(-len(encode(t)) // size) for _, t in texts)
    assert len(sequences) <= 1.03 * sum(p.length for p in pieces) / size + 1


def test_length_totals(docs, texts, encode, no_docs):
    lengths = np.array([len(encode(t)) for _, t in texts])
    limits = token_histogram.context_limits(token_histogram.length_histogram(docs))
    for r in limits.collect():
        longer = lengths > r.n_tokens
        assert (r.n_docs, r.docs_longer, r.tokens_longer, r.tokens_kept) == (
            (lengths == r.n_tokens).sum(), longer.sum(), lengths[longer].sum(), np.minimum(lengths, r.n_tokens).sum())
    half = token_histogram.length_quantiles(limits, [0.5]).first()
    assert half.n_tokens == sorted(lengths)[-(-len(lengths) // 2) - 1]
    assert token_histogram.length_histogram(no_docs).count() == 0 and packing.pack_documents(no_docs).count() == 0
