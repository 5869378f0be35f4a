"""Small document tables with odd rows. All texts, labels and urls are made up for the tests."""

from __future__ import annotations

import random

import pytest

from shelfprice.llm.workers import send_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, version int"


def words(rng: random.Random, n: int) -> list[str]:
    """Invented words."""
    return ["".join(rng.choices("abcdeorstäé", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): plain texts, copies, near copies, shared passages, repeats, a long text, nulls and repeated rows."""
    rng = random.Random(5)
    plain = [words(rng, rng.randint(30, 300)) for _ in range(40)]
    rows = [" ".join(w) + "." for w in plain]
    rows += [rows[3]] * 4 + [rows[7]]
    for i in (1, 5, 5, 5, 9):
        near = list(plain[i])
        near[len(near) // 2] = "Changed"
        rows.append(" ".join(near) + ".")
    passage = " ".join(words(rng, 60))
    rows += [f"{rows[i]}\n{passage}\n{rows[i + 1][:50]}" for i in range(10, 16)]
    rows += ["same line here\n" * 40, "ab " * 400, " ".join(words(rng, 9000)), "", " \n", "x", "one two three", "One, two three!"]
    table = list(enumerate(rows))
    return table + [(None, None), (None, rows[2]), (len(rows), None), table[0], table[0], (5, rows[8])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    send_package(spark)
    rows = [(i, t, "en" if (i or 0) % 3 else None, f"host{(i or 0) % 4}", len(t or ""), "own", 7) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
