"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that never leaves the workers. Each step multiplies it by one direction
and the result by its transpose, both in one pass over packed blocks of rows, and adds a column to a small bidiagonal
matrix. Its singular values are those of X, and its singular vectors turn the directions into principal components.

Left vectors are as long as the table. Each is X times a short vector, so only the short ones are kept, and every new
vector on either side is made orthogonal to all before it without another pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.llm.workers import saved

BLOCK_BYTES = 4 << 20
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What a table of n complete vectors was whitened with."""

    n: int
    sums: list  # of the vectors, per dimension; exact for whole numbers
    components: np.ndarray  # one unit vector per row, by falling variance
    deviations: np.ndarray  # standard deviation along each component
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.cast(pa.large_list(vectors.type.value_type))
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def is_complete(vector: Column, size: int | None = None) -> Column:
    """Is the vector there, not empty, of this size, and free of null, NaN and infinite entries?"""
    entry = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))  # NaN counts as larger
    right_size = F.size(vector) > 0 if size is None else F.size(vector) == size
    return F.coalesce(vector.isNotNull() & right_size & F.forall(vector, entry), F.lit(False))


def _pack(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of rows as bytes, in single precision where that changes no entry, with their sums."""
    element = vectors.schema[0].dataType.elementType
    whole = isinstance(element, T.IntegralType)

    def pack(batches):
        for batch in batches:
            rows = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, size))
            for block in np.array_split(rows, -(-rows.size * 8 // BLOCK_BYTES) or 1):
                if len(block):
                    data = block.astype(np.float32)
                    data = data if (data == block).all() else block.astype(float)
                    total = block.sum(axis=0, dtype=np.int64 if whole else float)
                    yield pa.RecordBatch.from_pydict({
                        "n": pa.array([len(block)], pa.int64()), "total": pa.array([total.tolist()], pa.list_(pa.int64() if whole else pa.float64())),
                        "wide": pa.array([data.dtype == float]), "data": pa.array([data.tobytes()], pa.binary())})

    return saved(vectors.mapInArrow(pack, f"n long, total array<{'long' if whole else 'double'}>, wide boolean, data binary"), "vectors")


def _sums(blocks: DataFrame, mean: np.ndarray, measure: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """``measure`` of each block's centred rows, added up over all blocks."""
    def add(batches):
        total = np.zeros(length)
        for batch in batches:
            for wide, data in zip(batch.column("wide").to_pylist(), batch.column("data")):
                rows = np.frombuffer(data.as_buffer(), float if wide else np.float32).reshape(-1, len(mean))
                total += measure(rows - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], names=["at", "value"])

    out = np.zeros(length)
    for at, value in blocks.select("wide", "data").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of x outside the span of the basis rows; taken twice, which removes rounding errors too."""
    for _ in range(2):
        x = x - basis.T @ (basis @ x)
    return x


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, scale: float, k: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (rows) and singular values of a matrix X with ``size`` columns, at most k.

    ``product(p)`` is X'(Xp), followed by the squared length of Xp; ``scale`` is the root of the sum of X's squared entries. It stops once the leading values
    have converged and what no step has reached yet is smaller than the last of them, so that equal values are all found.
    """
    rng = np.random.default_rng(seed)
    right, short, images = (np.zeros((0, size)) for _ in range(3))  # v; w with u = Xw; X'u
    small, beta = np.zeros((0, 0)), 0.0
    noise = 1e3 * EPS * scale
    while len(right) < size:
        if not beta:  # all directions so far are closed under X'X: go on with another one that X does not map to zero
            v = _orthogonal(product(_orthogonal(rng.standard_normal(size), right))[:-1], right)
            if np.linalg.norm(v) <= noise * scale:
                break
        v = _orthogonal(v / np.linalg.norm(v), right)
        v /= np.linalg.norm(v)
        step = v - (beta * short[-1] if beta else 0)
        *image, square = product(step)
        for _ in range(2):
            overlap = short @ image  # of the new left vector with all earlier ones
            step, image, square = step - short.T @ overlap, image - images.T @ overlap, square - overlap @ overlap
        alpha = np.sqrt(max(square, 0.0))
        known = alpha > noise
        small = np.pad(small, (0, 1))
        small[-2:, -1] = [beta, alpha if known else 0][-len(small):]
        right = np.vstack([right, v])
        short = np.vstack([short, step / alpha if known else np.zeros(size)])
        images = np.vstack([images, image / alpha if known else np.zeros(size)])
        v = _orthogonal(images[-1], right)
        beta = float(np.linalg.norm(v))
        beta = beta if beta > noise else 0.0
        if len(right) >= k:
            left, values, _ = np.linalg.svd(small)
            unreached = scale ** 2 - (small ** 2).sum()
            if unreached < 0.99 * values[k - 1] ** 2 and (beta * np.abs(left[-1, :k]) <= 4 * EPS * values[0]).all():
                break
    _, values, turned = np.linalg.svd(small)
    keep = values[:k] > np.sqrt(size * EPS) * scale  # a variance below this is rounding
    return (turned @ right)[:k][keep], values[:k][keep]


def fit_whitening(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """Principal components of the vectors in the table's first column, at most k.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those of another length than
    most have (on a tie, than the longest). Repeated vectors count as often as they occur. Components along which all vectors are
    equal have no scale and are left out. None without any vector.
    """
    vectors = vectors.select(F.col(vectors.columns[0]).alias("vector")).where(is_complete(F.col("vector")))
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    blocks = _pack(vectors.where(F.size("vector") == size), size)
    sums = [s for _, s in sorted(blocks.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect())]
    n = common["count"]
    mean = np.array([s / n for s in sums])

    scale = float(np.sqrt(_sums(blocks, mean, lambda rows: np.array([(rows * rows).sum()]), 1)[0]))

    def product(p: np.ndarray) -> np.ndarray:
        def both(rows):
            along = rows @ p
            return np.append(along @ rows, along @ along)
        return _sums(blocks, mean, both, size + 1)

    components, values = bidiagonalise(product, size, scale, k) if scale else (np.zeros((0, size)), np.zeros(0))
    deviations, m = values / np.sqrt(n), len(values)

    def moments(rows):
        white = rows @ components.T / deviations
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _sums(blocks, mean, moments, m + m * m) / n
    covariance = found[m:].reshape(m, m) - np.outer(found[:m], found[:m])
    error = float(np.abs(covariance - np.eye(m)).max()) if m else 0.0
    return Whitening(n, sums, components, deviations, values ** 2 / scale ** 2 if m else values, error)


def whitened(vector: Column, model: Whitening) -> Column:
    """The centred vector along each component, in standard deviations; null for vectors that the fit leaves out."""
    mean = np.array([s / model.n for s in model.sums])
    scaled = (model.components / model.deviations[:, None]).T

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        flat = ((_matrix(vectors) - mean) @ scaled).ravel() if len(vectors) else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * len(scaled.T), flat)

    complete = is_complete(vector, len(mean))
    blank = F.array_repeat(F.lit(0), len(mean)).cast("array<double>")  # a UDF sees all rows, whatever the condition around it
    return F.when(complete, project(F.when(complete, vector.cast("array<double>")).otherwise(blank)))
