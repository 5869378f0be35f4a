"""Arrays that tasks memory-map from files handed out by Spark."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def share_array(spark: SparkSession, values: np.ndarray) -> str:
    """Hand an array to every executor as a file and return the name to map it by."""
    name = f"array-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="shelfprice-array-"), name)
    np.save(path, values)
    spark.sparkContext.addFile(path)
    return name


def map_array(name: str) -> np.ndarray:
    """A shared array, read from disk page by page as it is probed."""
    return np.load(SparkFiles.get(name), mmap_mode="r")


def probe(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one place of each wanted value in a sorted array."""
    return np.searchsorted(keys, wanted, side="left"), np.searchsorted(keys, wanted, side="right")


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of many ranges: the range's index and the member, range after range."""
    size = last - first
    owner = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    return owner, first[owner] + within
