"""Tables of numbers that tasks look up, of any size.

Tasks write a table in sorted key ranges to the shared checkpoint folder, and each task maps the ranges it needs into
memory. Neither the driver nor a task ever holds the table; the driver only knows where each range begins.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import lru_cache
from shutil import copyfileobj
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from shelfprice.session import materialize, scratch_path

ROW_BYTES = 12  # a long key and a float value


class SharedTable(NamedTuple):
    """Key ranges in ascending order."""

    first: np.ndarray  # least key of each
    files: list[str]


def _open(path: str) -> tuple[FileSystem, str]:
    """The store of a path as Spark names it, and the path within; local ones may come as ``/a``, ``file:/a`` or ``file:///a``."""
    return FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def share_table(table: DataFrame) -> SharedTable:
    """Share a table of a distinct long key and a number, in this order."""
    folder = scratch_path(table.sparkSession, "shared-table")

    def write(batches):
        parts = [b for b in batches if b.num_rows]
        if parts:
            key, value = (np.concatenate([b.column(i).to_numpy() for b in parts]) for i in (0, 1))
            path = f"{folder}/{uuid.uuid4().hex}"  # a repeated task writes a file of its own
            store, name = _open(path)
            store.create_dir(name.rpartition("/")[0])
            with store.open_output_stream(name) as out:
                out.write(key.tobytes())
                out.write(value.tobytes())
            yield pa.RecordBatch.from_pydict({"first": [int(key[0])], "file": [path]})

    # Ranges are sampled first, so the table is saved to be worked out once.
    table = materialize(table.toDF("key", "value").selectExpr("cast(key as long) as key", "cast(value as float) as value"))
    ranges = table.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, "first long, file string").collect()
    ranges.sort()
    return SharedTable(np.array([r.first for r in ranges], np.int64), [r.file for r in ranges])


@lru_cache(maxsize=4096)
def _mapped(path: str) -> tuple[np.ndarray, np.ndarray]:
    store, name = _open(path)
    if isinstance(store, LocalFileSystem):
        data = pa.memory_map(name).read_buffer()
    else:
        with tempfile.NamedTemporaryFile() as copy:  # stays readable for as long as it is mapped
            with store.open_input_stream(name) as source:
                copyfileobj(source, copy)
            copy.flush()
            data = pa.memory_map(copy.name).read_buffer()
    rows = data.size // ROW_BYTES
    return np.frombuffer(data, np.int64, rows), np.frombuffer(data, np.float32, rows, 8 * rows)


def look_up(table: SharedTable, wanted: np.ndarray, default: float) -> np.ndarray:
    """The value of each wanted key; these are in ascending order."""
    out = np.full(len(wanted), default, float)
    cuts = np.append(np.searchsorted(wanted, table.first), len(wanted))
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        part = slice(cuts[i], cuts[i + 1])
        keys, values = _mapped(table.files[i])
        at = np.minimum(np.searchsorted(keys, wanted[part]), len(keys) - 1)
        out[part] = np.where(keys[at] == wanted[part], values[at], default)
    return out
