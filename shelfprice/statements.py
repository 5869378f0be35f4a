"""SQL statements of what queries return, for DuckDB over views named after the stored tables.

Each ``NAME.sql`` file beside an operator or plan module states the result of the
job ``NAME`` in :mod:`shelfprice.jobs` for its default parameters. The test
suite runs them against the same tables and compares the results with the jobs.
"""

from __future__ import annotations

import os

_FOLDERS = ("operators", "plans")


def stated_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside the operator and plan modules."""
    here = os.path.dirname(__file__)
    out = {}
    for folder in _FOLDERS:
        path = os.path.join(here, folder)
        for name in sorted(os.listdir(path)):
            if name.endswith(".sql"):
                with open(os.path.join(path, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
