"""Column expressions that normalise names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of product names: ASCII white space.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name: Column | str) -> Column:
    """The product key: the stored name without surrounding white space; null when empty.

    Case and Unicode are kept exactly as stored, so keys compare by code points.
    """
    trimmed = F.trim(_col(name), F.lit(WHITE_SPACE))
    return F.when(trimmed != F.lit(""), trimmed)


def name_code(key: Column | str) -> Column:
    """A key read as a 64-bit integer when it is all ASCII digits and fits, else null.

    The legacy prediction layout stores this code in its ``product_id`` column.
    """
    k = _col(key)
    return F.when(k.rlike("^[0-9]+$"), k.try_cast("bigint"))


def dag_id_key(dag_id: Column | str) -> Column:
    """A job name with blanks trimmed, lower-cased and one trailing ``_manual`` removed."""
    lowered = F.lower(F.trim(_col(dag_id)))
    return F.regexp_replace(lowered, "_manual$", "")
