"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column | str, separator: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``separator``.

    Dates render as YYYY-MM-DD and integers in decimal. ``concat`` (not
    ``concat_ws``) is used on purpose: a NULL part gives a NULL key instead of
    silently hashing a shorter string.
    """
    pieces = []
    for i, p in enumerate(parts):
        col = F.col(p) if isinstance(p, str) else p
        if i:
            pieces.append(F.lit(separator))
        pieces.append(col.cast("string"))
    return F.md5(F.concat(*pieces))
