"""Names for helper columns that a table doesn't have yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each after as many underscores as keep it apart from the columns of ``docs``, whatever their case."""
    taken = {c.lower() for c in docs.columns}
    front = "_"
    while any(front + name.lower() in taken for name in names):
        front += "_"
    return [front + name for name in names]
