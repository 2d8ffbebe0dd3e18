"""Table writers.

Writes replace a table or a set of day partitions; they never append to a
table that a rerun would double. Partitioned tables are laid out by reporting
day and sorted inside each day by their grain keys, so day filters prune
directories and key lookups read few row groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str,
    cluster_by: Sequence[str],
    dynamic: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, sorted within each day by ``cluster_by``.

    Rows are dealt by day. Adaptive execution then spreads a large day over several
    tasks and lets small ones share a task, so every day ends up in a few sorted
    files. Nothing is sampled for that, which would compute ``df`` twice.
    With ``dynamic`` only the days present in ``df`` are
    replaced; otherwise the whole table is. ``finish`` may add columns that follow
    from a row itself, such as hashed keys, which then needn't be shuffled.
    """
    laid_out = df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *cluster_by)
    laid_out = finish(laid_out) if finish else laid_out
    writer = laid_out.write.mode("overwrite").partitionBy(partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def publish_view(df: DataFrame, layer: str, name: str) -> str:
    """Expose ``df`` to SQL users as ``{layer}_{name}``; returns the view name."""
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view
