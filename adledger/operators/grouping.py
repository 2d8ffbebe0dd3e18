"""Grouping operators.

``first_per_group`` keeps one whole row per group by a total order. It is an
aggregate (``min`` of a struct whose leading fields encode the order), not a
window, so Spark combines rows map-side before the shuffle: a group holding a
large share of the rows never reaches one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort key: a column, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _descending_sql(df: DataFrame, name: str) -> str:
    """SQL for a value whose ascending order is the descending order of ``name``."""
    dtype = df.schema[name].dataType
    c = _quoted(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"~{c}"  # -x - 1, never overflows
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return f"-{c}"
    if isinstance(dtype, T.DateType):
        return f"-unix_date({c})"
    if isinstance(dtype, T.TimestampType):
        return f"-unix_micros({c})"
    if isinstance(dtype, T.BooleanType):
        return f"-cast({c} AS INT)"
    raise TypeError(f"descending order is not supported for {name}: {dtype.simpleString()}")


def _order_struct_sql(df: DataFrame, order: Sequence[Order], carried: Sequence[str]) -> str:
    """``named_struct`` whose ascending order is ``order``, carrying the ``carried`` columns."""
    fields = []
    for i, o in enumerate(order):
        c = _quoted(o.column)
        null_flag = f"{c} IS NULL" if o.nulls_last else f"{c} IS NOT NULL"
        value = _descending_sql(df, o.column) if o.descending else c
        fields += [f"'n{i}'", null_flag, f"'v{i}'", value]
    payload = ", ".join(f"'{c}', {_quoted(c)}" for c in carried)
    if payload:
        fields += ["'row'", f"named_struct({payload})"]
    return f"named_struct({', '.join(fields)})"


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group of ``keys``: the first under ``order``.

    Grouping treats NULL keys as equal. ``columns`` (default: all) are the
    columns returned; rows that tie on every ``order`` key are interchangeable,
    so callers append their remaining output columns to ``order`` when the
    choice must be deterministic. The struct is written as one SQL expression,
    which keeps plan construction cheap for wide rows.
    """
    columns = list(columns or df.columns)
    # An ascending order key holds its column as it is, so it isn't carried again.
    ordered = {o.column: f"v{i}" for i, o in enumerate(order) if not o.descending}
    carried = [c for c in columns if c not in keys and c not in ordered]
    best = F.expr(f"min({_order_struct_sql(df, order, carried)})").alias("best")
    # Keys come from the grouping columns themselves, so filters on them can
    # be pushed below the aggregate.
    stored = {c: f"row.{_quoted(c)}" for c in carried} | ordered
    picked = [_quoted(c) if c in keys else f"best.{stored[c]} AS {_quoted(c)}" for c in columns]
    return df.groupBy(*keys).agg(best).selectExpr(*picked)


#: Whole rows that one task groups at a time, a few hundred MB in memory.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks the rows of all ``tables`` need. They are counted, so they should be stored tables."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-sum(df.count() for df in tables) // rows_per_task))


def deal_rows(df: DataFrame, *keys: Column | str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task, and tasks as many as its rows need.

    For grouping by whole rows that hardly ever repeat. Grouped where they are read,
    nearly all of them would stay in memory at once, and adaptive execution merges
    partitions by their compressed size, which says little about what the rows take
    when unpacked. ``df`` is counted first, so it should be a stored table.
    """
    return df.repartition(tasks_for(df, rows_per_task=rows_per_task), *keys)


def first_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[Order], along: str, columns: Sequence[str]) -> DataFrame:
    """For each group and each value of ``along`` in it, the first row under ``order`` up to that value.

    Gives ``keys``, ``along`` and ``columns``. Rows are first reduced to one for each
    value of ``along``, map-side, so the running choice sees few rows a group.
    """
    steps = df.groupBy(*keys, along).agg(F.expr(f"min({_order_struct_sql(df, order, columns)})").alias("_best"))
    best = steps.withColumn("_best", F.min("_best").over(Window.partitionBy(*keys).orderBy(along)))
    return best.select(*keys, along, *(F.col("_best")["row"][c].alias(c) for c in columns))
