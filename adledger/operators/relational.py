"""Column-name based relational operators used by the models.

Each is a thin, reusable composition of DataFrame built-ins with one rule
attached (how NULLs are treated, which side keeps its rows, how types are
aligned), so the models read as a list of named steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.money import safe_divide


def flatten_struct(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select nested fields as top-level columns: ``{output name: "struct.field"}``.

    A NULL struct gives NULL fields.
    """
    return df.select([F.col(path).alias(name) for name, path in paths.items()])


def normalize_code(c: Column | str, default: str | None = None) -> Column:
    """Upper-case a code without trimming; NULL becomes ``default`` when one is given."""
    upper = F.upper(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(upper, F.lit(default)) if default is not None else upper


def fill_measures(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL measures by ``value``; other columns are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def classify(rules: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """Label of the first rule whose condition holds, else ``otherwise``."""
    label = None
    for condition, value in rules:
        label = F.when(condition, F.lit(value)) if label is None else label.when(condition, F.lit(value))
    return label.otherwise(F.lit(otherwise)) if label is not None else F.lit(otherwise)


def enrich_left(df: DataFrame, dim: DataFrame, key: str, prefix: str = "_dim_") -> DataFrame:
    """Left equi-join on ``key``: unmatched rows keep NULL attributes, repeated keys repeat rows.

    The dimension's key is renamed for the join and dropped, so the output
    has the left side's key and every other dimension column once. No
    broadcast is forced: adaptive execution picks it when the dimension is
    measured small.
    """
    right = dim.withColumnRenamed(key, prefix + key)
    return df.join(right, F.col(key) == F.col(prefix + key), "left").drop(prefix + key)


def join_on_grain(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of two aggregates at the same grain (NULL keys never match)."""
    return left.join(right, list(keys), "inner")


def restrict_to_periods(df: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is one of ``periods`` (a semi join: no column is added)."""
    return df.join(periods.select(key), key, "left_semi")


def sum_to_grain(df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]) -> DataFrame:
    """Sum measures to a coarser grain: ``{output name: column to sum}``.

    NULLs are ignored and an all-NULL group gives NULL. Spark combines the sums
    map-side, so a hot key is reduced before the shuffle.
    """
    return df.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in measures.items()])


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """A ratio of two (already summed) measures, NULL for a zero or NULL denominator."""
    return safe_divide(numerator, denominator)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; rows are kept with their duplicates.

    Columns whose types differ between the inputs are widened to double first.
    """
    names = dfs[0].columns
    types = {n: {df.schema[n].dataType for df in dfs} for n in names}
    aligned = []
    for df in dfs:
        cols = [F.col(n).cast(T.DoubleType()).alias(n) if len(types[n]) > 1 else F.col(n) for n in names]
        aligned.append(df.select(cols))
    out = aligned[0]
    for other in aligned[1:]:
        out = out.unionByName(other)
    return out
