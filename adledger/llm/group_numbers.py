"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def number_rows(df: DataFrame, group: list[str], order: Column, name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: each row's number from 0 inside its ``group``, in the order of a hash of ``order``.

    A group is dealt over ``parts`` ranges of the hash; rows are numbered inside
    a range and moved up by the rows of the ranges before it, so that no task
    sorts a whole group. Group columns must not be null. Rows equal in ``order``
    take their numbers in any order.
    """
    hashed = df.withColumn("_hash", F.xxhash64(order))
    dealt = hashed.withColumn("_part", F.shiftrightunsigned("_hash", 40) % parts)
    key = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*key).agg(F.count("*").alias("_n")).select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*key).orderBy("_hash", order)) - 1
    return dealt.withColumn("_within", within).join(offsets, key).withColumn(name, (F.col("_before") + F.col("_within")).cast("long")).drop("_hash", "_part", "_within", "_before")
