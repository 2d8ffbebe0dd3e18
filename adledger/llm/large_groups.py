"""Groups of any size, without bringing all rows of one into a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that may share the rows of one group; a bit of a long stands for each.
PARTS = 64
#: Bytes of text whose packed values one Python worker takes at once.
FRAGMENT_BYTES = 128 << 20


def fragments_for(n_bytes: int | None, least: int) -> int:
    """How many fragments ``n_bytes`` of text need so that each fits a Python worker."""
    return max(least, -(-(n_bytes or 0) // FRAGMENT_BYTES))


def join_group_values(rows: DataFrame, keys: list[str], part_by: str, values: list[Column], wanted: Column) -> DataFrame:
    """``rows`` with aggregates over their group, for the groups that ``wanted`` accepts.

    ``keys`` name the group, ``values`` are named aggregates that Spark combines
    before the shuffle. The rows of a group are dealt to up to ``PARTS`` tasks by
    their ``part_by``; the group's values follow only to the parts that it has.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(part_by), F.lit(PARTS)).cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("part"))
    groups = dealt.groupBy(*keys).agg(*values, F.bit_or(bit).alias("parts")).where(wanted)
    filled = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    return dealt.join(groups.withColumn("part", F.explode(filled)).drop("parts"), [*keys, "part"]).drop("part")
