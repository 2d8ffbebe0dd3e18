"""Shards of nearly equal size, with groups of equal texts kept together.

Longest processing time first: groups sorted by size go, largest first, to the
least-loaded shard, which a heap keeps on top. To hold the sorted list to a
fixed length on any corpus, only groups above a fixed fraction of the total
stand in it alone; smaller groups are first hashed into bundles, each far
smaller than a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.group_numbers import number_rows
from adledger.session import materialize

BUNDLES_PER_SHARD = 2048


def longest_first(sizes: dict, shards: int) -> dict:
    """Shard of each item: largest first, ties by item, onto the least-loaded shard, ties to the lowest."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes + 1; null text: 1), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Rows with equal texts (null equals empty) share a shard; ``slot`` numbers a
    shard's rows from 0 without gaps. The planning step sees at most twice
    ``shards * bundles_per_shard`` items: groups no smaller than that fraction
    of the total, and the bundles of all others. An empty table gives no rows.
    """
    spark, items = docs.sparkSession, shards * bundles_per_shard
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.md5(body).alias("_group")))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("_group"), F.lit(items)).cast("string"))
    alone = F.col("size") * items >= total
    item = F.when(alone, F.col("_group")).otherwise(bundle)
    sizes = {r["item"]: r["size"] for r in groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).toLocalIterator()}
    placed = spark.createDataFrame(list(longest_first(sizes, shards).items()), "_item string, _shard int")
    large = F.broadcast(placed.where(~F.col("_item").startswith("bundle ")).toDF("_group", "_own"))
    bundled = F.broadcast(placed.where(F.col("_item").startswith("bundle ")).toDF("_bundle", "_shared"))
    sharded = rows.join(large, "_group", "left").withColumn("_bundle", bundle).join(bundled, "_bundle", "left")
    sharded = sharded.select(key, "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    return number_rows(sharded, ["shard"], F.col(key), "slot")
