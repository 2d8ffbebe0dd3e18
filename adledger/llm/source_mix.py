"""Mix sources to target weights, hitting each source's word budget closely.

Documents are counted by exact length. Every source is taken whole as often as
its budget allows; the rest of the budget is a subset-sum problem over the
length counts: an even share of each length first, then whole documents from
long to short, and at last a bounded knapsack over what is left, with the step
that first reached each sum. Which documents of a length are taken follows from a
seeded hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.group_numbers import number_rows
from adledger.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: Room left to the knapsack: at least so many words,
KNAPSACK_WORDS = 1 << 15
#: or 64 of the longest document up to this size, and at any rate four of them.
KNAPSACK_MOST = 1 << 23


def budgets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share passes ``most`` times its size, the excess is split again by weight."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(shares[i] for i in range(len(sizes)) if i not in open_)
        weight = sum(weights[i] for i in open_)
        for i in open_:
            shares[i] = left * weights[i] / weight
        full = {i for i in open_ if shares[i] > most * sizes[i]}
        if not full:
            break
        for i in full:
            shares[i] = float(most * sizes[i])
        open_ -= full
    return shares


def knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many of each length (at most its count) give the largest sum within ``budget``."""
    unit = math.gcd(*counts) or 1
    budget //= unit
    reached, by, steps = np.zeros(budget + 1, bool), np.zeros(budget + 1, np.int32), []
    reached[0] = True
    for length, count in sorted(counts.items(), reverse=True):
        count, part = min(count, budget * unit // length), 1
        while count > 0 and not reached[budget]:  # parts of 1, 2, 4, ... copies make up every number of copies
            part = min(part, count)
            words = length // unit * part
            fresh = np.flatnonzero(reached[: budget + 1 - words] > reached[words:]) + words
            reached[fresh], by[fresh] = True, len(steps)
            steps.append((length, part))
            count, part = count - part, part * 2
    at, taken = int(np.flatnonzero(reached)[-1]), {}
    while at:  # the rest of a sum was reached by earlier steps
        length, part = steps[by[at]]
        taken[length] = taken.get(length, 0) + part
        at -= length // unit * part
    return taken


def _fill(counts: dict[int, int], taken: dict[int, int], budget: int, room: int) -> dict[int, int]:
    """Add to ``taken`` from long to short until about ``room`` words are left, and fill these exactly if possible."""
    taken = dict(taken)
    left = budget - sum(length * n for length, n in taken.items())
    for length in sorted(taken, reverse=True):
        if left <= room:
            break
        more = min(counts[length] - taken[length], (left - room) // length) if length else 0
        taken[length] += more
        left -= more * length
    spare = {length: counts[length] - n for length, n in taken.items() if 0 < length <= left and counts[length] > n}
    for length, more in knapsack(spare, left).items():
        taken[length] += more
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come close to ``budget`` from below.

    If an even share of each length leaves a gap, as with few or very long
    documents, the share is taken of what exceeds the knapsack's room only.
    """
    total = sum(length * n for length, n in counts.items())
    if not total:
        return dict.fromkeys(counts, 0)
    budget = min(budget, total)
    room = max(KNAPSACK_WORDS, min(64 * max(counts), KNAPSACK_MOST), 4 * max(counts))
    best: dict[int, int] = {}
    for shared in (budget, max(0, budget - room)):
        taken = _fill(counts, {length: n * shared // total for length, n in counts.items()}, budget, room)
        best = max(best, taken, key=lambda t: sum(length * n for length, n in t.items()))
        if sum(length * n for length, n in best.items()) == budget:
            break
    return best


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of every row.

    ``size`` is the number of words (null text: 0). Sources in code point order,
    null last, take the weights in turn and split ``share`` of all words, none
    above ``most`` times its own. ``copies`` says how often the mix repeats the
    document (0 to ``most``), ``taken`` the words this makes. Reruns agree, and
    so do rows in another order. The table of sources (one row each) is planned
    on the driver; length counts and documents stay distributed.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(key), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORDS)).cast("long").alias("size"), F.col(source).isNull().alias("_unknown"), F.coalesce(F.col(source), F.lit("")).alias("_source")))
    cell = ["_unknown", "_source"]
    totals = sorted(rows.groupBy(*cell).agg(F.sum("size")).collect(), key=lambda r: (r[0], r[1].encode()))
    sizes = [r[2] for r in totals]
    targets = budgets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    plan = F.broadcast(spark.createDataFrame([(r[0], r[1], r[2], t) for r, t in zip(totals, targets)], "_unknown boolean, _source string, source_size long, target double"))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(group["size"].tolist(), group["n"].tolist()))
        total, target = int(group["source_size"].iloc[0]), round(group["target"].iloc[0])
        whole = target // total if total else 0
        extra = fit_budget(counts, target - whole * total)
        return group[[*cell, "size"]].assign(whole=whole, extra=[extra.get(s, 0) for s in counts])

    lengths = rows.groupBy(*cell, "size").agg(F.count("*").alias("n")).join(plan, cell)
    chosen = lengths.groupBy(*cell).applyInPandas(choose, "_unknown boolean, _source string, size long, whole int, extra long")
    numbered = number_rows(rows, [*cell, "size"], F.struct(F.lit(seed), F.col(key)), "_number", parts=64)
    mixed = numbered.join(chosen, [*cell, "size"]).join(plan, cell)
    mixed = mixed.withColumn("copies", F.col("whole") + (F.col("_number") < F.col("extra")).cast("int"))
    return mixed.select(key, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
