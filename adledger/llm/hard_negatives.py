"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers and must be exact, while the fast
matrix product works in float32, which is exact up to 2**24 only. So components
are taken modulo several small primes, the residues are multiplied as float32
matrices, and the Chinese remainder theorem gives back the signed score.

All rows are dealt over parts of bounded size. Each part meets every anchor as a
stream and keeps only each anchor's best rows, which are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.session import materialize

ROWS_PER_PART = 1 << 17
ANCHORS_AT_ONCE = 128
ROWS_AT_ONCE = 8192
LARGEST_SCORE = 1 << 58


def choose_primes(dims: int, largest: int) -> list[int]:
    """Odd primes whose residue products stay exact in float32 over ``dims`` terms, enough for scores up to ``largest``."""
    top, primes, product = 2 * math.isqrt((1 << 23) // max(dims, 1)) + 1, [], 1
    for m in range(min(top, 2047), 2, -1):
        if m % 2 and all(m % d for d in range(3, math.isqrt(m) + 1, 2)):
            primes.append(m)
            product *= m
            if product > 2 * largest + 1:
                return primes
    raise ValueError(f"vectors of {dims} components with scores up to {largest} have no exact float32 product")


def centred(x: np.ndarray, m: int) -> np.ndarray:
    """The residue of ``x`` modulo ``m`` that is nearest to 0."""
    return x - m * np.rint(x / x.dtype.type(m))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [((vectors + m // 2) % m - m // 2).astype(np.float32) for m in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of the rows of two matrices, given by their residues.

    The score is built up in mixed radix: each prime adds the digit that mends
    the remainder which the digits before it leave.
    """

    def factor(x: int, m: int) -> np.float32:
        return np.float32((x + m // 2) % m - m // 2)

    score, radix, digits = np.zeros((len(left[0]), len(right[0])), np.int64), 1, []
    for m, a, b in zip(primes, left, right):
        digit, weight = centred(centred(a @ b.T, m), m), 1
        for earlier, prime in zip(digits, primes):
            digit = centred(digit - earlier * factor(weight, m), m)
            weight = weight * prime % m
        digits.append(centred(digit * factor(pow(radix, -1, m), m), m))
        score += digits[-1].astype(np.int64) * radix
        radix *= m
    return score


class Best:
    """The ``k`` best (score, id) of each of ``n`` anchors with scores from ``low`` to ``high``; ties go to the smaller id."""

    def __init__(self, k: int, low: np.ndarray, high: np.ndarray):
        self.k, self.high = k, high
        self.scores, self.ids = np.repeat(low[:, None] - 1, k, axis=1), np.full((len(low), k), -1, np.int64)
        self.filled = np.zeros((len(low), k), bool)

    def update(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in more rows; their ``ids`` must be larger than all before."""
        anchor, row = np.nonzero((scores > self.scores[:, -1:]) & (scores <= self.high[:, None]) & allowed)
        if not len(anchor):
            return
        changed, anchor = np.unique(anchor, return_inverse=True)
        at = np.concatenate([np.repeat(np.arange(len(changed)), self.k), anchor])
        score = np.concatenate([self.scores[changed].ravel(), scores[changed[anchor], row]])
        found = np.concatenate([self.ids[changed].ravel(), ids[row]])
        filled = np.concatenate([self.filled[changed].ravel(), np.ones(len(row), bool)])
        order = np.lexsort((found, -score, at))
        order = order[(np.searchsorted(at[order], np.arange(len(changed)))[:, None] + np.arange(self.k)).ravel()]
        for held, new in ((self.scores, score), (self.ids, found), (self.filled, filled)):
            held[changed] = new[order].reshape(-1, self.k)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims).astype(np.int64)


def _search(primes: list[int], dims: int, k: int, same_label: bool):
    """The function that streams through parts: the rows of a part come first, then all anchors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, ready = None, [], None
        for batch in batches:
            numbers = batch["part"].to_numpy()
            for number in np.unique(numbers):
                own = batch.filter(pa.array(numbers == number))
                if number != part:
                    part, rows, ready = number, [], None
                queries = pc.is_valid(own["windows"])
                rows += [own.filter(pc.invert(queries))]
                anchors = own.filter(queries)
                if not len(anchors):
                    continue
                if ready is None:
                    table = pa.Table.from_batches(rows).combine_chunks()
                    vectors = _matrix(table["vector"].combine_chunks(), dims) if len(table) else np.zeros((0, dims), np.int64)
                    ready, rows = (table["id"].to_numpy(), table["label"].to_numpy(), residues(vectors, primes)), []
                for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                    yield from _best_of_part(anchors.slice(at, ANCHORS_AT_ONCE), *ready)

    def _best_of_part(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, right: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, left = anchors["id"].to_numpy(), anchors["label"].to_numpy(), residues(_matrix(anchors["vector"], dims), primes)
        windows, sizes = anchors["windows"].flatten(), pc.list_value_length(anchors["windows"]).to_numpy()
        low, high, goal = (pc.struct_field(windows, f).to_numpy() for f in ("low", "high", "id"))
        first = np.cumsum(sizes) - sizes
        searches = []
        for j in range(int(sizes.max())):
            has = np.flatnonzero(sizes > j)
            searches.append((has, goal[first[has] + j], Best(k, low[first[has] + j], high[first[has] + j])))
        for at in range(0, len(ids), ROWS_AT_ONCE):
            to = slice(at, at + ROWS_AT_ONCE)
            scores = exact_scores(left, [r[to] for r in right], primes)
            allowed = anchor_labels[:, None] == labels[to]
            allowed = allowed & (anchor_ids[:, None] != ids[to]) if same_label else ~allowed
            for has, _, best in searches:
                best.update(scores[has], allowed[has], ids[to])
        for has, goals, best in searches:
            a, i = np.nonzero(best.filled)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids[has][a], goals[a], best.ids[a, i], best.scores[a, i])], names=["anchor_id", "goal", "id", "score"])

    return search


def nearest(rows: DataFrame, anchors: DataFrame, primes: list[int], dims: int, parts: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: ``anchor_id``, ``goal`` (the window's id), ``id``, ``score``, ``rank``.

    ``rows`` and ``anchors`` have ``id``, ``label`` and ``vector``, anchors also
    ``windows`` (a list of id, low, high). The label of a row must be that of the
    anchor, or with ``same_label`` false another one.
    """
    dealt = rows.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "windows": F.lit(None).cast("array<struct<id: bigint, low: bigint, high: bigint>>")})
    copied = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    columns = ["part", "id", "label", "vector", "windows"]
    streams = dealt.select(columns).unionByName(copied.select(columns)).repartition(parts, "part")
    streams = streams.sortWithinPartitions("part", F.col("windows").isNotNull(), "id")
    found = streams.mapInArrow(_search(primes, dims, k, same_label), "anchor_id long, goal long, id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window of scores.

    Components become ``floor(scale * x)`` and scores are exact inner products.
    An anchor's positives are its ``positives`` best other rows of the same label.
    Their negatives score ``low_percent`` to ``high_percent`` of the positive's
    score. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or have a null or
    non-finite component, take no part; of rows with the same id the one with the
    smallest label and vector does. A shorter vector counts as filled up with
    zeros. Scores that could pass 2**58 are an error. Other columns are ignored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"), is_anchor.alias("anchor"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor")).select("id", "row.*", "anchor"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, dims, largest = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(norm), F.lit(0.0))).first()
    if largest > LARGEST_SCORE:
        raise ValueError(f"scores up to {largest:.0f} are too large; lower the scale")
    # enough parts for all cores, but none of a few rows only, as each meets all anchors
    busy = min(vectors.sparkSession.sparkContext.defaultParallelism, n // ROWS_AT_ONCE)
    dims, parts = max(dims, 1), max(-(-n // rows_per_part), busy, 1)
    primes = choose_primes(dims, int(largest) + 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))))

    def window(goal: Column, low: Column, high: Column) -> Column:
        return F.struct(goal.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = rows.where("anchor").withColumn("windows", F.array(window(F.lit(0), F.lit(-LARGEST_SCORE), F.lit(LARGEST_SCORE))))
    best = materialize(nearest(rows, anchors, primes, dims, parts, positives, same_label=True))
    score = F.col("score")
    low, high = -F.expr(f"floor(-{low_percent} * score / 100.0BD)"), F.expr(f"floor({high_percent} * score / 100.0BD)")
    goals = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("id"), low, high)).alias("windows"))
    found = nearest(rows, rows.where("anchor").join(goals, "id"), primes, dims, parts, negatives, same_label=False)
    positive = best.select("anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"))
    found = found.select("anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("id").alias("negative_id"), score.alias("negative_score"))
    return found.join(positive, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
