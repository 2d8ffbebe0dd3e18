"""Fingerprint documents so that the paragraphs in which two versions differ can be read off.

A text's fingerprint is an invertible Bloom lookup table over the digests of its
paragraphs (sentences, lines, and parts of long ones): every digest is added to one cell
in each of three parts of the table, and a cell holds a count and two XOR sums.
Subtracting the cells of two versions cancels all common paragraphs. Cells left
with a single digest give it away; taking it out of its other cells frees more
of them, until the difference is known. If some cells stay mixed, the table was
too small for the difference, and these pairs are tried again with a larger one.

All of it is built-in SQL functions on cells as rows; the rows of a document
stay in its partition from the first count to the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.session import materialize

LONG_PARAGRAPH = 24
CUT_EVERY = 8
PARTS = 3
FINGERPRINT_CELLS = 12
FIRST_CELLS = 12
GROWTH = 4
SWEEPS = 3


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text; none for null.

    A paragraph is a sentence or a line. From its word ``LONG_PARAGRAPH`` on it
    also ends after every word whose hash is a multiple of ``CUT_EVERY``, so that
    versions of a long one are cut at the same words.
    """

    def cut(word: Column, at: Column) -> Column:
        ends = (at >= LONG_PARAGRAPH) & (F.xxhash64(word) % CUT_EVERY == 0)
        return F.when(ends, F.concat(word, F.lit("\n"))).otherwise(word)

    def parts(line: Column) -> Column:
        return F.split(F.array_join(F.transform(F.split(line, " "), cut), " "), "\n ?")

    lines = F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) +")
    pieces = F.filter(F.flatten(F.transform(lines, parts)), lambda piece: piece != "")
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def _cell(digest: Column, part: int, width: Column) -> Column:
    """Cell of a digest in one part of a table whose parts have ``width`` cells each."""
    return (F.pmod(F.xxhash64(digest, F.lit(part)), width) + part * width).cast("int")


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def fingerprint(text_digest: Column, digests: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """A digest of the whole text, then its table of paragraphs: count and XOR sums of each cell."""

    def xor(own: Column) -> Column:
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))

    def show(part: int, cell: Column) -> Column:
        own = F.filter(digests, lambda d: _cell(d, part, F.lit(width)) == cell)
        return F.concat_ws(".", F.size(own).cast("string"), F.hex(xor(own)), F.hex(xor(F.transform(own, _check))))

    width = cells // PARTS
    tables = [F.transform(F.sequence(F.lit(p * width), F.lit((p + 1) * width - 1)), lambda c, p=p: show(p, c)) for p in range(PARTS)]
    return F.concat_ws("-", F.hex(text_digest), F.flatten(F.array(*tables)))


def _summed(rows: DataFrame) -> DataFrame:
    """Cells added up; those in which everything cancels are left out."""
    total = rows.groupBy("pair", "width", "cell", "found").agg(F.sum("n").alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks"))
    return total.where("n <> 0 OR digests <> 0 OR checks <> 0")


def _take_out(cells: DataFrame, part: int) -> DataFrame:
    """Recover the digests that are alone in a cell of ``part`` and take them out of the other parts."""
    width = F.col("width")
    alone = (F.col("cell") >= part * width) & (F.col("cell") < (part + 1) * width) & (F.abs("n") == 1) & (F.col("checks") == _check(F.col("digests")))

    def row(cell: Column, found: Column, n: Column, digests: Column, checks: Column) -> Column:
        return F.struct(cell.cast("int").alias("cell"), found.cast("long").alias("found"), n.cast("long").alias("n"), digests.cast("long").alias("digests"), checks.cast("long").alias("checks"))

    own = [F.col(c) for c in ("cell", "found", "n", "digests", "checks")]
    nothing = F.lit(0)
    others = [row(_cell(F.col("digests"), p, width), nothing, -F.col("n"), F.col("digests"), F.col("checks")) for p in range(PARTS) if p != part]
    known = row(F.lit(-1), F.col("digests"), F.col("n"), nothing, nothing)
    return _summed(cells.select("pair", "width", F.inline(F.when(alone, F.array(known, *others)).otherwise(F.array(row(*own))))))


def _attempt(pairs: DataFrame) -> DataFrame:
    """``pair``, whether its difference is ``solved``, and the digests ``only_left`` and ``only_right``."""
    signed = F.concat(F.transform("left", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("n"))), F.transform("right", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("n"))))
    items = pairs.select("pair", "width", F.inline(signed))
    placed = items.select("pair", "width", F.explode(F.array(*(_cell(F.col("digest"), p, F.col("width")) for p in range(PARTS)))).alias("cell"), F.lit(0).cast("long").alias("found"), F.col("n").cast("long").alias("n"), F.col("digest").alias("digests"), _check(F.col("digest")).alias("checks"))
    cells = _summed(placed)
    for step in range(SWEEPS * PARTS):
        cells = _take_out(cells, step % PARTS)

    def recovered(sign: int) -> Column:
        return F.sort_array(F.collect_list(F.when((F.col("cell") == -1) & (F.col("n") == sign), F.col("found"))))

    return cells.groupBy("pair").agg((F.max("cell") == -1).alias("solved"), recovered(1).alias("only_left"), recovered(-1).alias("only_right"))


def differing_paragraphs(pairs: DataFrame, cells: int = FIRST_CELLS) -> DataFrame:
    """``pair``, ``only_left`` and ``only_right``: the digests in which ``left`` and ``right`` differ.

    ``pairs`` has a unique ``pair`` and two arrays of distinct digests. Pairs that
    don't differ are left out. A pair's table has room for all digests of both
    sides, ``cells`` at least, as empty cells cost nothing. Every failure is tried
    again with ``GROWTH`` times as many cells, until none is left.
    """
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    room = F.greatest(F.size("left") + F.size("right"), F.lit(max(cells // PARTS, 1)))
    solved, left = None, pairs.withColumn("width", room)
    while True:
        tried = materialize(_attempt(left.repartition(partitions, "pair")))
        done = tried.where("solved").drop("solved")
        solved = done if solved is None else solved.union(done)
        failed = tried.where("NOT solved").select("pair")
        if failed.isEmpty():
            return solved
        left = materialize(left.join(failed, "pair", "left_semi").withColumn("width", F.col("width") * GROWTH))


def with_next(docs: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Add ``name``: ``column`` of the row next by ``key``; after the last row comes the first.

    Rows are dealt to ranges of ``key``. The first row of each range also visits
    the range before, as the next row of its last one, so that one shuffle and no
    sort of the whole table is needed. Rows without a key come first.
    """
    depth = math.ceil(math.log2(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ranges = 1 << depth
    found = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 8 * ranges)).first()[0]
    if found is None:
        found = [0] * (ranges - 1)
    # binary search for the number of bounds up to the key
    bounds = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    place = F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(depth)))), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(key), at + step).otherwise(at))
    firsts = sorted((r["place"], r["first"]) for r in docs.groupBy(F.coalesce(place, F.lit(0)).alias("place")).agg(F.min(key).alias("first")).collect() if r["first"] is not None)
    visits = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    visitors = F.broadcast(docs.sparkSession.createDataFrame(visits, "_first long, _visits int"))
    seats = F.array(F.struct(F.coalesce(place, F.lit(0)).alias("_place"), F.lit(False).alias("_visitor")), F.struct(F.col("_visits").alias("_place"), F.lit(True).alias("_visitor")))
    seated = docs.join(visitors, docs[key] == visitors["_first"], "left").select(*docs.columns, F.inline(F.filter(seats, lambda s: s["_place"].isNotNull())))
    order = Window.partitionBy("_place").orderBy("_visitor", key)
    return seated.withColumn(name, F.lead(column).over(order)).where("NOT _visitor").drop("_place", "_visitor")


def fingerprint_versions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version ends in the beginning of the next document instead of the
    document's own last half. Gives ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``: the
    share of paragraphs that a document has in common with its edited version and
    with the next document, 1 if both have none. Null texts count as empty.
    Repeated rows stay. ``key`` holds whole numbers; other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next", F.lit(1), half))
    versions = with_next(texts, "id", "text", "next").withColumn("edited", edited)
    rows = materialize(
        versions.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.char_length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            *(F.xxhash64(c).alias(f"{c}_digest") for c in ("text", "edited")),
            *(paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in ("text", "edited", "next")),
        )
    )
    sides = F.array(*(F.struct((F.col("row") * 2 + i).alias("pair"), F.col("text_digests").alias("left"), F.col(other).alias("right")) for i, other in enumerate(("edited_digests", "next_digests"))))
    different = differing_paragraphs(rows.select(F.inline(sides)))
    counts = different.groupBy(F.floor(F.col("pair") / 2).alias("row")).agg(*(F.sum(F.when(F.col("pair") % 2 == i, F.size("only_left") + F.size("only_right"))).alias(f"d{i}") for i in range(2)))

    def near(other: str, differ: str) -> Column:
        total = F.size("text_digests") + F.size(other)
        return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(F.col(differ), F.lit(0)) / total)

    return rows.join(counts, "row", "left").select(
        F.col("id").alias(key),
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("text_digest"), F.col("text_digests")).alias("fingerprint"),
        fingerprint(F.col("edited_digest"), F.col("edited_digests")).alias("edited_fingerprint"),
        near("edited_digests", "d0").alias("near_edited"),
        near("next_digests", "d1").alias("near_next"),
    )
