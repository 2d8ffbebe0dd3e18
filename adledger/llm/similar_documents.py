"""Exact join of documents whose word n-grams have a high Jaccard similarity.

The n-grams, ordered by a hash, are cut into fragments (vertical partitioning):
each task sees one fragment of all documents, and what it counts there is
summed over the fragments.

1. A first pass counts how many of a document's n-grams occur in any other
   document. A document similar to another one shares nearly all of them, so
   most documents drop out here.
2. Documents with equal sets are one from then on. The rest first look for a
   partner through minima of hashes: in each group of equal minima all
   documents are compared with the first one only, so that a large group of
   copies costs one comparison each.
3. Documents that are not yet connected are compared if they may still be
   similar: by the rarest n-grams, their positions, the set sizes, and a bound
   from parity bits. No link is missed; pairs inside a component, which could
   change nothing, are never listed.

Overlaps of candidate pairs are counted by fragment and summed by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.components import connected_components
from adledger.llm.large_groups import fragments_for, join_group_values
from adledger.llm.text_arrays import Texts, cuts, flatten, give_back_memory, mix, send_to_fragments, word_grams, words
from adledger.session import materialize

MINIMA = 6
PARITY_WORDS = 8
OVERLAP_FRAGMENTS = 8


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text as sorted hashes, and each text's offset (and the end).

    Words are lower-cased (A-Z). A text with fewer words has its whole sequence
    as its only shingle, one without words none.
    """
    found = words(texts, lower=True)
    grams, at = word_grams(found, size)
    owner = np.searchsorted(found.first, at, side="right") - 1
    n_words = np.diff(found.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = n_words[short] > k
        whole[there] = mix(whole[there] + found.hashes[found.first[short[there]] + k]) + np.uint64(k + 1)
    grams, owner = np.append(grams, whole), np.append(owner, short)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[first[1:]] - total[first[:-1]]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))


def set_sizes(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """``id``, set size ``n``, set digest ``d1``, ``d2``, and ``shared``: how many shingles other documents have too.

    A task sends the shingles of a block of documents to their fragments in 32
    bits each, and those that several of its documents hold only once and without
    the documents, since it counts these itself: a very common shingle costs one
    entry a block. A chance collision can only raise ``shared``.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, rows in cuts(batch.column(1)):
                grams, first = shingle_sets(flatten(batch.column(1).slice(at, rows)), size)
                owner = np.repeat(np.arange(rows), np.diff(first))
                _, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
                common = counts[inverse] > 1
                facts = [ids[at : at + rows], np.diff(first), _sums(mix(grams), first).view(np.int64), _sums(mix(~grams), first).view(np.int64), _sums(common.astype(np.int64), first)]
                fragment = (((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int64)
                sole = np.flatnonzero(~common)
                sole = sole[np.argsort(fragment[sole], kind="stable")]
                shared = np.unique(grams[common])
                shared_in = (((shared >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int64)
                sole_ends, shared_ends = np.searchsorted(fragment[sole], np.arange(fragments + 1)), np.searchsorted(shared_in, np.arange(fragments + 1))
                for f in np.union1d(fragment[sole], shared_in).tolist():
                    own = sole[sole_ends[f] : sole_ends[f + 1]]
                    holders, held = np.unique(owner[own], return_counts=True)
                    keys = [(x & np.uint64(0xFFFFFFFF)).astype(np.uint32) for x in (grams[own], shared[shared_ends[f] : shared_ends[f + 1]])]
                    yield f, (ids[at + holders].astype(np.int64).tobytes(), held.astype(np.int32).tobytes(), keys[0].tobytes(), keys[1].tobytes(), b"")
                yield int(ids[at]) % fragments, (b"", b"", b"", b"", np.array(facts, np.int64).T.tobytes())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from send_to_fragments(packed(batches), ["holders", "held", "keys", "common", "facts"])
        give_back_memory()

    def read(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), kind)

    def facts_of(table: pa.Table) -> np.ndarray:
        return read(table, "facts").reshape(-1, 5).T

    def count(table: pa.Table) -> pa.Table:
        keys, holders = read(table, "keys", np.uint32), np.repeat(read(table, "holders"), read(table, "held", np.int32))
        entries = np.sort(np.append(keys, read(table, "common", np.uint32)))
        again = np.unique(entries[1:][entries[1:] == entries[:-1]])
        ids, shared = np.unique(holders[np.isin(keys, again, kind="sort")], return_counts=True)
        facts = facts_of(table)
        out = [(g, ids[ids % fragments == g].tobytes(), shared[ids % fragments == g].tobytes(), facts[:, facts[0] % fragments == g].T.tobytes()) for g in range(fragments)]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int32(), *[pa.binary()] * 3))], names=["part", "ids", "shared", "facts"])

    def total(table: pa.Table) -> pa.Table:
        facts = facts_of(table)
        facts = facts[:, np.lexsort((facts[3], facts[2], facts[1], facts[0]))]
        last = np.append(facts[0, 1:] != facts[0, :-1], True)[: facts.shape[1]]
        ids = facts[0, last]
        shared = np.zeros(len(ids), np.int64)
        for holders, n in ((facts[0], facts[4]), (read(table, "ids"), read(table, "shared"))):
            np.add.at(shared, np.searchsorted(ids, holders), n)
        return pa.table([*facts[:4, last], shared], names=["id", "n", "d1", "d2", "shared"])

    dealt = docs.mapInArrow(deal, "fragment int, holders binary, held binary, keys binary, common binary, facts binary")
    counted = dealt.groupBy("fragment").applyInArrow(count, "part int, ids binary, shared binary, facts binary")
    return counted.groupBy("part").applyInArrow(total, "id long, n long, d1 long, d2 long, shared long")


def shingle_rows(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n``, the sorted ``grams``, ``minima`` under several hashes, and ``parity`` bits of every document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in cuts(batch.column(1)):
                grams, first = shingle_sets(flatten(batch.column(1).slice(at, rows)), size)
                filled = np.flatnonzero(np.diff(first))
                minima = [np.minimum.reduceat(mix(grams + np.uint64(k)), first[filled]) for k in range(1, MINIMA + 1)] if len(filled) else [np.zeros(0, np.uint64)] * MINIMA
                bits = 64 * PARITY_WORDS
                owner = np.repeat(np.arange(rows), np.diff(first))
                odd = np.bincount(owner * bits + (mix(grams) % np.uint64(bits)).astype(np.int64), minlength=rows * bits) & 1
                parity = np.packbits(odd.reshape(rows, bits).astype(np.uint8), axis=1).view(np.uint64)
                ends = np.append(first[filled], first[-1])
                yield pa.record_batch(
                    [batch.column(0).slice(at, rows).take(pa.array(filled)), pa.array(np.diff(ends)), _lists(grams, ends), _lists(np.stack(minima, axis=1).ravel(), np.arange(len(filled) + 1) * MINIMA), _lists(parity[filled].ravel(), np.arange(len(filled) + 1) * PARITY_WORDS)],
                    names=["id", "n", "grams", "minima", "parity"],
                )

    return docs.mapInArrow(build, "id long, n long, grams array<long>, minima array<long>, parity array<long>")


def similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` with ``overlap`` in common are at least ``percent`` similar."""
    return 100 * overlap >= percent * (n + m - overlap)


def confirm(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar: partial overlaps by fragment, summed by pair."""
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("overlap"))
    summed = partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return materialize(summed.where(similar(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def open_pairs(sets: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components (``group``) that may be similar.

    Only shingles found in several components count. A pair above the limit
    shares at least ``percent`` of the larger set, so it meets among the rarest of
    these, at positions that leave enough shingles behind.
    """

    held = fragments.join(sets.select("id", "group"), "id").select("id", "group", F.explode("part").alias("gram"))
    spread = held.groupBy("gram").agg(F.count("*").alias("df"), F.min("group").alias("low"), F.max("group").alias("high"))
    across = materialize(spread.where("low < high").select("gram", "df"))
    ordered = held.join(across, "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("open"))
    least = F.ceil(F.col("n") * percent / 100)
    rows = ordered.join(sets, "id").withColumn("m", F.size("open")).where(F.col("m") >= least)
    prefix = materialize(rows.select("id", "group", "n", "m", "parity", F.posexplode(F.slice("open", F.lit(1), (F.col("m") - least + 1).cast("int")))).select("id", "group", "n", "m", "parity", F.col("pos"), F.col("col.gram").alias("gram")))
    # the largest component of a shingle is met by the others, never by itself
    by_group = prefix.groupBy("gram", "group").agg(F.count("*").alias("rows")).groupBy("gram").agg(F.max(F.struct("rows", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
    minor = prefix.join(by_group.where("groups > 1"), "gram").where("group <> largest").drop("largest", "groups")
    x, y = minor.alias("x"), prefix.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    needed = F.ceil((n + m) * percent / (100 + percent))
    apart = sum((F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k])) for k in range(1, PARITY_WORDS)), F.bit_count(F.col("x.parity")[0].bitwiseXOR(F.col("y.parity")[0])))
    meet = (
        (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.group") != F.col("y.group"))
        & (F.least(F.col("x.m") - F.col("x.pos"), F.col("y.m") - F.col("y.pos")) >= needed)
        & (apart <= n + m - 2 * needed)
    )
    return x.join(y, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def match_similar(docs: DataFrame, percent: int = 75, size: int = 5, key: str = "doc_id", text: str = "text", fragments: int | None = None) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``size``-word shingles are at least
    ``percent`` similar (Jaccard); a component's id is the smallest ``key`` that
    its members reach over links. Null and empty texts have no shingle and stay
    alone. ``key`` holds whole numbers; rows without one are left out, rows that
    repeat one count as one document. Other columns are ignored.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    fragments = fragments or fragments_for(texts.agg(F.sum(F.octet_length("text"))).first()[0], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = materialize(set_sizes(texts, size, fragments))
    shared = sizes.where((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n")))
    firsts = materialize(shared.groupBy("d1", "d2", "n").agg(F.min("id").alias("id")))
    sets = materialize(shingle_rows(texts.join(firsts.select("id"), "id", "left_semi"), size))
    # a fragment holds the shingles with the same remainder
    fragment_of = F.transform(F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1)), lambda f: F.struct(f.alias("fragment"), F.filter("grams", lambda g: F.pmod(g, F.lit(OVERLAP_FRAGMENTS)) == f).alias("part")))
    parts = materialize(sets.select("id", "n", F.inline(fragment_of)))

    minima = sets.select("id", F.posexplode("minima"))
    led = join_group_values(minima, ["pos", "col"], "id", [F.min("id").alias("a"), F.count("*").alias("rows")], F.col("rows") > 1)
    near = led.where("a < id").select("a", F.col("id").alias("b")).distinct()
    joined = connected_components(confirm(near, parts, percent))
    groups = materialize(sets.join(joined.withColumnRenamed("node", "id"), "id", "left").select("id", "n", "parity", F.coalesce("component", "id").alias("group")))

    late = confirm(open_pairs(groups, parts, percent), parts, percent)
    label = groups.select("id", "group")
    bridges = late.join(label.toDF("a", "group_a"), "a").join(label.toDF("b", "group_b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected_components(bridges)
    final = label.join(merged.withColumnRenamed("node", "group"), "group", "left").select("id", F.coalesce("component", "group").alias("component_id"))
    classes = firsts.join(final, "id").select("d1", "d2", "n", "component_id")
    return sizes.join(classes, ["d1", "d2", "n"], "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
