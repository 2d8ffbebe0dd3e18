"""How far the sources of a language differ in the words that they use.

Equal texts of a language are collapsed first, with the number of copies that
each source has, so that a text is cut into terms once however often it was
crawled. Copies then weigh its terms in document frequencies and counts.
Sources are compared pair by pair over the terms that at least one of them has;
what all other terms add is the same for each and is multiplied in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.blocked_bloom import build_filter
from adledger.llm.text_arrays import LOWER, cuts, flatten, give_back_memory
from adledger.session import materialize

#: Letters, and all bytes of characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
TEXT_BYTES = 4 << 20
#: Terms times sources that one task compares at once.
BLOCK_CELLS = 1 << 20
SCALE = 1_000_000_000


def _terms(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of a column of texts, A-Z in lower case, and the text that each stands in."""
    texts = flatten(column)
    inside = IN_TERM[texts.data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(LOWER[texts.data[inside]]))
    return terms.dictionary_encode(), np.searchsorted(texts.starts, start, side="right") - 1


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` and the exact sums of ``values`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cut in cuts(batch["text"], TEXT_BYTES):
            part = batch.slice(*cut)
            terms, text_of = _terms(part["text"])
            cells, in_text = np.unique(text_of * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
            text, term = np.divmod(cells, max(len(terms.dictionary), 1))
            # a row for each source that has the text
            copies = part["copies"]
            per_text, listed = pc.list_value_length(copies).to_numpy(), copies.flatten()
            langs, sources = part["lang"].dictionary_encode(), pc.struct_field(listed, "source").dictionary_encode()
            each = per_text[text]
            before = np.cumsum(per_text) - per_text
            copy = np.repeat(before[text] - np.cumsum(each) + each, each) + np.arange(each.sum())
            n = pc.struct_field(listed, "n").to_numpy()[copy]
            group = langs.indices.to_numpy()[np.repeat(text, each)] * len(sources.dictionary) + sources.indices.to_numpy()[copy]
            keys, docs, count = _sum_by(group * len(terms.dictionary) + np.repeat(term, each), n, n * np.repeat(in_text, each))
            group, term = np.divmod(keys, max(len(terms.dictionary), 1))
            lang, source = np.divmod(group, max(len(sources.dictionary), 1))
            names = [d.dictionary.take(pa.array(i)).cast(pa.string()) for d, i in ((langs, lang), (sources, source), (terms, term))]
            yield pa.RecordBatch.from_arrays([*names, pa.array(docs), pa.array(count)], names=["lang", "source", "term", "docs", "count"])
    give_back_memory()


def collapse_copies(docs: DataFrame) -> DataFrame:
    """Each different text of a ``lang`` once, with ``copies``: how many documents of each source have it.

    Texts are told apart by their SHA-256. Only those that may occur twice, by a
    Bloom filter of all repeated ones, are shuffled; the others stay where they are
    read. A list of copies is never longer than the number of sources.
    """
    keyed = docs.select("lang", "source", "text", F.concat_ws(" ", F.sha2("text", 256), "lang").alias("_same"))
    by_source = keyed.groupBy("_same", "source").agg(F.count("*").alias("n"))
    copies = by_source.groupBy("_same").agg(F.collect_list(F.struct("source", "n")).alias("copies"), F.sum("n").alias("_n"))
    repeated = materialize(copies.where("_n > 1").drop("_n"))
    maybe = build_filter(repeated, "_same", repeated.count()).may_have(F.col("_same"))
    marked = keyed.withColumn("_maybe", maybe)
    own = F.array(F.struct("source", F.lit(1).cast("long").alias("n")))
    alone = marked.where("NOT _maybe").select("lang", "text", own.alias("copies"))
    once = marked.where("_maybe").dropDuplicates(["_same"]).join(repeated, "_same", "left")
    return alone.unionByName(once.select("lang", "text", F.coalesce("copies", own).alias("copies")))


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a count in billionths, rounded down, plus one; exact for any count. NULL without terms."""
    whole = "decimal(28,0)"
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    part, all_ = (count + 2).cast(whole) * F.lit(SCALE), F.nullif((total + 2 * terms).cast(whole), F.lit(0).cast(whole))
    return F.call_function("div", part, all_) + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(p + q, 1)


def _compare_block(table: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of terms, and how many terms each two have."""
    lang = table["lang"][:1].combine_chunks()
    whole = table.filter(pc.is_null(table["term"]))
    sources, absent = whole["source"].combine_chunks(), whole["p"].to_numpy()
    cells = table.filter(pc.is_valid(table["term"]))
    terms = cells["term"].combine_chunks().dictionary_encode()
    at = terms.indices.to_numpy(), pc.index_in(cells["source"], value_set=sources).to_numpy()
    shares, here = np.tile(absent, (len(terms.dictionary), 1)), np.zeros((len(terms.dictionary), len(sources)), bool)
    shares[at], here[at] = cells["p"].to_numpy(), True
    n = len(sources)
    own, common, n_common = np.zeros((n, n), np.int64), np.zeros((n, n), np.int64), np.zeros((n, n), np.int64)
    for s in range(n):
        rows = here[:, s]
        apart, shared = _distance(shares[rows, s, None], shares[rows]), here[rows]
        own[s], common[s], n_common[s] = apart.sum(axis=0), (apart * shared).sum(axis=0), shared.sum(axis=0)
    seen = n_common.diagonal()
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({
        "lang": lang.take(pa.array(np.zeros(len(a), np.int64))),
        "source": sources.take(pa.array(a)),
        "item": sources.take(pa.array(b)),
        "value": own[a, b] + own[b, a] - common[a, b],
        "terms": seen[a] + seen[b] - n_common[a, b],
        "rest": _distance(absent[a], absent[b]),
    })


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language with its distance, part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does. Only terms in at least ``min_docs`` documents of the language count. The
    distance of two smoothed shares p and q is ``(p - q)**2 / (p + q)`` in whole
    billionths; pairs add it up over all terms. Null text, lang and source count
    as empty. A source without terms has pairs only, and an empty table gives no
    rows. Other columns are ignored and repeated rows count as documents.

    The result has a row for each two sources of a language, so the number of
    sources has to stay in the thousands.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = collapse_copies(docs).mapInArrow(_count_terms, "lang string, source string, term string, docs long, count long")
    cells = counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    terms = cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.collect_list(F.struct("source", "count")).alias("cells"))
    terms = materialize(terms.where(F.col("docs") >= min_docs).drop("docs"))
    kept = terms.select("lang", "term", "lang_count", F.inline("cells"))

    of_lang = terms.groupBy("lang").agg(F.count("*").alias("lang_terms"), F.sum("lang_count").alias("lang_total"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0, ["total", "lang_terms", "lang_total"])
    n_sources = F.count("*").over(Window.partitionBy("lang"))
    sources = materialize(sources.withColumn("blocks", (F.ceil(F.col("lang_terms") * n_sources / BLOCK_CELLS) + 1).cast("int")))

    shares = kept.join(sources, ["lang", "source"]).withColumns({"p": share("count", "total", "lang_terms"), "q": share("lang_count", "lang_total", "lang_terms")})
    more = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    none = F.coalesce(share(F.lit(0), "total", "lang_terms"), F.lit(0))
    whole = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), none.alias("p"))
    blocks = shares.select("lang", block.alias("block"), "source", "term", "p").unionByName(whole).groupBy("lang", "block")
    compared = blocks.applyInArrow(_compare_block, "lang string, source string, item string, value long, terms long, rest long")
    sums = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"), F.max("rest").alias("rest"))
    pairs = sums.join(of_lang.select("lang", "lang_terms"), "lang", "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + (F.coalesce("lang_terms", F.lit(0)) - F.col("terms")) * F.col("rest")).alias("value"))

    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = more.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    return ranked.unionByName(pairs.withColumn("rank", F.row_number().over(best_first)))
