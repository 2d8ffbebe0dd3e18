"""Lists of hosts and paths, applied to pages by their addresses.

A listed rule is a host and the start of a path. It covers that host, all its
subdomains and every longer path. Lists run to many millions of rules while most
pages meet none, so a blocked Bloom filter of the rules is asked first: every
piece of an address that could be a rule is hashed, and only pages with a
possible hit are shuffled. An exact hash join then removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.blocked_bloom import BlockedBloom, build_filter
from adledger.llm.text_arrays import Texts, cuts, flatten, substring_hashes
from adledger.session import materialize

#: Copies of each confirmed rule, over which the pages of a common one are dealt.
COPIES = 32


def _pieces(texts: Texts, bloom: BlockedBloom, path_lengths: list[int]) -> pa.Array:
    """For each address, the pieces that the filter may hold: from the start of a label of the host to a listed path length."""
    data, ends, sums = texts.data, texts.starts[1:] - 1, texts.sums()
    slashes = np.append(np.flatnonzero(data == ord("/")), len(data))
    host_end = np.minimum(slashes[np.searchsorted(slashes, texts.starts[:-1])], ends)
    label = np.sort(np.concatenate([texts.starts[:-1], np.flatnonzero(data == ord(".")) + 1]))
    owner = np.searchsorted(texts.starts, label, side="right") - 1
    inside = label < host_end[owner]
    label, owner = label[inside], owner[inside]
    found = [np.zeros((3, 0), np.int64)]
    for length in path_lengths:
        end = host_end[owner] + length
        fits = np.flatnonzero(end <= ends[owner])
        fits = fits[data[end[fits]] & 0xC0 != 0x80]  # not inside a character
        fits = fits[bloom.may_hold(substring_hashes(sums, label[fits], end[fits]))]
        found.append(np.stack([owner[fits], label[fits], end[fits]]))
    owner, start, end = (merged := np.concatenate(found, axis=1))[:, np.argsort(merged[0], kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    strings = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at])))
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), strings)


def possible_rules(address: Column, bloom: BlockedBloom, path_lengths: list[int]) -> Column:
    """The pieces of an address (host and path) that may be listed rules."""

    @F.arrow_udf("array<string>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [_pieces(flatten(column.slice(*cut)), bloom, path_lengths) for cut in cuts(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    return run.asNondeterministic()(address)


def lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_address(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url column; both are empty without a ``://``."""
    after = F.expr(f"CASE WHEN instr(`{url}`, '://') > 0 THEN substring(`{url}`, instr(`{url}`, '://') + 3) ELSE '' END")
    return lower_ascii(F.regexp_extract(after, "^[^/?#]*", 0)), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``listed`` has ``host``, ``path`` and ``verdict``. The longest rule that covers
    a page decides (of equally long ones that with the longer host); a rule listed
    with several verdicts has the last of them in byte order. Pages that no rule
    covers have a null rule and the verdict ``otherwise``, also those with a null
    url or one without a host. Repeated rows stay, other columns are ignored, and
    rules without a host cover nothing. The driver sees the filter and the
    different lengths of listed paths, at most as many as the longest one has bytes.
    """
    host, path = split_address(url)
    named = listed.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    named = named.where("host <> '' AND (path = '' OR startswith(path, '/'))")
    rules = materialize(named.groupBy(F.concat("host", "path").alias("rule"), F.octet_length("path").alias("_path")).agg(F.max("verdict").alias("_verdict")))
    lengths = sorted(r["_path"] for r in rules.select("_path").distinct().collect())
    bloom = build_filter(rules, "rule", rules.count())
    rows = pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"))
    rows = materialize(rows.withColumn("_possible", possible_rules(F.concat("host", "path"), bloom, lengths)))

    # rules that occur at all are confirmed first, and only these few are copied
    possible = rows.where(F.size("_possible") > 0)
    occurring = possible.select(F.explode("_possible").alias("rule")).distinct()
    confirmed = rules.join(occurring, "rule").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    pieces = possible.select("_key", "host", "path", F.size("_possible").alias("_pieces"), F.explode("_possible").alias("rule"))
    met = pieces.withColumn("_copy", F.pmod(F.xxhash64("_key", "host", "path"), F.lit(COPIES))).join(confirmed, ["rule", "_copy"], "left")
    order = F.struct(F.octet_length("rule").alias("length"), (-F.col("_path")).alias("host"), "rule", F.col("_verdict").alias("verdict"))
    best = met.groupBy("_key", "host", "path", "_pieces").agg(F.max(F.when(F.col("_path").isNotNull(), order)).alias("_best"), F.count("*").alias("_met"))
    rows_alike = F.explode(F.sequence(F.lit(1), F.expr("cast(_met div _pieces AS int)")))
    judged = best.select("_key", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"), rows_alike)
    clean = rows.where(F.size("_possible") == 0).select("_key", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    return judged.drop("col").unionByName(clean).withColumnRenamed("_key", key)
