"""Remove long passages that occur more than once, byte by byte.

A passage of ``length`` bytes or words is repeated if it also starts somewhere else, in
the same text or another. Only equality at the full length matters, so passages are
compared by hashes of windows, without a suffix array or match lengths:

1. Of the substrings of half that length inside a passage, the one with the
   least hash is its key. Equal passages have equal keys, and neighbouring
   passages mostly share theirs, so a text has one key for about a hundred bytes.
2. Keys that occur once are dropped. For the others the text around them goes to
   the task that has the key.
3. There the 64-bit hashes of whole passages are sorted, equal ones by place in
   the texts. Neighbours with the same hash match.
4. A key that very many texts share would fill its task, so its texts are split
   over several. Each keeps one place for every passage, and those are compared
   in a second step, dealt by the hash of the passage.

Texts equal from end to end are matched by their digest beforehand, so that
thousands of copies are searched once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.free_names import free_names
from adledger.llm.large_groups import fragments_for, join_group_values
from adledger.llm.text_arrays import Texts, cuts, flatten, give_back_memory, mix, powers, send_to_fragments, substring_hashes, words
from adledger.session import materialize

KEEP = ("none", "first")
UNITS = ("bytes", "words")
#: Runs with the same key that are compared at once; more are split, with the same result.
CROWD = 500
WORDS = r"[^\x20\x09-\x0D]+"
#: Columns of a run of passages as they travel.
KINDS = {"id": np.int64, "start": np.int32, "size": np.int32, "times": np.int8, "key": np.int64}


def passage_keys(texts: Texts, length: int, unit: str = "bytes") -> dict[str, np.ndarray]:
    """``start``, ``size`` in bytes and ``key`` of each run of passages with the same key, within single texts.

    ``times`` is 2 if the key's substring occurs again within the run, whose
    passages may then match each other, else 1.
    """
    part = length // 2
    width = length - part + 1
    if unit == "words":
        found = words(texts)
        begin, end, first, last = found.start, found.end, found.first[:-1], found.first[1:]
    else:
        begin = np.arange(len(texts.data))
        end, first, last = begin + 1, texts.starts[:-1], texts.starts[1:] - 1
    if len(begin) < length:
        return {"start": np.zeros(0, np.int64), "size": np.zeros(0, np.int64), "key": np.zeros(0, np.uint64), "times": np.zeros(0, np.int64)}
    sums = texts.sums()
    if unit == "words":
        hashes = substring_hashes(sums, begin[: len(begin) - part + 1], end[part - 1 :])
    else:
        hashes = mix((sums[part:] - sums[:-part]) * powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), len(sums) - part))
    least = hashes
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    inside = np.zeros(len(begin) + 1, np.int8)
    long = np.flatnonzero(last - first >= length)
    inside[first[long]] += 1
    inside[last[long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[: len(least)]))
    keys = least[starts]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (np.diff(starts) > 1))[: len(keys)])
    starts, n, keys = starts[new], np.diff(np.append(new, len(keys))), keys[new]
    reach = n + width - 1  # substrings in the passages of a run
    at = np.cumsum(reach) - reach
    equal = hashes[np.arange(reach.sum()) + np.repeat(starts - at, reach)] == np.repeat(keys, reach)
    times = np.minimum(np.add.reduceat(equal, at, dtype=np.int64), 2) if len(n) else n
    return {"start": begin[starts], "size": end[starts + n + length - 2] - begin[starts], "key": keys, "times": times}


def repeated_keys(texts: DataFrame, length: int, fragments: int, unit: str) -> DataFrame:
    """``id`` and the columns of ``passage_keys`` for the runs of passages whose key occurs again."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, rows in cuts(batch.column(1)):
                part = flatten(batch.column(1).slice(at, rows))
                runs = passage_keys(part, length, unit)
                start, key = runs["start"], runs["key"]
                text = np.searchsorted(part.starts, start, side="right") - 1
                fragment = (key % np.uint64(fragments)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                filled, begin = np.unique(fragment[order], return_index=True)
                columns = [c[order].astype(np.int64) for c in (ids[at + text], start - part.starts[text], runs["size"], runs["times"])] + [key[order].view(np.int64)]
                columns = [c.astype(kind) for c, kind in zip(columns, KINDS.values())]
                for f, first, last in zip(filled.tolist(), begin, np.append(begin[1:], len(order))):
                    yield f, tuple(c[first:last].tobytes() for c in columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from send_to_fragments(packed(batches), list(KINDS))
        give_back_memory()

    def again(table: pa.Table) -> pa.Table:
        columns = {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in KINDS.items()}
        _, inverse = np.unique(columns["key"], return_inverse=True)
        wanted = (np.bincount(inverse, weights=columns["times"]) > 1)[inverse]
        return pa.table({name: column[wanted] for name, column in columns.items()})

    dealt = texts.mapInArrow(deal, "fragment int, id binary, start binary, size binary, times binary, key binary")
    return dealt.groupBy("fragment").applyInArrow(again, "id long, start int, size int, times byte, key long")


def passages(slices: pa.Table, length: int, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every passage in ``slices``: the row it lies in, begin and end in its text, and its hash."""
    pieces = flatten(slices.column("piece"))
    if unit == "words":
        found = words(pieces)
        n = np.diff(found.first) - length + 1  # passages in each slice
        first = found.first[:-1]
    else:
        n, first = np.diff(pieces.starts) - length, pieces.starts[:-1]
    owner = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(owner)) + (first - np.cumsum(n) + n)[owner]
    start, end = (found.start[start], found.end[start + length - 1]) if unit == "words" else (start, start + length)
    shift = (slices.column("start").to_numpy() - pieces.starts[:-1])[owner]
    return owner, start + shift, end + shift, substring_hashes(pieces.sums(), start, end)


def matched_passages(slices: pa.Table, length: int, later_too: bool, unit: str, fragments: int) -> pa.Table:
    """``id``, ``begin`` and ``end`` of the bytes covered by passages with an earlier match, or also a later one.

    ``slices`` has ``id``, ``start`` and ``piece``: the bytes of one or more
    passages that follow each other. A slice that comes twice is that of a repeated
    row and counts once, so that no text matches itself.

    Slices marked ``crowded`` may match others elsewhere. For ``matched_across``, the
    first place of each of their passages follows, packed as ``places`` by fragment.
    """

    def in_order(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.lexsort((table.column("start").to_numpy(), table.column("id").to_numpy()))))

    slices = in_order(slices.select(["id", "start", "crowded", "piece"]))
    if np.any((np.diff(slices.column("id").to_numpy()) == 0) & (np.diff(slices.column("start").to_numpy()) == 0)):
        slices = in_order(slices.group_by(["id", "start", "crowded", "piece"], use_threads=False).aggregate([]))
    owner, begin, end, hashes = passages(slices, length, unit)
    # equal passages follow each other by text position
    ranked = np.argsort(hashes, kind="stable")
    same = hashes[ranked[1:]] == hashes[ranked[:-1]]
    matched = np.zeros(len(owner), bool)
    matched[ranked[1:][same]] = True
    if later_too:
        matched[ranked[:-1][same]] = True
    hit = np.flatnonzero(matched)
    new = np.append(True, (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]]))[: len(hit)]
    first, last = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
    ids, crowded = slices.column("id").to_numpy(), slices.column("crowded").to_numpy()
    spans = pa.table({"id": ids[owner[first]], "begin": begin[first], "end": end[last]})
    foremost = ranked[np.append(True, ~same)[: len(ranked)]]
    foremost = foremost[crowded[owner[foremost]]]
    home = (hashes[foremost] % np.uint64(fragments)).astype(np.int32)
    order = np.argsort(home, kind="stable")
    foremost, (filled, at) = foremost[order], np.unique(home[order], return_index=True)
    places = np.stack([hashes[foremost].view(np.int64), ids[owner[foremost]], begin[foremost], end[foremost], matched[foremost]], axis=1)
    packed = pa.table({"fragment": filled, "places": pa.array([p.tobytes() for p in np.split(places, at[1:])][: len(filled)], pa.binary())})
    return pa.concat_tables([spans, packed], promote_options="default").select(["id", "begin", "end", "fragment", "places"])


def matched_across(packed: pa.Table, later_too: bool) -> pa.Table:
    """As ``matched_passages``, for the places that it packed and didn't match itself."""
    places = np.frombuffer(b"".join(packed.column("places").to_pylist()), np.int64).reshape(-1, 5)
    hashes, ids, begin, end, settled = places[np.lexsort((places[:, 2], places[:, 1], places[:, 0]))].T
    same = hashes[1:] == hashes[:-1]
    matched = np.append(False, same)[: len(hashes)]
    if later_too:
        matched |= np.append(same, False)[: len(hashes)]
    new = matched & (settled == 0)
    return pa.table({"id": ids[new], "begin": begin[new], "end": end[new]})


def find_repeated(docs: DataFrame, length: int = 400, keep: str = "none", key: str = "doc_id", text: str = "text", fragments: int | None = None, unit: str = "bytes") -> DataFrame:
    """``id``, ``whole`` and ``spans`` (sorted, apart from each other) of the repeated bytes of every row.

    ``keep="none"`` marks every passage that also starts elsewhere;
    ``keep="first"`` spares the occurrence that comes first by ``key`` and place.
    ``whole`` marks texts to remove from end to end. ``length`` counts bytes, or
    words between white space if ``unit`` is "words".
    """
    if keep not in KEEP or unit not in UNITS:
        raise ValueError(f"keep is one of {KEEP}, unit one of {UNITS}")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.octet_length("text") >= (length if unit == "bytes" else 2 * length - 1))
    if unit == "words":
        texts = texts.where(F.regexp_count("text", F.lit(WORDS)) >= length)
    digests = materialize(texts.select("id", F.md5("text").alias("digest"), F.octet_length("text").alias("n_bytes")))
    fragments = fragments or fragments_for(digests.agg(F.sum("n_bytes")).first()[0], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    firsts = materialize(digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    runs = materialize(repeated_keys(texts, length, fragments, unit).join(firsts.select(F.col("first").alias("id")), "id", "left_semi"))
    again = join_group_values(runs.withColumnRenamed("times", "n"), ["key"], "id", [F.sum("n").alias("times")], F.col("times") > 1)
    wanted = again.groupBy("id").agg(F.collect_set(F.struct("start", "size", "key", F.ceil(F.col("times") / CROWD).alias("parts"))).alias("runs"))
    body = F.encode("text", "utf-8")
    cut = texts.join(wanted, "id").select("id", body.alias("body"), F.inline("runs"))
    crowded = F.col("parts") > 1
    part = F.when(crowded, F.xxhash64("key", F.pmod(F.xxhash64("id"), "parts"))).otherwise(F.col("key"))
    slices = cut.select("id", "start", crowded.alias("crowded"), F.pmod(part, F.lit(fragments)).alias("fragment"), F.substring("body", F.col("start") + 1, F.col("size")).alias("piece"))
    later_too = keep == "none"
    near = materialize(slices.groupBy("fragment").applyInArrow(lambda table: matched_passages(table, length, later_too, unit, fragments), "id long, begin long, end long, fragment int, places binary"))
    far = near.where("fragment IS NOT NULL").groupBy("fragment").applyInArrow(lambda table: matched_across(table, later_too), "id long, begin long, end long")
    spans = near.where("fragment IS NULL").select("id", "begin", "end").union(far)
    by_text = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    whole = (F.col("copies") > 1) & (F.lit(keep == "none") | (F.col("id") != F.col("first")))
    by_id = digests.join(firsts, "digest").groupBy("id").agg(F.bool_or(whole).alias("whole"))
    return by_id.join(by_text, "id", "left")


def cut_repeated(docs: DataFrame, length: int = 400, keep: str = "none", key: str = "doc_id", text: str = "text", fragments: int | None = None, unit: str = "bytes", result: str = "cut") -> DataFrame:
    """``docs`` with a column ``result``: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    Works on the UTF-8 bytes of whole texts; a null text counts as empty. Passages
    have ``length`` bytes, or so many words if ``unit`` is "words"; shorter texts
    stay as they are. ``kept_text`` leaves out characters
    of which only a part remains; digest and counts are those of the bytes.
    ``key`` holds whole numbers; rows that repeat one share its outcome. Other
    columns stay, except one named like ``result``, which is replaced.
    """
    own_id, whole_text, own_spans = free_names(docs, "id", "whole", "spans")
    found = find_repeated(docs, length, keep, key, text, fragments, unit).toDF(own_id, whole_text, own_spans)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    def remove(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wholes, spans in columns:
            out = []
            for body, whole, own in zip(texts, wholes, spans):
                raw = (body.as_py() or "").encode()
                merged: list[list[int]] = []
                for span in [{"begin": 0, "end": len(raw)}] if whole.as_py() else own.as_py() or []:
                    if merged and span["begin"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["begin"], span["end"]])
                edges = [0, *(x for span in merged for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(raw), len(raw) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*out)) or [[]] * 5, kinds)], names=names)
        give_back_memory()

    joined = docs.join(found, docs[key] == found[own_id], "left")
    return joined.withColumn(result, remove.asNondeterministic()(F.col(text), F.col(whole_text), F.col(own_spans))).drop(own_id, whole_text, own_spans)
