"""SentencePiece encoding and decoding in batches of words.

Texts are cut at single spaces, which no piece spans, and each distinct part is
encoded once a while. Parts of equal length form a matrix of characters and advance
together: hashes of all their substrings are probed in the sorted piece keys,
and then a search from left to right picks the pieces.

* Models with log-probabilities (unigram): the likeliest way to reach every
  character, by a Viterbi search.
* Models whose scores are merge ranks (BPE): of the pieces that end at a
  character, exactly one may follow the last piece before it, namely the one
  across whose front no merge would have come first.

Both leave a back pointer at every character.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.text_arrays import cuts, give_back_memory, mix
from adledger.llm.token_counts import KEPT_PARTS, WORD_MARK, split_safely

CHUNK_BYTES = 2 << 20
#: Cells of a block's lattice, few enough for a processor's cache.
BLOCK_CELLS = 1 << 19
#: Characters of a long word that one row of a block holds, and how many of them the row before holds too.
WINDOW = 512
WINDOW_OVERLAP = 64
#: Log-probability under the rarest piece at which a character without a piece counts.
UNKNOWN_PENALTY = 10.0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << np.uint64(32) | second


def _joined(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``[start, start + size)``, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceCodec:
    """Encoder and decoder of one model, from the bytes of its file."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(model.get_piece_size()) if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        pieces = [model.id_to_piece(i) for i in ids]
        self.use(pieces, np.array([model.get_score(i) for i in ids]), np.array(ids))
        self.spelled = [model.id_to_piece(i).replace(WORD_MARK, " ").encode() for i in range(model.get_piece_size())]
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        for i in range(model.get_piece_size()):
            if model.is_control(i):
                self.spelled[i] = b""
        self.forget()

    def use(self, pieces: list[str], scores: np.ndarray, ids: np.ndarray) -> None:
        """Sort the keys of ``pieces``; scores that are all whole numbers are merge ranks."""
        self.longest = max(map(len, pieces))
        if 2 * self.longest > WINDOW_OVERLAP:
            raise ValueError(f"pieces of more than {WINDOW_OVERLAP // 2} characters")
        keys = np.zeros(len(pieces), np.uint64)
        by_length = pd.Series(range(len(pieces))).groupby([len(p) for p in pieces])
        for _, own in by_length:
            for column in _points([pieces[i] for i in own]).T:
                keys[own] = keys[own] * _FACTOR + mix(column.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        self.keys, self.scores, self.ids = keys[order], scores[order].astype(float), ids[order]
        self.likely = np.zeros(1 << 22, bool)
        self.likely[self.keys >> np.uint64(42)] = True
        inner = [np.zeros(1, np.uint64)]
        for size, own in by_length:
            points = _points([pieces[i] for i in own]).astype(np.uint64)
            inner += [_pairs(points[:, k], points[:, k + 1]) for k in range(size - 1)]
        self.inner = np.unique(np.concatenate(inner))
        self.ranked = bool(np.all(scores == np.round(scores)))
        if self.ranked:
            self.learn_merges([pieces[i] for i in order])

    def learn_merges(self, pieces: list[str]) -> None:
        """For each piece, in the order of the keys, the two pieces that merge into it, and when.

        A last entry stands for a character without a piece. Characters are there
        from the start; pieces that no merge gives are never used.
        """
        n = len(pieces)
        self.sizes = np.array([*map(len, pieces), 1])
        self.left, self.right, self.made = np.full(n + 1, -1), np.full(n + 1, -1), np.full(n + 1, np.inf)
        self.reached = self.sizes == 1
        for size in np.unique(self.sizes[self.sizes > 1]):
            own = np.flatnonzero(self.sizes == size)
            found = self.lattice(_points([pieces[i] for i in own]))
            found[:, -1, size - 1] = -1
            parts = self.merged(found)
            two = (parts > 0).sum(axis=1) == 2
            own, row, first = own[two], np.flatnonzero(two), parts[two, 0]
            self.left[own], self.right[own] = found[row, first - 1, first - 1], found[row, size - 1, size - first - 1]
            self.made[own], self.reached[own] = self.scores[own], True

    def lattice(self, points: np.ndarray) -> np.ndarray:
        """Row in the sorted keys of each substring, by word, last character and length; -1 where no piece fits."""
        n, length = points.shape
        depth = min(self.longest, length)
        found = np.full((n, length, depth), -1, np.int32)
        values = mix(points.astype(np.uint64) + np.uint64(1))
        hashes = np.zeros((n, length), np.uint64)
        for size in range(1, depth + 1):
            hashes = hashes[:, : length - size + 1] * _FACTOR + values[:, size - 1 :]
            word, start = np.nonzero(self.likely[hashes >> np.uint64(42)])
            own = hashes[word, start]
            at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
            found[word, start + size - 1, size - 1] = np.where(self.keys[at] == own, at, -1)
        return found

    def best_path(self, found: np.ndarray) -> np.ndarray:
        """Viterbi: the length of the piece that starts at each character on the best path, else 0.

        Of equal paths the one with the shorter last piece is taken.
        """
        n, length, depth = found.shape
        scores = np.where(found >= 0, self.scores[found], -np.inf)
        scores[:, :, 0] = np.where(found[:, :, 0] >= 0, scores[:, :, 0], self.scores.min() - UNKNOWN_PENALTY)
        best = np.full((n, depth + length + 1), -np.inf)
        best[:, depth] = 0
        back = np.zeros((n, length), np.int64)
        for end in range(1, length + 1):
            ways = best[:, end : end + depth][:, ::-1] + scores[:, end - 1]
            back[:, end - 1] = ways.argmax(axis=1)
            best[:, depth + end] = np.take_along_axis(ways, back[:, end - 1 : end], 1)[:, 0]
        return self.traced(back + 1)

    def traced(self, back: np.ndarray) -> np.ndarray:
        """Follow the sizes of the pieces that end at each character from the end of every word to its front."""
        n, length = back.shape
        sizes, row, at = np.zeros((n, length), np.int64), np.arange(n), np.full(n, length)
        while len(row):
            size = back[row, at - 1]
            at = at - size
            sizes[row, at] = size
            row, at = row[at > 0], at[at > 0]
        return sizes

    def last_pieces(self, found: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """Row in the sorted keys of the last byte-pair piece of every front part of each word; -1 for a character without one.

        ``known`` gives those of the first characters, if these continue a longer word.
        """
        n, length, depth = found.shape
        last, done = np.full((n, length + 1), -1), 0
        if known is not None:
            done = known.shape[1]
            last[:, 1 : done + 1] = known
        for end in range(done + 1, length + 1):
            pieces = found[:, end - 1, : min(depth, end)]
            possible = (pieces >= 0) & self.reached[pieces]
            possible[:, 0] = True
            word, size = np.nonzero(possible)
            piece = pieces[word, size]
            start = end - size - 1
            fits = self.may_follow(found, word, start, last[word, start], piece)
            last[word[fits], end] = piece[fits]
        return last[:, 1:]

    def last_pieces_of_long(self, points: np.ndarray) -> np.ndarray:
        """``last_pieces`` of a single long word, whose windows advance together.

        A window starts some characters early. What follows depends only on the last
        pieces at as many characters as the longest piece has, so a window is right
        if it agrees there with the one before; else it is run again from that one.
        """
        starts = np.arange(0, points.shape[1] - WINDOW_OVERLAP, WINDOW - WINDOW_OVERLAP)
        padded = np.append(points[0], np.zeros(WINDOW, points.dtype))
        out: list[np.ndarray] = []
        step = max(1, BLOCK_CELLS // (WINDOW * self.longest))
        for own in (starts[i : i + step] for i in range(0, len(starts), step)):
            found = self.lattice(padded[own[:, None] + np.arange(WINDOW)])
            for i, last in enumerate(self.last_pieces(found)):
                if out:
                    known = out[-1][-WINDOW_OVERLAP:]
                    if not np.array_equal(known[-self.longest :], last[WINDOW_OVERLAP - self.longest : WINDOW_OVERLAP]):
                        last = self.last_pieces(found[i : i + 1], known[None])[0]
                    last = last[WINDOW_OVERLAP:]
                out.append(last)
        return np.concatenate(out)[None, : points.shape[1]]

    def may_follow(self, found: np.ndarray, word: np.ndarray, start: np.ndarray, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether ``piece`` at ``start`` stays apart from the piece ``before`` it.

        Merges of both are undone, the latest first. The pieces then side by side
        must not form a piece that ranks before the merges that took them away; of
        equal ranks the leftmost merges first.
        """
        depth = found.shape[2]
        fits = np.ones(len(word), bool)
        at = np.flatnonzero(start > 0)
        a, b, word, start = before[at], piece[at], word[at], start[at]
        a_until, b_until = np.full(len(at), -np.inf), np.full(len(at), -np.inf)
        while len(at):
            size = self.sizes[a] + self.sizes[b]
            across = found[word, start + self.sizes[b] - 1, np.minimum(size, depth) - 1]
            rank = np.where((size <= depth) & (across >= 0), self.scores[across], -np.inf)
            merges = (rank > a_until) & (rank >= b_until) & (rank > -np.inf)
            fits[at[merges]] = False
            a_made, b_made = self.made[a], self.made[b]
            undo_b = b_made <= a_made
            more = ~merges & (np.minimum(a_made, b_made) < np.inf)
            a, a_until = np.where(undo_b, a, self.right[a])[more], np.where(undo_b, a_until, a_made)[more]
            b, b_until = np.where(undo_b, self.left[b], b)[more], np.where(undo_b, b_made, b_until)[more]
            at, word, start = at[more], word[more], start[more]
        return fits

    def merged(self, found: np.ndarray) -> np.ndarray:
        """Byte-pair merges one by one: the length of the piece that starts at each character once no pair can merge, else 0."""
        n, length, depth = found.shape
        done, sizes, row = np.zeros((n, length), np.int32), np.ones((n, length), np.int32), np.arange(n)
        columns = np.arange(length, dtype=np.int32)
        while len(row):
            following = np.minimum(columns + sizes, length - 1)
            pair = sizes + np.take_along_axis(sizes, following, 1)
            possible = (sizes > 0) & (columns + sizes < length) & (pair <= depth)
            piece = found[row[:, None], np.where(possible, columns + pair - 1, 0), np.where(possible, pair - 1, 0)]
            scores = np.where(possible & (piece >= 0), self.scores[piece], -np.inf)
            at = scores.argmax(axis=1)
            each = np.arange(len(row))
            more = scores[each, at] > -np.inf
            done[row[~more]] = sizes[~more]
            each, at = each[more], at[more]
            sizes[each, following[each, at]], sizes[each, at] = 0, pair[each, at]
            sizes, row = sizes[more], row[more]
        return done

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all ``words`` one after the other, and how many each has.

        Words are cut where no piece holds the two characters beside each other, and
        each distinct part is encoded once.
        """
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text, word_ends = "".join(words), np.cumsum(list(map(len, words)))
        points = _points([text])[0].astype(np.uint64)
        pairs = _pairs(points[:-1], points[1:])
        ends = self.inner[np.minimum(np.searchsorted(self.inner, pairs), len(self.inner) - 1)] != pairs
        ends = np.append(ends, True)
        ends[word_ends - 1] = True
        ends = np.flatnonzero(ends) + 1
        parts = [text[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        distinct = dict.fromkeys(parts)
        distinct.update(zip(distinct, range(len(distinct))))
        ids, counts = self.encode_parts(list(distinct))
        part = np.array(list(map(distinct.__getitem__, parts)))
        first = np.searchsorted(ends, np.append(0, word_ends[:-1]), side="right")
        return ids[_joined((np.cumsum(counts) - counts)[part], counts[part])], np.add.reduceat(counts[part], first)

    def encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids and counts of ``words``; those of equal length advance together."""
        counts, ids, order = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)], []
        lengths = np.array(list(map(len, words)))
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            step = max(1, BLOCK_CELLS // (int(length) * self.longest))
            for part in (own[i : i + step] for i in range(0, len(own), step)):
                order.append(part)
                points = _points([words[i] for i in part])
                if self.ranked:
                    last = self.last_pieces(self.lattice(points)) if length <= WINDOW else self.last_pieces_of_long(points)
                    word, start = np.nonzero(sizes := self.traced(self.sizes[last]))
                    piece = last[word, start + sizes[word, start] - 1]
                else:
                    found = self.lattice(points)
                    word, start = np.nonzero(sizes := self.best_path(found))
                    size = sizes[word, start]
                    piece = found[word, start + size - 1, size - 1]
                piece_ids, width = self.ids[piece], np.ones(len(piece), np.int64)
                unknown = np.flatnonzero(piece < 0)
                if len(unknown):
                    spelled = [self.spell(int(points[word[i], start[i]])) for i in unknown]
                    width[unknown] = list(map(len, spelled))
                    piece_ids = np.repeat(piece_ids, width)
                    piece_ids[_joined((np.cumsum(width) - width)[unknown], width[unknown])] = np.concatenate(spelled)
                counts[part] = np.bincount(word, weights=width, minlength=len(part)).astype(np.int64)
                ids.append(piece_ids)
        order = np.concatenate([np.zeros(0, np.int64), *order]).astype(np.int64)
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids)[_joined(starts, counts)], counts

    def spell(self, point: int) -> list[int]:
        """Ids of the byte pieces of a character without a piece of its own, or the unknown id."""
        return [self.byte_ids[b] for b in chr(point).encode()] if self.byte_ids else [self.unknown_id]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and how many each has."""
        parts = [split_safely(t) if t else [] for t in texts]
        if len(self.known) > KEPT_PARTS:
            self.forget()
        new = [p for p in {p for ps in parts for p in ps} if p not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ids, counts = self.encode_words([WORD_MARK + w.replace(" ", WORD_MARK) for w in new])
        self.known_ids, self.known_counts = np.append(self.known_ids, ids), np.append(self.known_counts, counts)
        codes = np.array(list(map(self.known.__getitem__, itertools.chain.from_iterable(parts))), np.int64)
        counts = self.known_counts
        first = np.concatenate([[0], np.cumsum(counts[codes])])
        ends = np.cumsum([0, *map(len, parts)])
        return self.known_ids[_joined((np.cumsum(counts) - counts)[codes], counts[codes])], np.diff(first[ends])

    def forget(self) -> None:
        """Start with no known words."""
        self.known: dict[str, int] = {}
        self.known_ids, self.known_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; the mark at its front is dropped."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def _codec_bytes(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def encode_pieces(text: Column, model_path: str) -> Column:
    """Piece ids of a text column (``array<int>``); a null or empty text has none."""
    proto = _codec_bytes(model_path)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(proto)
        for column in columns:
            out = [pa.array([], pa.list_(pa.int32()))]
            for at, n in cuts(column, CHUNK_BYTES):
                ids, counts = codec.encode([t or "" for t in column.slice(at, n).to_pylist()])
                out.append(pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), ids.astype(np.int32)))
            yield pa.concat_arrays(out)
        del codec
        give_back_memory()

    return encode.asNondeterministic()(text)


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text of a column of piece ids; null stays null."""
    proto = _codec_bytes(model_path)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(proto)
        for column in columns:
            yield pa.array([None if not ids.is_valid else codec.decode(ids.values.to_numpy().tolist()) for ids in column], pa.string())

    return decode(pieces)


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``pieces``, ``n_pieces`` and ``round_trip`` of every row.

    ``round_trip`` tells whether the pieces decode to the text again; it fails
    only for texts that hold the word mark itself, which decodes as a space. A
    null text is encoded as an empty one. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    encoded = docs.select(F.col(key), body.alias("_text"), encode_pieces(body, model_path).alias("pieces"))
    return encoded.select(key, "pieces", F.size("pieces").cast("long").alias("n_pieces"), (decode_pieces(F.col("pieces"), model_path) == F.col("_text")).alias("round_trip"))
