"""Exact token counts without keeping the tokens.

SentencePiece pieces carry the word mark only at their front, so no piece
spans a single space between two other characters: a text may be cut there,
and the space becomes the mark that the model puts before every string. An
Arrow function cuts its texts at these places, encodes each distinct part once
in batches of about equal bytes, and adds up the lengths per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"
SAFE_CUT = re.compile(f"(?<=[^ {WORD_MARK}]) (?=[^ {WORD_MARK}])")
BATCH_BYTES = 1 << 20
KEPT_PARTS = 300_000


def split_safely(text: str) -> list[str]:
    """``text`` cut at every single space between two other characters."""
    if "  " in text or WORD_MARK in text or text[:1] == " " or text[-1:] == " ":
        return SAFE_CUT.split(text)
    return text.split(" ")


def may_cut(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether cutting at single spaces keeps the tokens: marks only lead pieces, and the front mark is added."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    alike = model.encode("a b") == model.encode("a") + model.encode("b")
    return alike and not any(WORD_MARK in p.lstrip(WORD_MARK) for p in pieces)


def byte_batches(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` bytes (a longer text stands alone)."""
    sizes = np.cumsum([len(t.encode("utf-8", "surrogatepass")) for t in texts], dtype=np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield texts[at:to]
        at = to


class TokenCounter:
    """Token counts of texts, with those of the parts met lately kept."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.cut = may_cut(self.model)
        self.known: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        parts = [split_safely(t) if self.cut else [t] for t in texts]
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        new = [p for p in {p for ps in parts for p in ps} if p not in self.known]
        for batch in byte_batches(new):
            self.known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))
        return np.array([sum(map(self.known.__getitem__, ps)) for ps in parts], np.int64)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Counts are those of the SentencePiece model file at ``model_path`` for the
    whole text, without begin or end tokens. A null text counts as empty: 0
    bytes, 0 tokens. Repeated rows stay; other columns are ignored. The file is
    read where the job is planned and travels with the function.
    """
    with open(model_path, "rb") as file:
        proto = file.read()

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(proto)
        for texts in batches:
            whole = [t or "" for t in texts]
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *map(counter.lengths, byte_batches(whole, 4 * BATCH_BYTES))]))

    body = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(key), F.octet_length(body).cast("long").alias("n_bytes"), n_tokens(body).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
