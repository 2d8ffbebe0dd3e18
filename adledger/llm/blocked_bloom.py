"""A Bloom filter of texts whose keys each touch one short block of memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.text_arrays import Texts, substring_hashes, text_function

#: A block has eight words of 32 bits, and a key sets one bit in each word.
WORDS = 8
MAX_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 16


def _hashes(texts: Texts) -> np.ndarray:
    return substring_hashes(texts.sums(), texts.starts[:-1], texts.starts[1:] - 1)


@dataclass
class BlockedBloom:
    """``words`` has a row of eight words for each block."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be that of a key; false is certain."""
        block = self.words[(hashes >> np.uint64(40)) % np.uint64(len(self.words))]
        bits = (hashes[:, None] >> np.arange(0, 5 * WORDS, 5, dtype=np.uint64)).astype(np.uint32) & np.uint32(31)
        return ((block >> bits) & np.uint32(1)).all(axis=1)

    def may_have(self, text: Column) -> Column:
        """Whether a text may be a key."""
        return text_function(lambda texts: {"hit": self.may_hold(_hashes(texts))}, "hit boolean")(text)["hit"]


def build_filter(keys: DataFrame, key: str, n_keys: int, max_blocks: int = MAX_BLOCKS) -> BlockedBloom:
    """The filter of a column of texts, put together by the workers and read as one array.

    It takes 16 bits a key but never more than ``max_blocks`` blocks (16 MB). A
    longer list makes it less selective, not wrong.
    """
    blocks = max(1, min(max_blocks, n_keys // KEYS_PER_BLOCK))
    hashed = keys.select(text_function(lambda texts: {"hash": _hashes(texts).view(np.int64)}, "hash long")(F.col(key))["hash"].alias("hash"))
    words = [F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {5 * i}) & 31 AS int)))").alias(f"w{i}") for i in range(WORDS)]
    found = hashed.groupBy(F.expr(f"shiftrightunsigned(hash, 40) % {blocks}").alias("block")).agg(*words).toArrow()
    out = np.zeros((blocks, WORDS), np.uint32)
    out[found["block"].to_numpy()] = np.column_stack([found[f"w{i}"].to_numpy() for i in range(WORDS)])
    return BlockedBloom(out)
