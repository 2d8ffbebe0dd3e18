"""Quality rules for documents, and verdicts on the hosts that they come from.

Each document is held against simple rules on its words. Rule failures are then
counted by host, and each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to them, so that a host with few documents isn't
condemned by chance. Documents of hosts whose shrunk rate is too high go too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.text_arrays import WHITE, Texts, mix, substring_hashes, text_function, word_grams, words
from adledger.session import materialize

SYMBOLS = b"#*$%&|<>"
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _total(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def word_metrics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts in ``METRICS`` of every text."""
    n, data = len(texts), texts.data
    found = words(texts)
    n_words = np.diff(found.first)
    in_word = ~WHITE[data]

    # lines that hold a word, told apart within their text by hash
    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([texts.starts[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, texts.starts[1:] - 1]))
    filled = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)
    start, end = start[filled], end[filled]
    text_of = np.searchsorted(texts.starts, start, side="right") - 1
    lines = mix(substring_hashes(texts.sums(), start, end) + text_of.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]

    grams, at = word_grams(found, 3)
    owner = np.repeat(np.arange(n), n_words)
    _, inverse, counts = np.unique(mix(grams + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner), bool)
    for k in range(3):
        repeated[at[counts[inverse] > 1] + k] = True
    return {
        "n_words": n_words,
        "word_chars": _total(in_word & (data & 0xC0 != 0x80), texts.starts),
        "n_symbols": _total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), texts.starts),
        "n_dup_lines": np.bincount(text_of, minlength=n) - np.bincount(text_of[first], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
    }


def beta_prior(hosts: DataFrame, strongest: float = 1e4) -> tuple[float, float]:
    """The beta distribution whose mean and spread are those of the hosts' failure rates.

    ``hosts`` has ``failed`` of ``n`` documents a host. The spread left after
    the chance part is taken off sets the weight of the prior in documents, 1 to
    ``strongest``. Without hosts the prior is even.
    """
    rate, n = F.col("failed") / F.col("n"), F.col("n")
    mean = hosts.agg((F.sum("failed") / F.sum("n")).alias("m")).first()["m"]
    if mean is None:
        return 1.0, 1.0
    spread = hosts.agg(F.sum(n * (rate - mean) ** 2) / F.sum(n), F.count("*") / F.sum(n)).first()
    beyond = spread[0] - mean * (1 - mean) * spread[1]
    weight = min(max(mean * (1 - mean) / beyond - 1, 1.0), strongest) if beyond > 0 else strongest
    return mean * weight, (1 - mean) * weight


def judge_hosts(docs: DataFrame, max_host_rate: float = 0.5, min_words: int = 50, max_repeat_percent: int = 50, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``key``, the word counts, ``base_failed``, ``host_rate`` and ``kept`` of every row.

    A document fails with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them in repeated 3-word windows; a null text has no
    words and fails. ``host_rate`` is the shrunk failure rate of its host; a host
    above ``max_host_rate`` loses all its documents. Rows without a host have no
    host rate and stand for themselves. Other columns are ignored.
    """
    measured = docs.select(F.col(key), F.col(host).alias("_host"), text_function(word_metrics, ", ".join(f"{m} long" for m in METRICS))(F.col(text)).alias("_m"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = materialize(measured.select(key, "_host", "_m.*").withColumn("base_failed", failed))
    hosts = rows.where(F.col("_host").isNotNull()).groupBy("_host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    a, b = beta_prior(hosts)
    rates = hosts.select("_host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return rows.join(rates, "_host", "left").select(key, *METRICS, "base_failed", "host_rate", kept.alias("kept"))
