"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones. For each position of the
code a binary classifier tells the languages with plus from those with minus,
by the log-odds of hashed byte trigrams. A text goes to the language whose
codeword costs the least logistic loss against the classifiers' margins, so one
mistaken classifier is outvoted by the others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.text_arrays import LOWER, Texts, cuts, flatten, text_function

BUCKETS = 1 << 14
UNDETERMINED = "und"
#: Bytes folded to letters and single spaces: case, digits and ASCII punctuation tell nothing of a language.
_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams that hold a letter, and the first one of each text (and the end)."""
    b = np.append(_LETTERS[texts.data], [32, 32]).astype(np.uint32)
    x, y, z = b[:-2], b[1:-1], b[2:]
    buckets = ((x * np.uint32(0x9E3779B1) + y * np.uint32(0x85EBCA6B) + z * np.uint32(0xC2B2AE35)) >> np.uint32(18)).astype(np.int32)
    telling = (y != 32) & ((x != 32) | (z != 32))
    return buckets[telling], np.concatenate([[0], np.cumsum(telling)])[texts.starts]


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """One row of plus and minus ones a language: every split of the languages up to six, else random splits."""
    if n <= 6:
        return np.array([(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]).reshape(-1, n).T
    codes = np.random.default_rng(seed).choice([-1, 1], (n, 15 * int(np.ceil(np.log2(n)))))
    return codes[:, np.abs(codes.sum(axis=0)) < n]


@dataclass
class LanguageModel:
    """``weights``: log-odds by code position and trigram bucket; ``codes``: a codeword for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    sharpness: float = 8.0

    def decide(self, texts: Texts) -> dict[str, np.ndarray]:
        """Index of the best language of every text, its share of the odds, and its lead over the next."""
        buckets, first = trigrams(texts)
        margins, sums = np.zeros((len(texts), len(self.weights))), np.zeros(len(buckets) + 1)
        for position, odds in enumerate(self.weights):
            np.cumsum(odds[buckets], out=sums[1:])
            margins[:, position] = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        losses = np.stack([np.logaddexp(0, -self.sharpness * margins * code).sum(axis=1) for code in self.codes], axis=1)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        odds /= odds.sum(axis=1, keepdims=True)
        ranked = np.sort(np.append(odds, np.zeros((len(odds), 1)), axis=1), axis=1)
        return {"best": losses.argmin(axis=1), "score": ranked[:, -1], "lead": ranked[:, -1] - ranked[:, -2]}


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the model to all rows with a text and a language.

    Tasks count trigrams by language, Spark adds the counts, and the driver gets
    one count for each language and bucket, however many rows there are. Each
    language weighs the same. Without a labelled row the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            for at, n in cuts(column):
                buckets, first = trigrams(flatten(column.slice(at, n)))
                names, codes = np.unique(np.array(batch.column(1).slice(at, n).to_pylist(), dtype=object).astype(str), return_inverse=True)
                owner = np.repeat(codes, np.diff(first))
                counts = np.bincount(owner * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(names, counts):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([str(name)] * len(seen)), "bucket": seen.astype(np.int32), "n": row[seen].astype(np.int64)})

    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 0)), np.zeros((0, BUCKETS)))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(table[code > 0].mean(axis=0) / table[code < 0].mean(axis=0)) for code in codes.T]
    return LanguageModel(languages, codes, np.array(weights).reshape(-1, BUCKETS))


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` (``und`` without a letter), ``score`` from 0 to 1, and ``lead`` over the next language."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("lead"))
    found = text_function(model.decide, "best long, score double, lead double")(text)
    names = F.array(*map(F.lit, model.languages))
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))

    def verdict(row: Column) -> Column:
        return F.struct(
            F.when(known, F.get(names, row["best"].cast("int"))).otherwise(F.lit(UNDETERMINED)).alias("lang"),
            F.when(known, row["score"]).otherwise(F.lit(0.0)).alias("score"),
            F.when(known, row["lead"]).otherwise(F.lit(0.0)).alias("lead"),
        )

    return F.get(F.transform(F.array(found), verdict), F.lit(0))  # one reference, so that the function runs once


def identify_languages(docs: DataFrame, model: LanguageModel, min_lead: float = 0.2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``ambiguous`` (a lead under ``min_lead``) of every row.

    A null text, or one without any letter, is ``und`` with score 0 and ambiguous.
    """
    found = docs.select(F.col(key), identify(model, F.col(text)).alias("_found"))
    return found.select(key, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"), (F.col("_found.lead") < min_lead).alias("ambiguous"))
