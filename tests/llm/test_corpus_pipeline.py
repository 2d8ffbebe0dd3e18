"""Stages of the corpus pipeline on rows with unclear ids and on passages of short words."""

from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture
def unclear_ids(spark):
    """Made-up documents: a repeated row, two texts under one id, and two equal texts without an id."""
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue", "grey")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3])]
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_every_different_text_stays_once(spark, unclear_ids):
    expected = {(r.doc_id, r.text) for r in unclear_ids.collect()}
    one = corpus_pipeline.keep_one_of_similar(spark, unclear_ids, "")
    for kept in (one, corpus_pipeline.drop_later_passages(spark, one, ""), corpus_pipeline.drop_later_passages(spark, unclear_ids, "")):
        rows = [(r.doc_id, r.text) for r in kept.collect()]
        assert len(rows) == 4 and set(rows) == expected


def test_every_row_gets_its_own_copies(spark, unclear_ids):
    docs = unclear_ids.unionAll(spark.createDataFrame([(9, "x " * 700, "en", "t", 0)], unclear_ids.schema))
    copies = Counter((r.doc_id, r.source) for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    # source s has 480 words of the 1180 and is taken twice
    assert copies == {(1, "s"): 4, (2, "s"): 4, (None, "s"): 4, (9, "t"): 1}


def test_short_words_count_as_much_as_long_ones(spark):
    short, long = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 26] + str(i % 7) for i in range(51)), " ".join(f"longerword{i}" for i in range(50))
    docs = spark.createDataFrame([(i, f"start{i} {short} middle{i} {long} end{i}", "en", "s", 0) for i in range(2)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_later_passages(spark, docs, "").collect()}
    assert short in left[0] and left[1] == f"start1  middle1 {long} end1"


def test_columns_named_like_helpers_stay(spark, unclear_ids):
    names = ["_id", "_key", "_rows", "_found", "cut", "_cut", "_whole", "_spans"]
    docs = unclear_ids.selectExpr("*", *(f"concat('own ', doc_id) AS {name}" for name in names)).where("doc_id IS NOT NULL")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, "").collect()
        assert rows and all(r[name] == f"own {r.doc_id}" for r in rows for name in names)
    assert all(r.n_pieces == len(r.pieces) > 0 for r in corpus_pipeline.encode(spark, docs, "").collect())
