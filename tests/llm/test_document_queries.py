"""The queries over whole tables: their columns, fixed rules and row counts on tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from adledger.llm import queries

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
COLUMNS = {
    "shard_documents": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "fingerprint_documents": ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    "count_document_tokens": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "encode_document_pieces": ["doc_id", "pieces"],
    "match_similar_documents": ["doc_id", "n_shingles", "component_id"],
    "remove_repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
    "identify_document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "mix_document_sources": ["doc_id", "size", "source_size", "target", "taken"],
    "judge_document_hosts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_has_its_row(spark, name):
    found, docs = getattr(queries, name)(spark, ODD), queries.documents(spark, ODD)
    assert [c for c in found.columns if c in COLUMNS[name]] == COLUMNS[name]
    ids = [sorted((r.doc_id for r in df.select("doc_id").collect()), key=str) for df in (found, docs)]
    assert ids[0] == ids[1]


def test_one_document_in_five_is_held_out_and_predicted(spark):
    found = queries.identify_document_languages(spark, ODD).join(queries.documents(spark, ODD), "doc_id")
    assert found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)).count() == 0
    known = found.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    assert known.where("lang = lang_pred").count() > 0.95 * known.count() > 0


def test_pages_and_sources_are_judged_whole(spark):
    pages = queries.filter_page_urls(spark, ODD)
    assert pages.columns == ["page_id", "host", "path", "rule", "verdict"] and pages.count() == queries.read_table(spark, ODD, "pages").count()
    assert {r.rule: r.verdict for r in pages.select("rule", "verdict").distinct().collect()}.items() >= {"com/": "allow", "net/fr/": "block", None: "allow"}.items()
    audit = queries.audit_document_sources(spark, ODD)
    assert audit.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert audit.where("part = 'pair'").count() > 0 == audit.where("part = 'term' AND rank > 10").count()
