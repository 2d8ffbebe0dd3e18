import pytest

#: Made-up texts with awkward cases: null, empty, blank, a repeated text, no letter, one endless word.
ODD_TEXTS = [None, "", "  \n\n ", "one two three four five six seven", "one two three four five six seven", "12 34 !!", "x" * 20_000, "señor größe ▁ 日本\tend "]


@pytest.fixture
def odd_documents(spark):
    """Documents with odd texts, a repeated row, null columns, and columns named like results."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i == 2 else f"s{i % 2}", -1, "mine") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, size long, shard string")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
