import pytest

# Texts that any document operator must cope with; made up for the tests.
ODD_TEXTS = [None, "", "   \t\n", "x", "!!! 123 ...", "ÄÖ ß", "word " * 30_000, "y" * 50_000, "a b c", "a b c"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated sources and languages, and columns named like results."""
    rows = [(i, text, [None, "en"][i % 2], [None, "s1", "s2"][i % 3], "other", 1.5, -1)
            for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string, "
                                       "score double, piece int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
