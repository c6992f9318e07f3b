"""Rows for all tests of corpus operators; every text is made up."""

import pytest

from prose import prose

@pytest.fixture(scope="session")
def texts():
    """Null, empty, blank, short, long and repeated texts, near copies and shared passages, by id."""
    base, shared = prose(1, 300), prose(2, 45)
    words = base.split(" ")
    edited = [" ".join(words[:at] + ["changed"] + words[at + 1:]) for at in (10, 100, 250)]
    rows = [None, "", " \n\t ", "one", "It's  they're\n\n 12³ !?  ", base, base, *edited, prose(3, 60) + " " + shared,
            shared + "\n" + prose(4, 80), "a b " * 60, "x" * 5000, "日本語 テキスト 😀 " * 5, "<|endoftext|> and <|endo",
            prose(5, 3000), prose(6, 25), prose(6, 25)]
    return dict(enumerate(rows))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, text, "x", i, None) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id long, n_words long").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
