"""Small corpora for the operator tests."""

from __future__ import annotations

import pytest

# The columns of documents, and two whose names the operators use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, epoch int"


@pytest.fixture()
def corpus(spark):
    """Builds a table of documents from {doc_id: text}; all other columns are null."""
    return lambda texts: spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in texts.items()], DOCUMENTS)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up texts: missing, empty, blank, accents, symbols, copies, one long text and one that repeats itself."""
    words = " ".join(f"word{i * 7919 % 1009}" for i in range(3000))
    return {0: None, 1: "", 2: " \n\t ", 3: "Où êtes-vous, señor?", 4: "a  b c\x1cd \x00 e", 5: words, 6: words + " end", 7: words,
            8: "same line here.\n" * 80, 9: "don't stop 12 3.5 !!", 40: "x", 41: "one two", 42: "\U0001f600 你好 İ ΣΣ",
            43: "End. (End), END?! don't... I'LL. İ. cafe\u0301. ΟΔΟΣ. <|endoftext|>. x=\u0338. 1st. ½. Don'T. '."}
