import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size long, value string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a documents table from ``{doc_id: text}``; size and value are extra columns that operators use names like."""

    def make(texts, source=lambda doc_id: f"s{doc_id % 3}"):
        rows = [(doc_id, text, "en", source(doc_id), len(text or ""), -1, "x") for doc_id, text in texts.items()]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose with near and exact copies, shared lines, and unusual rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéñß", k=pick.randint(2, 8))) for _ in range(400)]
    shared = [" ".join(pick.choices(vocabulary, k=9)) for _ in range(3)]
    found = {}
    for doc_id in range(0, 90):
        lines = [" ".join(pick.choices(vocabulary, k=pick.randint(3, 14))).capitalize() for _ in range(pick.randint(1, 12))]
        if doc_id % 4 == 0:
            lines.insert(pick.randint(0, len(lines)), "\t " + pick.choice(shared).upper() + "\r")
        found[doc_id] = "\n".join(lines)
    for doc_id in range(90, 130):  # copies with one or more words changed
        words = found[doc_id % 7].split(" ")
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        found[doc_id] = " ".join(words)
    unusual = [None, "", " \n\t ", "one", "One two three four", "one two three four", "\n\n", "a" * 5000, "x " * 20_000, "12 34 $$ ++", "日本語 の 文", "é   b"]
    return found | {200 + place: text for place, text in enumerate(unusual)}
