"""Small documents with the odd cases that every operator must take."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, content string"


def made_up_texts():
    """Invented words: plain texts, copies, near copies with one word changed, and odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice(["ta", "ri", "mo", "sel", "ük", "no"]) for _ in range(r.randint(1, 4)))
    plain = [" ".join(word() for _ in range(n)) for n in (12, 30, 60, 90, 150, 400, 3000)]
    near = [" ".join("x%d" % i if k == 5 * i else w for k, w in enumerate(plain[4].split())) for i in range(6)]
    return [*plain, *near, plain[3], plain[3].upper(), plain[3] + " ", plain[5] + " end", None, "", " \n\t ", "one", "one two", "One two",
            "a line of six made up words\n" * 9, "<|endoftext|> it's, é é №5  x\x1cy.", "word." * 9000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], None, "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], rows[3]], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def made_up_lines():
    """Words of invented lines, 6 to 60 long; no two lines are similar."""
    r = random.Random(6)
    return [["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n)] for n in (6, 7, 8, 9, 10, 12, 14, 15, 19, 20, 24, 31, 45, 60)]
