import random

import pytest

#: Names that operators use for columns of their own; here they belong to the input.
CLASHES = "kept string, size string, name string, body string, word string, n string, rank string, key string, _copies string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHES}"


def sentence(rng, words):
    return " ".join(rng.choice(["Lake", "stone", "river", "and", "the", "bird", "sings", "über", "42", "cold", "of"]) + str(rng.randrange(60)) for _ in range(words))


def invented_rows():
    """Made-up documents: copies, near copies, odd white space, nulls, a very long text."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    long = sentence(rng, 30_000)
    texts = [*base, None, "", " \n\t ", "one", "One", "a b c", "a  b\nc", "abc", long, long + " ", " x y", "zürich\x1cnord \x85 süd"]
    texts += [t.replace(" ", "\n", 3) for t in base[:8]] + [base[0]] * 25
    for i in range(8, 30):  # change some words, so that similarity lies on both sides of the limit
        words = base[i].split()
        for _ in range(1 + len(words) // 40):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sources = [None, "a", "b", "é", "Z"]
    rows = [(i * 7 % 1009, t, "en" if i % 3 else None, sources[i * i % 5], i) for i, t in enumerate(texts)]
    return rows + rows[3:6]  # repeated rows


@pytest.fixture(scope="session")
def rows():
    return invented_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *["x"] * 9) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
