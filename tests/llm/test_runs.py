"""Periodic runs against a search that tries every period at every word."""

import random

from parkwise.llm.periodic_runs import find_runs, run_report, runs_of, search
from pyspark.sql import functions as F


def runs_by_trial(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            inside = any(a <= start and end <= b for a, b, _ in found)  # a multiple of a shorter period
            if end - start >= max(6, 4 * period) and not inside:
                found.append((start, end, period))
            start = max(start + 1, end - period)
    return sorted(((a, b - a, q) for a, b, q in found), key=lambda r: (r[0], r[2]))


def invented_texts():
    """Made-up words with stretches that repeat, some just long enough and some not."""
    rng = random.Random(3)
    for _ in range(300):
        kinds, n = rng.randrange(1, 6), rng.randrange(90)
        words = [rng.choice("abcdefgh"[:kinds]).encode() for _ in range(n)]
        for _ in range(rng.randrange(3)):
            period, at = rng.randrange(1, 12), rng.randrange(n + 1)
            words[at:at] = (words[at : at + period] or [b"z"]) * rng.randrange(2, 8)
        yield words
    yield from ([b"a"] * 700, [b"a"] * 100 + [b"b"], ([b"a"] * 20 + [b"b"]) * 9, [b"x", b"y"] * 150, [])


def test_all_runs_are_found():
    texts = [*invented_texts()]
    total = 0
    for words, (n, runs, collapsed) in zip(texts, search(texts)):
        expected = runs_by_trial(words)
        assert [tuple(r.values()) for r in runs] == expected and n == len(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed.encode().split() == [w for i, w in enumerate(words) if i not in dropped]
        total += len(runs)
    assert total > 100


def test_period_longer_than_a_slab():
    rng = random.Random(8)
    part = [str(rng.randrange(10**6)).encode() for _ in range(20_011)]
    other = [str(i).encode() for i in range(-5000, 0)]
    ((_, runs, collapsed),) = search([other + part * 4 + other])
    assert [tuple(r.values()) for r in runs] == [(5000, 80_044, 20_011)]
    assert collapsed.encode().split() == other + part + other


def test_documents(docs, rows, no_docs):
    found = find_runs(docs)
    assert {*docs.columns} < {*found.columns} and found.count() == len(rows)
    texts = {(r[0], r[1]) for r in rows}
    for row in found.collect():
        assert (row.doc_id, row.text) in texts and row.n_words == len((row.text or "").encode().split())
    assert find_runs(no_docs).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "go go go go go go stop"), (2, None), (3, "a b a b a b a b c c c c c c c c")], "doc_id long, text string")
    one, none, two = run_report(find_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (1, 0, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (2, 0, 8, 2, 4000)
    digests = spark.sql("select sha2('0,8,2\\n8,8,1\\n', 256) as runs, sha2('a b c', 256) as text").first()
    assert (two.runs_sha256, two.collapsed_sha256) == (digests.runs, digests.text)
