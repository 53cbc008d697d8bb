"""Personal data by plain expressions, and by surroundings that were made up for the tests."""

import random
import re

from parkwise.llm.personal_data import KINDS, by_form, find_personal_data, span_report


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def by_plain_expressions(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found)


def test_known_forms():
    rng, total = random.Random(1), 0
    parts = ["a", "@", ".", "-", "1", "23", "+", " ", "(", ")", "b.c", "_", "4111111111111111", "10.0.0.1", "0007", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert by_form(text) == by_plain_expressions(text), text
        total += len(by_form(text))
    assert total > 10_000


def test_time_grows_with_the_text_only():
    for part in ("a", "1", "@", "a@", "1.", "+1 ", "1 ", "a.b@"):
        by_form(part * 300_000)


def invented_letters():
    """Letters that say where to write to; a quarter of the addresses has no known form."""
    rng, words = random.Random(4), "river stone bird sings under cold lake light".split()
    for i in range(200):
        before, after = (" ".join(rng.choices(words, k=20)) for _ in range(2))
        address = f"user{i}(at)mail-{i}" if i % 4 == 0 else f"user{i}@mail.example.org"
        yield i, f"{before} write to {address}, {after} {10_000 + i} {after}"


def test_surroundings_lead_to_unseen_values(spark):
    texts = dict(invented_letters())
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        found = [(KINDS[s.kind], texts[row.doc_id][s.start : s.end]) for s in row.found]
        assert found == ([("email", f"user{row.doc_id}(at)mail-{row.doc_id}")] if row.doc_id % 4 == 0 else [])
        assert len(row.base) == (row.doc_id % 4 > 0)


def test_discovered_values_lead_to_further_patterns(spark):
    """Values that are found after "write to" also stand after "account", where no known one does."""
    letters = [*invented_letters()]
    accounts = [(1000 + i, f"the account user{i}(at)mail-{i} is old") for i in range(0, 200, 4)] + [(2000, "the account K-99-1203 is new")]
    docs = spark.createDataFrame(letters + accounts, "doc_id long, text string")
    assert [len(r.found) for r in find_personal_data(docs, rounds=1).filter("doc_id = 2000").collect()] == [0]
    assert [len(r.found) for r in find_personal_data(docs, rounds=2).filter("doc_id = 2000").collect()] == [1]


def test_report(spark, docs, rows, no_docs):
    texts = [(1, "Mail a.b@c.example or call +1 (425) 555-0100."), (2, None), (3, "10.0.0.1, 4111 1111 1111 1111")]  # made up
    one, two, three = span_report(find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"))).orderBy("doc_id").collect()
    assert one.spans == "email:5:18,phone:27:44" and (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 0, 0, 1)
    assert two.spans == "" and three.spans == "ip:0:8,card:10:29"
    assert find_personal_data(docs).count() == len(rows) and find_personal_data(no_docs).count() == 0
