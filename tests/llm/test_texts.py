import base64
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from parkwise.llm.byte_bpe import PATTERN, Encoder, decode, encode, last_parts, read_ranks
from parkwise.llm.class_lm import count_words, exchange, score_with_classes, train
from parkwise.llm.jobs import VOCABULARY, run_licence_notices
from parkwise.llm.licences import Notice, find_notices
from parkwise.llm.quality import judge_quality, keep_good, train_quality
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tokens(spark):
    return read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def plain(tokens):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_equal_those_of_rank_merging(docs, rows, tokens, plain):
    encoded = encode(docs.select("doc_id", "text"), tokens)
    for row in decode(encoded, tokens).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_ids_of_hard_pieces(tokens, plain):
    encoder = Encoder(tokens, last_parts(tokens))
    rng = np.random.default_rng(3)
    letters = ["a", "e", "n", "t", "ß", "é", "字", "😀", "z", "ing", "th"]
    texts = ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 999 + "x", "!?" * 700, "".join(map(chr, range(0x3000))), "it's  I'LL\r\n\r\n x<|endoftext|>"]
    for text in texts:
        assert [*encoder.encode(text)] == plain.encode_ordinary(text)


def test_decode_nulls(spark, tokens):
    found = decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), tokens).collect()
    assert [r.decoded for r in found] == [None, b""]


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def in_third_part(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 2


@pytest.mark.parametrize("shared_words", [5, 150_000])
def test_class_scores(docs, rows, shared_words):
    rows = {r[:2] for r in rows}
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 2
    found = {r.doc_id: r for r in score_with_classes(docs, held_out, own_units=min(20, shared_words), endings=10, classes=6, shared_words=shared_words).collect()}
    repeated = Counter()  # repeated rows train as often as they stand in the table
    for doc_id, text in [r[:2] for r in docs.select("doc_id", "text").collect()]:
        if not in_third_part(doc_id):
            repeated.update([*words_of(text), None])
    total, kinds = sum(repeated.values()), len(repeated)
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row, own = found[doc_id], [*words_of(text), None]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (in_third_part(doc_id), len(own), sum(repeated[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((repeated[w] + 1) / (total + kinds + 1)) for w in own))
        assert row.score < 0


def test_classes_predict_held_out_texts_better_than_single_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = score_with_classes(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    base, score = found.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base + 0.01 * abs(base)


def counted(docs):
    """Word counts and texts as the training takes them."""
    training = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return training.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), training


@pytest.mark.parametrize("shared_words", [3, 40, 10_000])
def test_class_probabilities_sum_to_one(docs, shared_words):
    """Over all words that can follow, known ones and one unknown for each ending."""
    counts, training = counted(docs)
    model = train(counts, training, own_units=min(20, shared_words), endings=10, classes=6, sweeps=5, shared_words=shared_words)
    assert 10 ** model.step @ np.ones(6) == pytest.approx(np.ones(6))
    held, kinds = np.zeros(model.units.count), np.zeros(model.units.count)
    for row in counts.collect():
        held[model.units[bytes(row.word)]] += row.n + 1
    kinds[len(model.units) : model.units.end + 1] = 1
    share = 10**model.unit * (held + kinds)
    assert np.bincount(model.class_of, share, 6)[np.unique(model.class_of)] == pytest.approx(1)


def test_rare_words_join_the_class_of_their_like(spark):
    """Made-up sentences of noun, verb, noun; none of the endings tells the kind."""
    rng = np.random.default_rng(7)
    nouns, verbs = [[f"{letter}{i}x" for i in range(60)] for letter in "nv"]
    odds = 1 / np.arange(1, 61)
    draw = lambda words: rng.choice(words, p=odds / odds.sum())
    docs = spark.createDataFrame([(i, " ".join(draw(words) for words in (nouns, verbs, nouns))) for i in range(6000)], "doc_id long, text string")
    counts, training = counted(docs)
    model = train(counts, training, own_units=10, endings=5, classes=4, sweeps=10, shared_words=1000)
    kinds = [{int(model.class_of[model.units[w.encode()]]) for w in words} for words in (nouns, verbs)]
    assert not kinds[0] & kinds[1]


def likelihood(bigrams, of):
    table = np.zeros((of.max() + 1,) * 2)
    np.add.at(table, (of[:, None], of[None, :]), bigrams)
    return sum((x[x > 0] * np.log(x[x > 0])).sum() * sign for x, sign in ((table, 1), (table.sum(axis=0), -1), (table.sum(axis=1), -1)))


def test_no_exchange_makes_texts_likelier():
    rng = np.random.default_rng(4)
    kinds = np.arange(25) % 3
    bigrams = rng.poisson(np.where((kinds[:, None] + 1) % 3 == kinds, 40, 3)).astype(float)
    of = exchange(bigrams, 4, 50)
    reached = likelihood(bigrams, of)
    for unit in range(24):
        for new in range(3):
            other = of.copy()
            other[unit] = new
            assert likelihood(bigrams, other) <= reached + 1e-6
    assert reached >= likelihood(bigrams, np.append(kinds[:-1], 3)) - 1e-6


def test_notices_with_errors(spark):
    texts = [  # made up for this test
        (0, "Released under CC-BY 4.0. All rights reserved."),
        (1, "the GNU Generel Public Licence applies"),
        (2, "Licensed under teh Apache License, Version 2.0."),
        (3, "general principles of public law and a licence to fish"),
        (4, None),
        (5, "ALL RIGHTS RESERVED all rights\nreserved"),
        (6, "small rights reserved"),
    ]
    found = {r.doc_id: r for r in find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(s.label, s.first_word, s.last_word) for s in found[0].exact] == [("cc-by", 2, 3), ("reserved", 6, 8)]
    assert not found[1].exact and {s.label for s in found[1].fuzzy} == {"gpl"} and found[1].fuzzy[0].errors == 2
    assert [(s.label, s.first_word, s.last_word, s.errors) for s in found[2].fuzzy] == [("apache", 0, 4, 2)]
    assert not found[3].fuzzy and found[4].n_words == 0
    assert len(found[5].exact) == 2 and len(found[5].fuzzy) == 2
    assert not found[6].exact


def test_fuzzy_search_finds_every_planted_notice(spark):
    """Change, drop or add letters at random places, nearly as often as is allowed."""
    rng, rows = np.random.default_rng(2), []
    words = "permission is hereby granted free of charge"
    for i in range(300):
        letters = list(words)
        for _ in range(3):
            at, kind = rng.integers(1, len(letters) - 1), rng.integers(3)
            letters[at : at + int(kind != 1)] = ["q"] * int(kind != 2)
        # Where a whole word is gone, so is a space, and that is one more error.
        rows.append((i, f"before {''.join(letters).replace('  ', ' x ')} after"))
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices=(Notice("mit", words, 4),))
    assert found.filter(F.size("fuzzy") == 0).count() == 0


def test_notice_columns_match_word_lists(spark, data_root):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    texts = dict(spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect())
    for row in run_licence_notices(spark, f"{data_root}/odd").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in at]
        labels = ",".join(sorted({label for _, label in at}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(at), min(starts, default=None), max(starts, default=None), labels)
        assert {*labels.split(",")} <= {*row.labels.split(","), ""} and 0 <= row.score <= 1


def test_quality_on_documents_kept_aside(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = train_quality(docs, labels.filter("doc_id % 4 != 0"), labelled=2000, taught=500)
    aside = labels.filter("doc_id % 4 = 0")
    both = judge_quality(docs, model).join(aside, "doc_id").select("quality", "kept", "content_score", "page_score").toPandas()
    assert ((both.quality == 1) == both.kept).mean() > 0.97
    assert both.kept[both.quality == 1].mean() > 0.98
    for view in ("content_score", "page_score"):
        assert ((both.quality == 1) == (both[view] > 0.5)).mean() > 0.9


def test_quality_of_odd_documents(spark, data_root, docs, no_docs, rows):
    stored = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    model = train_quality(stored, spark.read.parquet(f"{data_root}/odd/labels.parquet"))
    found = judge_quality(docs, model)
    kept = keep_good(docs, model)
    assert found.count() == len(rows) and found.filter("score is null or isnan(score)").count() == 0
    assert kept.columns == docs.columns and kept.count() == found.filter("kept").count()
    assert judge_quality(no_docs, model).count() == 0


def test_quality_without_labels(spark, docs, no_docs, rows):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(docs, train_quality(docs, no_labels)).filter("score = 0.5 and kept").count() == len(rows)
    assert keep_good(no_docs, train_quality(no_docs, no_labels)).count() == 0


def test_views_teach_each_other(spark, data_root):
    """With few labels, both views judge better after learning from all other documents."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    few = labels.filter("doc_id % 5 = 0")
    right = []
    for rounds in (0, 3):
        judged = judge_quality(docs, train_quality(docs, few, rounds=rounds)).join(labels.filter("doc_id % 5 != 0"), "doc_id").select("quality", "content_score", "page_score").toPandas()
        right.append(np.mean([((judged[view] > 0.5) == (judged.quality == 1)).mean() for view in ("content_score", "page_score")]))
    assert right[1] >= right[0] - 0.01 and right[1] > 0.85


def test_empty_tables(no_docs, tokens):
    assert encode(no_docs, tokens).count() == 0
    assert find_notices(no_docs).count() == 0
    assert score_with_classes(no_docs, F.lit(False)).count() == 0


def test_rank_file_without_gaps(spark, tmp_path):
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(bytes([c])).decode()} {c * 2}\n" for c in range(4)))
    with pytest.raises(ValueError, match="not 0 to 3"):
        read_ranks(spark, f"file://{path}")


def test_notices_keep_columns_and_number_words(spark):
    """Many notices in one text, under a column name that an operator might use itself."""
    text = "Ünder the words: CC-BY! " * 500
    found = find_notices(spark.createDataFrame([(text, "mine")], "text string, _found string")).first()
    assert found["_found"] == "mine" and found.n_words == 2500
    assert [(s.first_word, s.last_word) for s in found.exact] == [(5 * i + 3, 5 * i + 4) for i in range(500)]
