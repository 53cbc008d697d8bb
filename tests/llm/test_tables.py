import re
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from parkwise.llm import url_rules
from parkwise.llm.neighbours import chi_square_quantile, nearest_neighbours
from parkwise.llm.shards import assign_shards, write_shards
from parkwise.llm.source_mix import mix_sources
from parkwise.llm.url_rules import DigestArray, Rule, judge_urls
from pyspark.sql import functions as F


@pytest.mark.parametrize("most", [500_000_000, 12])
def test_url_rules(spark, monkeypatch, most):
    monkeypatch.setattr(url_rules, "LARGEST_LIST", most)
    urls = {
        "http://A.Example.ORG/en/7?x=1": ("a.example.org", "/en/7", "org/", "allow"),
        "https://example.org/en/123#top": ("example.org", "/en/123", "example.org/en/1", "block"),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "block"),
        "https://example.org?/es/": ("example.org", "", None, "block"),
        "ftp://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
        "x.com/fr/": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "http:///fr/": ("", "/fr/", None, "block"),
        "http://com/FR/": ("com", "/FR/", None, "block"),
    }
    rules = [("allow", "org", "/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = judge_urls(pages, rules, otherwise="block").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_both_verdicts_for_one_rule_block(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    for rules in ([Rule("allow", "b", "/"), Rule("block", "b", "/")], [Rule("block", "b", "/"), Rule("allow", "b", "/")]):
        assert judge_urls(pages, rules).first().verdict == "block"


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda s: len(s))
    known = DigestArray(["ab", "cd", "ef", "xyz"])
    found = known.find(np.array(["ef", "ab", "gh", "xyz", "cd", "four"], dtype=object))
    assert [None if i < 0 else known.strings[i] for i in found] == ["ef", "ab", None, "xyz", "cd", None]


def cosine(a, b):
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    return a @ b / np.sqrt((a @ a) * (b @ b))


def test_neighbours_find_nine_in_ten(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    stored = {r.vec_id: np.array(r.embedding, dtype=float) for r in vectors.collect()}
    ids, table = np.array(list(stored)), np.stack(list(stored.values()))
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    found = defaultdict(set)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, block_rows=700).collect():
        found[r.query_id].add(r.vec_id)
        assert r.score == pytest.approx(cosine(stored[r.query_id], stored[r.vec_id]), abs=1e-12)
    hits = []
    for query in (i for i in stored if i % 50 == 0):
        order = ids[np.argsort(-(units @ units[ids == query][0]))]
        hits.append(len(found[query] & {*order[order != query][:5]}) / 5)
    assert len(hits) == 40 and np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0]), (None, [1.0, 0.0])]
    rows += [(i, [2.0, 0.0]) for i in range(3000, 20, -1)] + [(21, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, F.col("vec_id").isin(0, 2, 3, 8), k=4, block_rows=500).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, i + 1, 21 + i, 1.0) for i in range(4)]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("times", [5, 500])
def test_repeated_near_vector_takes_one_place(spark, times):
    rows = [(0, [1.0, 0.0]), *[(1, [1.0, 0.0])] * times, *((i, [1.0, i / 10]) for i in range(2, 40))]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(i, i) for i in range(1, 6)]


def test_chi_square_quantile():
    drawn = (np.random.default_rng(0).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    assert (drawn < chi_square_quantile(0.95, 8)).mean() == pytest.approx(0.95, abs=0.003)


def targets_by_hand(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, fix what is over its limit, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, out = {s: weights[i % len(weights)] for i, s in enumerate(order)}, sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in out]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return out | share
        for s in over:
            out[s] = most * sizes[s]
            left -= out[s]


@pytest.mark.parametrize("table", ["invented", "sf0.01", "odd"])
def test_mix_comes_near_its_targets(spark, data_root, docs, table):
    docs = docs.filter("length(text) < 5000 or text is null") if table == "invented" else spark.read.parquet(f"{data_root}/{table}/documents.parquet")
    sizes, source_sizes, taken = {}, defaultdict(int), defaultdict(int)
    rows = docs.select("doc_id", "source", "text").collect()
    for doc_id, source, text in rows:
        sizes[doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source_sizes[source] += sizes[doc_id]
    targets, source_of = targets_by_hand(source_sizes), {r.doc_id: r.source for r in rows}
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size, r.taken) == (sizes[r.doc_id], source_sizes[source], r.copies * r.size)
        assert r.target == pytest.approx(targets[source]) and r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=5)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_mix_of_nothing(no_docs, spark):
    assert mix_sources(no_docs).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, "", "b")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.copies, r.taken) for r in mix_sources(empty).collect()} == {(1, 1, 0), (2, 1, 0)}


def test_shards_have_equal_bytes_and_whole_groups(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = assign_shards(docs).toPandas()
    assert len(found) == docs.count()
    held = found.groupby("shard")["size"].sum()
    assert len(held) == 8 and held.max() / held.min() < 1.05
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert (found.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_equal_texts_share_a_shard_unless_they_overfill_it(spark):
    """Texts with 1 to 12 % of all bytes, and one with 30 %, among short ones; made up for the test."""
    copies = {f"shared text {i:02}": 40 * share for i, share in enumerate([1] * 10 + [3, 5, 12, 30])}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"single text {i:04}"[-14:] for i in range(4000 - sum(copies.values()))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = assign_shards(docs).toPandas()
    held = found.groupby("shard")["size"].sum()
    assert len(held) == 8 and held.max() / held.min() < 1.05
    spread = found.assign(text=[texts[i] for i in found["doc_id"]]).groupby("text")["shard"].nunique()
    assert spread[spread > 1].index.tolist() == ["shared text 13"]
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_one_text_that_fills_many_shards(spark, tmp_path):
    rows = [(i, "same" if i % 2 else f"text {i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = assign_shards(docs, shards=5)
    held = placed.groupBy("shard").agg(F.sum("size").alias("bytes")).toPandas()["bytes"]
    assert len(held) == 5 and held.max() / held.min() < 1.1
    write_shards(docs, placed, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4000


def test_shards_of_odd_documents(docs, no_docs, rows):
    found = assign_shards(docs, shards=3).toPandas()
    sizes = sorted(len((r[1] or "").encode()) + 1 for r in rows)
    assert sorted(found["size"]) == sizes and list(accumulate(sizes))[-1] == found["size"].sum()
    assert assign_shards(no_docs).count() == 0
