import hashlib
import re
from collections import defaultdict

import pytest
from parkwise.llm.components import components
from parkwise.llm.exact_copies import exact_copies
from parkwise.llm.near_copies import near_copies, scramble, sign, signature

import numpy as np
import pyarrow as pa


def exact_by_hand(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].add((-len(text or ""), doc_id))
    out = set()
    for text, members in groups.items():
        keep = min(members)[1]
        out |= {(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in members}
    return out


def shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_by_hand(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("block_bytes", [64, 8192])
def test_exact_copies_match_plain_grouping(docs, rows, block_bytes):
    found = exact_copies(docs, block_bytes=block_bytes).collect()
    assert len(found) == len({r[0] for r in rows})
    assert {tuple(r) for r in found} == exact_by_hand({r[:2] for r in rows})


def test_near_copies_match_all_pairs(docs, rows):
    found = near_copies(docs).collect()
    assert len(found) == len({r[0] for r in rows})
    assert {tuple(r) for r in found} == near_by_hand([r[:2] for r in rows])


def test_copies_of_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in exact_copies(docs).collect()} == exact_by_hand(rows)
    assert {tuple(r) for r in near_copies(docs).collect()} == near_by_hand(rows)


def test_chain_of_near_copies_is_one_group(spark):
    """Each text resembles the next, the first and the last have nothing in common."""
    words = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join(words[10 * i : 10 * i + 100])) for i in range(30)]
    found = near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_long_near_copies_compared_in_parts(spark):
    """A chain of twelve made-up texts in which only neighbours are near copies, cut by shingles."""
    words = [f"word{i}" for i in range(3200)]
    texts = [(i, " ".join(words[100 * i : 100 * i + 1000])) for i in range(12)] + [(50, " ".join(words[2500:3200]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for most in (2_000, 5_000_000):
        found = {r.doc_id: r.component_id for r in near_copies(docs, compared_shingles=most).collect()}
        assert found == {i: 0 for i in range(12)} | {50: 50}


def test_near_copies_whose_buckets_begin_with_others(spark):
    """Two near copies among texts of shared passages, each of which heads one bucket at most."""
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(120)]
    pair = [" ".join(words), " ".join([*words[:-16], *(f"x{i}" for i in range(16))])]
    passages = [" ".join(words[i : i + 12]) for i in range(0, 120, 8)]
    others = [" ".join([*rng.choice(passages, 8, replace=False), f"o{i}"]) for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3002)), pa.array([t.encode() for t in [*pair, *others]])], names=["doc_id", "body"])
    bands = np.array(next(sign(5, 40, 4)(iter([batch]))).column("bands").to_pylist())
    met = (bands[2:] == bands[0]) | (bands[2:] == bands[1])
    chosen = [np.flatnonzero(met[:, band] & (met.sum(axis=1) == 1))[0] for band in np.flatnonzero(bands[0] == bands[1])]
    texts = [*(others[i] for i in chosen), *pair]
    rows = list(enumerate(texts))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == near_by_hand(rows)


def test_null_ids(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_copies(docs).collect()} == {(None, None), (1, None), (2, 2)}
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(None, None), (1, 1), (2, 1)}


def test_empty_tables(no_docs):
    assert exact_copies(no_docs).count() == 0
    assert near_copies(no_docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        items = scramble(rng.integers(0, 1 << 63, 300).astype(np.uint64))
        a, b = signature(items[:250], 257), signature(items[50:], 257)
        errors.append((a == b).mean() - 200 / 300)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.03  # independent hashes would vary by 0.0295


def test_components_of_a_long_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(i, (i + 1) % 50) for i in range(50)] + [(999, 999)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "u long, v long").repartition(6)).collect()}
    assert found == {(i, 100) for i in range(100, 401)} | {(i, 0) for i in range(50)}


def test_components_match_plain_search(spark):
    rng = np.random.default_rng(3)
    links = [(int(u), int(v)) for u, v in rng.integers(0, 900, (700, 2))] + [(2000, int(v)) for v in rng.integers(1000, 2000, 500)]
    near = {}
    for u, v in links:
        near.setdefault(u, {u}).add(v)
        near.setdefault(v, {v}).add(u)
    expected = {}
    for start in sorted(near):
        reached, ahead = set(), [] if start in expected else [start]
        while ahead:
            node = ahead.pop()
            if node not in reached:
                reached.add(node)
                ahead += near[node]
        expected |= dict.fromkeys(reached, start)
    alone = {u for u in near if near[u] == {u}}
    for parts in (1, 40):
        found = [tuple(r) for r in components(spark.createDataFrame(links, "u long, v long").repartition(parts)).collect()]
        assert sorted(found) == sorted((u, c) for u, c in expected.items() if u not in alone)
