"""Allow and block lists for URLs, kept as a sorted array of digests.

A list becomes a file of sorted 64-bit digests, which each worker maps into memory,
beside the full strings. A URL is looked up by binary search for every host above
it and every length of path that the list has; the stored string must then agree,
so two strings with one digest are never taken for each other.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize

#: Most characters of a list that workers hold at a time; longer lists are judged in parts.
LARGEST_LIST = 500_000_000


class Rule(NamedTuple):
    """`verdict` (allow or block) for `host` and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str


class DigestArray:
    """Strings by number, found through their sorted digests."""

    def __init__(self, strings: Iterable[str]):
        strings = sorted(set(strings))
        digests = np.array([xxhash.xxh64_intdigest(s) for s in strings], dtype=np.uint64)
        order = np.argsort(digests, kind="stable")
        self.strings = np.array([strings[i] for i in order], dtype=object)
        # The file has no name once it is open, and goes when the worker ends.
        with tempfile.TemporaryFile() as file:
            file.write(digests[order].tobytes() or bytes(8))
            file.flush()
            self.digests = np.memmap(file, dtype=np.uint64, mode="r")[: len(strings)]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each wanted string, or -1."""
        found = np.full(len(wanted), -1)
        if not len(self.strings) or not len(wanted):
            return found
        digests = np.array([xxhash.xxh64_intdigest(s) for s in wanted], dtype=np.uint64)
        at, open_ = np.searchsorted(self.digests, digests), np.arange(len(wanted))
        while len(open_):
            # Different strings with one digest lie next to each other.
            open_ = open_[at[open_] < len(self.digests)]
            open_ = open_[self.digests[at[open_]] == digests[open_]]
            same = self.strings[at[open_]] == wanted[open_]
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
        return found


class RuleList:
    def __init__(self, rules: tuple[Rule, ...]):
        self.keys = DigestArray(r.host + r.path for r in rules)
        self.lengths = sorted({len(r.path) for r in rules})
        verdicts: dict[str, str] = {}
        for r in rules:  # of rules that say both, the blocking one holds
            verdicts[r.host + r.path] = min(r.verdict, verdicts.get(r.host + r.path, "block"), key=lambda v: v != "block") if r.host + r.path in verdicts else r.verdict
        self.verdicts = np.array([verdicts[s] for s in self.keys.strings], dtype=object)

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """The longest rule that fits each URL, and its verdict; null if none does."""
        best = np.full(len(hosts), -1)
        size = np.zeros(len(hosts), dtype=np.int64)
        above, path = hosts.to_numpy(dtype=object), paths.to_numpy(dtype=object)
        rows = np.array([i for i, h in enumerate(above) if h], dtype=np.int64)
        above = above[rows]
        while len(rows):
            for length in self.lengths:
                fits = np.array([len(path[i]) >= length for i in rows], dtype=bool)
                keys = np.array([h + path[i][:length] for h, i in zip(above[fits], rows[fits])] + [None], dtype=object)[:-1]
                at = self.keys.find(keys)
                of, at, long = rows[fits][at >= 0], at[at >= 0], np.array([len(k) for k in keys[at >= 0]], dtype=np.int64)
                better = long > size[of]
                best[of[better]], size[of[better]] = at[better], long[better]
            up = [h.partition(".")[2] for h in above]
            left = np.array([bool(h) for h in up], dtype=bool)
            rows, above = rows[left], np.array([*up, None], dtype=object)[:-1][left]
        found = best >= 0
        out = pd.DataFrame({"rule": np.full(len(hosts), None, dtype=object), "verdict": np.full(len(hosts), None, dtype=object)})
        out.loc[found, "rule"], out.loc[found, "verdict"] = self.keys.strings[best[found]], self.verdicts[best[found]]
        return out


@lru_cache(1)
def rule_list(rules: tuple[Rule, ...]) -> RuleList:
    """A worker keeps the list it has built from task to task."""
    return RuleList(rules)


def parts_of(rules: Iterable[Rule], most: int) -> list[tuple[Rule, ...]]:
    """Parts of about `most` characters. Rules for one host and path stay together."""
    parts, size, last = [[]], 0, None
    for r in sorted(rules, key=lambda r: r.host + r.path):
        key = r.host + r.path
        if size + len(key) > most and parts[-1] and key != last:
            parts.append([])
            size = 0
        parts[-1].append(r)
        size, last = size + len(key), key
    return [tuple(p) for p in parts]


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on each page's URL, with the host, path and rule it rests on.

    The host follows the first `://` up to `/`, `?`, `#` or the end, A to Z in lower
    case; the path goes from there to `?`, `#` or the end. A rule fits its host and
    all subdomains when the path starts with the rule's. The longest that fits
    decides; without one the verdict is `otherwise` and the rule null.

    A null URL, or one without `://`, has an empty host and path, and no rule fits
    it. Rows that repeat give as many rows. Other columns are not read, whatever
    their names. An empty list fits nothing.
    """
    parts = parts_of([Rule(*r) for r in rules], LARGEST_LIST)

    def judge(rules: tuple[Rule, ...]) -> F.Column:
        shared = pages.sparkSession.sparkContext.broadcast(rules)

        @F.pandas_udf("rule string, verdict string")
        def by_rules(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            known = rule_list(shared.value)
            for hosts, paths in batches:
                yield known.judge(hosts, paths)

        return by_rules("host", "path")

    def part(group: int) -> F.Column:
        return F.coalesce(F.regexp_extract(F.col(url_col), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    judged = pages.select(F.col(id_col).alias("page_id"), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    judged = judged.withColumn("by", judge(parts[0]))
    # The longest rule of all parts decides; of equally long ones, that with the longer host.
    rank = [F.struct(F.length(f"{c}.rule"), F.length(F.substring_index(f"{c}.rule", "/", 1))) for c in ("by", "next")]
    for more in parts[1:]:
        # Stored, so that workers hold one part at a time.
        judged = materialize(materialize(judged).withColumn("next", judge(more)))
        better = F.col("next.rule").isNotNull() & (F.col("by.rule").isNull() | (rank[1] > rank[0]))
        judged = judged.withColumn("by", F.when(better, F.col("next")).otherwise(F.col("by"))).drop("next")
    return judged.select("page_id", "host", "path", "by.rule", F.coalesce("by.verdict", F.lit(otherwise)).alias("verdict"))
