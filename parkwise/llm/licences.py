"""Find licence notices in texts, also those with a few typing errors.

A notice may differ from the text by up to `errors` letters. Cut it into one piece
more than that, and at least one piece stands unchanged wherever the notice does. So
a plain search for the pieces finds all candidates, and only around them the
`regex` library looks for the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that part words: all of ASCII but digits and letters. A to Z become lower case.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Notice(NamedTuple):
    """Words in lower case that name a licence, and how many letters may differ."""

    label: str
    words: str
    errors: int = 0


PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
NOTICES = (
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "general public license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "released under the mit license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)


class Finder:
    def __init__(self, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]):
        self.phrases = [(p.label, f" {p.words} ".encode()) for p in phrases]
        self.notices = []
        for notice in notices:
            words, parts = notice.words.encode(), notice.errors + 1
            cuts = [len(words) * i // parts for i in range(parts + 1)]
            seeds = [(words[a:b], a) for a, b in zip(cuts, cuts[1:])]
            # Best match first, so that the fewest errors and tightest span are reported.
            pattern = regex.compile(b"(?be)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(words, special_only=True), notice.errors))
            self.notices.append((notice.label, words, seeds, notice.errors, pattern))

    def exact(self, line: bytes) -> list[tuple[str, int, int, int]]:
        found = []
        for label, phrase in self.phrases:
            at = line.find(phrase)
            while at >= 0:
                found.append((label, at + 1, at + len(phrase) - 1, 0))
                at = line.find(phrase, at + 1)
        return found

    def fuzzy(self, line: bytes) -> list[tuple[str, int, int, int]]:
        """Spans (label, start, end, errors) of notices, those of one notice apart."""
        found = []
        for label, words, seeds, errors, pattern in self.notices:
            windows = set()
            for seed, offset in seeds:
                at = line.find(seed)
                while at >= 0:
                    start = at - offset - errors - 1
                    windows.add((max(0, start), at - offset + len(words) + errors + 1))
                    at = line.find(seed, at + 1)
            done = 0
            for start, end in sorted(windows):
                match = pattern.search(line, max(start, done - 1, 0), min(end, len(line))) if end > done else None
                if match:
                    found.append((label, match.start(), match.end(), sum(match.fuzzy_counts)))
                    done = match.end()
        return found


@lru_cache(4)
def finder(phrases: tuple[Notice, ...], notices: tuple[Notice, ...]) -> Finder:
    return Finder(phrases, notices)


SPANS = "array<struct<label: string, first_word: long, last_word: long, errors: int>>"


def find_notices(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES, text_col: str = "text") -> DataFrame:
    """Add `n_words`, and the spans found as arrays `exact` and `fuzzy`.

    Words are runs of digits, letters a to z (A to Z in lower case) and all
    characters beyond ASCII. `exact` has every place where a phrase's words stand
    one after the other, `fuzzy` the places of notices with up to their number of
    letters changed, missing or added. A span has its label, the numbers of its first
    and last word, counted from 0, and its errors.

    A null text counts as empty and has no words. Earlier columns of these three
    names are replaced; all others stay.
    """

    @F.pandas_udf(f"n_words long, exact {SPANS}, fuzzy {SPANS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = finder(phrases, notices)
        for texts in batches:
            rows = []
            for text in texts:
                words = text.translate(LETTERS).split()
                line = b" %s " % b" ".join(words)

                def spans(found: list[tuple[str, int, int, int]]) -> list[dict]:
                    if not found:
                        return []
                    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # word i follows gap i
                    first, last = (np.searchsorted(gaps, [f[side] for f in found]) - 1 for side in (1, 2))
                    return [
                        {"label": f[0], "first_word": int(a), "last_word": int(b), "errors": f[3]} for f, a, b in zip(found, first, last)
                    ]

                rows.append((len(words), spans(known.exact(line)), spans(known.fuzzy(line))))
            yield pd.DataFrame(rows, columns=["n_words", "exact", "fuzzy"])

    found = scan(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    kept = docs.drop("n_words", "exact", "fuzzy")
    return kept.select("*", F.inline(F.array(found)))
