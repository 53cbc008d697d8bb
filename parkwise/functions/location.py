"""Location text 'lat lon' to two coordinates.

The text is split on runs of Unicode white space. Exactly two tokens, each a
decimal number or nan/inf/infinity (any case, optional sign), give the two
coordinates; anything else gives two NULLs. Spark's own cast accepts forms such
as '1.5d' or hexadecimal floats, so each token is checked against a pattern
before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^(?i)[+-]?(nan|inf|infinity)$"


def _token_value(tok: Column) -> Column:
    low = F.lower(tok)
    neg = tok.startswith("-")
    return (
        F.when(tok.rlike(_DECIMAL), tok.try_cast("double"))
        .when(tok.rlike(_SPECIAL) & low.contains("nan"), F.lit(float("nan")))
        .when(tok.rlike(_SPECIAL) & neg, F.lit(float("-inf")))
        .when(tok.rlike(_SPECIAL), F.lit(float("inf")))
    )


def location_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def parse_location(text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) columns; both NULL unless exactly two numbers."""
    toks = location_tokens(text)
    two = F.size(toks) == 2
    a = _token_value(F.get(toks, 0))
    b = _token_value(F.get(toks, 1))
    ok = two & a.isNotNull() & b.isNotNull()
    return F.when(ok, a), F.when(ok, b)
