"""Type checks on JSON values held as VARIANT.

Bodies are parsed once with try_parse_json; fields are then read with
try_variant_get, which tells an absent field (SQL NULL) from a JSON null
(a variant null), and schema_of_variant names the JSON type of a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647
_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Whole-number text: optional sign, digits, optional zero fraction, white space around.
_WHOLE_TEXT = r"^(?U)\s*[+-]?[0-9]+(\.0+)?\s*$"


def parse_object(body: Column) -> Column:
    """The body as a variant when it is one JSON object, else NULL."""
    return F.when(F.ltrim(body).startswith("{"), F.try_parse_json(body))


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_absent_or_null(f: Column) -> Column:
    return f.isNull() | F.is_variant_null(f)


def is_text(f: Column) -> Column:
    return F.coalesce(json_type(f) == "STRING", F.lit(False))


def text_value(f: Column) -> Column:
    return F.when(is_text(f), F.try_variant_get(f, "$", "string"))


def is_object(f: Column) -> Column:
    return F.coalesce(json_type(f).startswith("OBJECT"), F.lit(False))


def as_array(f: Column) -> Column:
    """The value as array<variant> when it is a JSON list, else NULL."""
    return F.try_variant_get(f, "$", "array<variant>")


def whole_number(f: Column) -> Column:
    """A JSON integer, a number with zero fraction, or text holding a whole
    number (sign, white space and '.0' allowed) as a bigint; NULL otherwise
    (booleans, other fractions, underscores, other types)."""
    t = json_type(f)
    num = F.try_variant_get(f, "$", "double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    txt = F.try_variant_get(f, "$", "string")
    return (
        F.when(t.isin(_INT_TYPES), F.try_variant_get(f, "$", "bigint"))
        .when(
            (t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & finite & (num == F.floor(num)),
            num.cast("bigint"),
        )
        .when(
            (t == "STRING") & txt.rlike(_WHOLE_TEXT),
            F.regexp_extract(txt, r"([+-]?[0-9]+)", 1).try_cast("bigint"),
        )
    )


def int_errors(f: Column, name: str, prefix: Column | str = "", low: int | None = None, high: int | None = None) -> list[Column]:
    """missing_/bad_ error names for an integer field, optionally range-checked."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    n = whole_number(f)
    bad = n.isNull()
    if low is not None:
        bad = bad | (n < low)
    if high is not None:
        bad = bad | (n > high)
    return [
        F.when(is_absent_or_null(f), F.concat(p, F.lit(f"missing_{name}"))).when(bad, F.concat(p, F.lit(f"bad_{name}")))
    ]


def text_errors(f: Column, name: str, allowed: list[str] | None = None, optional: bool = False) -> list[Column]:
    ok = is_text(f)
    if allowed is not None:
        ok = ok & F.coalesce(text_value(f).isin(allowed), F.lit(False))
    if optional:
        return [F.when(~is_absent_or_null(f) & ~ok, F.lit(f"bad_{name}"))]
    return [F.when(is_absent_or_null(f), F.lit(f"missing_{name}")).when(~ok, F.lit(f"bad_{name}"))]


def error_list(candidates: list[Column]) -> Column:
    """Sorted distinct non-NULL names."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*candidates))))
