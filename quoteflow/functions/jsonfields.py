"""Reading and writing quote records as JSON text, with Spark's JSON functions.

Vendor and landing JSON is dirty: numbers written as strings, ``t`` written as
``123.0``, bare ``NaN`` tokens, JSON nulls, truncated text.  Every field is first
parsed as text (a string-typed field keeps the text of any token), then cast
with ``try_cast`` so that one bad field gives NULL instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import PRICE_FIELDS, RAW_FIELDS
from .clock import possible_time

# Every field as text; ``symbol`` as a variant so its JSON type stays visible.
_BODY_FIELDS = ",".join(f"{name}:string" for name in PRICE_FIELDS) + ",t:string,symbol:variant,fetched_at:string"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

# The parser renders a bare NaN / Infinity token as that token in quotes.
_QUOTED_SPECIALS = ['"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"', '"INF"', '"-INF"', '"+INF"']
_JSON_SPACE = " \t\n\r"


def parse_body(body: Column) -> Column:
    """Parse JSON text into a struct of field texts; NULL unless it holds exactly one object.

    The parser ignores text after a first object, so the body is read as the items of an
    array, where such text is an error or a second item.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{_BODY_FIELDS}>>", _JSON_OPTIONS)
    only = F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when ``body`` is one JSON object (``{}`` included)."""
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    shaped = F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))
    return F.coalesce(shaped & parsed.isNotNull(), F.lit(False))


def _number_text(text: Column) -> Column:
    return F.when(text.isin(*_QUOTED_SPECIALS), F.btrim(text, F.lit('"'))).otherwise(text)


def as_double(text: Column) -> Column:
    """Field text to double: numbers and numeric strings read, the rest NULL.

    Casts also read the suffixes of typed literals, such as ``12d``; those aren't numbers here.
    """
    clean = F.btrim(_number_text(text))
    typed = F.lower(F.right(clean, F.lit(1))).isin("d", "f") & ~F.lower(clean).isin("inf", "+inf", "-inf")
    return F.when(~typed, clean.try_cast("double"))


def as_whole(text: Column) -> Column:
    """Field text to a whole number; fractions round half away from zero.

    An integer text is taken exactly; anything else numeric is read as a double
    and rounded (``round`` on doubles rounds halves away from zero).
    """
    clean = _number_text(text)
    approx = as_double(text)
    exact = clean.try_cast("bigint")
    finite = ~F.isnan(approx) & (F.abs(approx) < F.lit(9.2e18))
    return F.when(exact.isNotNull() & (approx == exact), exact).when(
        finite, F.round(approx, 0).try_cast("bigint"))


def string_field(variant: Column) -> Column:
    """The value of a variant field when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(variant) == "STRING", F.variant_get(variant, "$", "string"))


def quote_fields(parsed: Column) -> list[Column]:
    """The ten raw quote columns read from a parsed body, in raw order."""
    cols = [as_double(parsed[name]).alias(name) for name in PRICE_FIELDS]
    cols.append(as_whole(parsed["t"]).alias("t"))
    cols.append(string_field(parsed["symbol"]).alias("symbol"))
    cols.append(as_whole(parsed["fetched_at"]).alias("fetched_at"))
    return cols


def first_bad_field(parsed: Column) -> Column:
    """The first field of a parsed body that a typed table can't store, as ``(field, reason)``; NULL if all are fine.

    ``not_a_number``: a value other than JSON null that is no number (NaN neither, for times).
    ``out_of_range``: a time outside the years 1 to 9999.  Missing fields, numbers in quotes, fractional times and NaN prices are fine.
    """
    def judged(name: str) -> Column:
        text, number = parsed[name], as_double(parsed[name])
        time = name not in PRICE_FIELDS
        unread = number.isNull() | F.isnan(number) if time else number.isNull()
        reason = F.when(text.isNotNull() & unread, F.lit("not_a_number"))
        if time:
            reason = reason.when(~possible_time(F.round(number)), F.lit("out_of_range"))
        return F.struct(F.lit(name).alias("field"), reason.alias("reason"))

    fields = F.array(*[judged(name) for name in RAW_FIELDS if name != "symbol"])
    return F.get(F.filter(fields, lambda field: field["reason"].isNotNull()), F.lit(0))


_SPECIAL_VALUE = r'"(c|d|dp|h|l|o|pc)":"(NaN|Infinity|-Infinity)"'


def quote_json(*, fields: list[str] = RAW_FIELDS) -> Column:
    """One quote row as JSON text with every field present.

    NULL is written as ``null``; NaN and infinities as bare tokens, which JSON
    readers that allow non-numeric numbers read back as the same double.
    """
    text = F.to_json(F.struct(*[F.col(name) for name in fields]), {"ignoreNullFields": "false"})
    special = None
    for name in PRICE_FIELDS:
        cond = F.isnan(F.col(name)) | (F.abs(F.col(name)) == F.lit(float("inf")))
        special = cond if special is None else special | cond
    return F.when(F.coalesce(special, F.lit(False)),
                  F.regexp_replace(text, _SPECIAL_VALUE, '"$1":$2')).otherwise(text)
