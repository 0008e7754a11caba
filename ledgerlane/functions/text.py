"""Parsing locale-formatted text fields with built-in expressions.

Fields use a decimal comma (``39015,28``) and ``DD/MM/YY`` dates whose
two-digit year is resolved by a century pivot.  Every parser returns NULL
for text it does not accept; it never guesses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(text: Column) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def parse_digits(text: Column, type_name: str) -> Column:
    """Plain decimal digits as an integer type; anything else (signs, letters) is NULL."""
    t = clean(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(type_name))


def parse_decimal_comma(text: Column, scale: int, type_name: str, decimal_sep: str = ",") -> Column:
    """Digits with at most one decimal separator and ``scale`` decimals, exactly.

    Thousands separators, other punctuation and signs are rejected.
    """
    if len(decimal_sep) != 1 or decimal_sep.isdigit():
        raise ValueError(f"decimal separator must be one non-digit character, not {decimal_sep!r}")
    t = clean(text)
    sep = "\\" + decimal_sep if decimal_sep in ".^$*+?()[]{}|\\" else decimal_sep
    pattern = rf"^[0-9]+({sep}[0-9]{{1,{scale}}})?$"
    plain = t if decimal_sep == "." else F.translate(t, decimal_sep, ".")
    return F.when(t.rlike(pattern), plain.try_cast(type_name))


def parse_short_date(text: Column, pivot: int = 50) -> Column:
    """``DD/MM/YY`` as a date; years below ``pivot`` are 20YY, the others 19YY.

    The day must exist in that month and year (``31/02/19`` is NULL).
    """
    t = clean(text)
    parts = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})$"
    yy = F.regexp_extract(t, parts, 3).try_cast("int")
    century = F.when(yy < pivot, F.lit(2000)).otherwise(F.lit(1900))
    full = F.concat(
        F.regexp_extract(t, parts, 1),
        F.lit("/"),
        F.regexp_extract(t, parts, 2),
        F.lit("/"),
        (century + yy).cast("string"),
    )
    return F.when(t.rlike(parts), F.try_to_date(full, "dd/MM/yyyy"))


def parse_choice(text: Column, choices: tuple[str, ...]) -> Column:
    """Case-insensitive match against ``choices``, returned in lower case."""
    t = F.lower(clean(text))
    return F.when(t.isin(*choices), t)
