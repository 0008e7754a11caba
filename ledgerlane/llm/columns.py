"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda, an outer expression would be evaluated again for every
    array element; binding it to a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; no words for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def total(values: Column) -> Column:
    """Sum of an array of numbers as a long; 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def before_each(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements before it combined.

    ``start`` changes nothing that it is combined with, as 0 in a sum.
    An array grows by being copied, so one pass over n elements would take n * n
    steps.  Blocks are combined on their own first and joined then.
    """
    block = 256
    none = F.struct(start.alias("all"), F.slice(F.array(start), 1, 0).alias("each"))

    def add(acc: Column, x: Column) -> Column:
        return F.struct(combine(acc["all"], x).alias("all"), F.concat(acc["each"], F.array(acc["all"])).alias("each"))

    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int")), lambda b: F.slice(v, b * block + 1, F.lit(block)))
    blocks = F.transform(let(values, cut), lambda b: F.aggregate(b, none, add))

    def join(b: Column) -> Column:
        ahead = F.aggregate(b, none, lambda acc, x: add(acc, x["all"]), lambda acc: acc["each"])
        return F.flatten(F.zip_with(b, ahead, lambda x, a: F.transform(x["each"], lambda e: combine(a, e))))

    return let(blocks, join)


PIECE = 1024


def pieces(text: Column) -> Column:
    """A text cut into pieces of one length, for ``part``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))


def part(cut: Column, start: Column, length: Column) -> Column:
    """``length`` characters after the first ``start``, without reading a long text from its beginning."""
    first = F.floor(start / PIECE).cast("int")
    last = F.floor((start + length) / PIECE).cast("int")
    return F.substring(F.array_join(F.slice(cut, first + 1, last - first + 1), ""), start - first * PIECE + 1, length)
