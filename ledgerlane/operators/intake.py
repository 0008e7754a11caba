"""Typing the text contract feed.

The feed delivers contracts as text, possibly more than once (exact copies
share a ``feed_row_id``; re-sends get a new one).  Parsing is one
projection; picking the winning delivery per contract is one partial
aggregate over ``max(struct(received_at, feed_row_id, ...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_choice, parse_decimal_comma, parse_digits, parse_short_date

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("contract_ref", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("installments", T.StringType()),
        T.StructField("payments_per_year", T.StringType()),
        T.StructField("principal", T.StringType()),
        T.StructField("annual_rate", T.StringType()),
        T.StructField("first_installment", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

# Text field, typed column, in the order the first bad field is reported.
FIELDS = [
    ("contract_ref", "contract_id"),
    ("start_date", "start_date"),
    ("installments", "installments"),
    ("payments_per_year", "payments_per_year"),
    ("principal", "principal"),
    ("annual_rate", "annual_rate_pct"),
    ("first_installment", "first_installment"),
    ("method", "method"),
]

TYPED_COLUMNS = [typed for _, typed in FIELDS]
CONTRACT_OUTPUT = TYPED_COLUMNS + ["feed_row_id"]


def parse_contract_text(raw: DataFrame, century_pivot: int = 50, decimal_sep: str = ",") -> DataFrame:
    """Typed columns plus ``error``, the first field that failed to parse.

    Rows keep ``feed_row_id`` and ``received_at``; exact copies are not
    collapsed here (see ``distinct_feed_rows``).
    """
    typed = {
        "contract_id": parse_digits(F.col("contract_ref"), "bigint"),
        "start_date": parse_short_date(F.col("start_date"), century_pivot),
        "installments": parse_digits(F.col("installments"), "int"),
        "payments_per_year": parse_digits(F.col("payments_per_year"), "int"),
        "principal": parse_decimal_comma(F.col("principal"), 2, "decimal(16,2)", decimal_sep),
        "annual_rate_pct": parse_decimal_comma(F.col("annual_rate"), 4, "decimal(9,4)", decimal_sep),
        "first_installment": parse_digits(F.col("first_installment"), "int"),
        "method": parse_choice(F.col("method"), ("french", "german")),
    }
    error = F.lit(None).cast("string")
    for field, column in reversed(FIELDS):
        error = F.when(typed[column].isNull(), F.lit(field)).otherwise(error)
    return raw.select(
        "feed_row_id",
        "received_at",
        *[typed[c].alias(c) for c in TYPED_COLUMNS],
        error.alias("error"),
    )


def distinct_feed_rows(df: DataFrame) -> DataFrame:
    """One row per ``feed_row_id``; copies are identical, so any one will do."""
    return df.dropDuplicates(["feed_row_id"])


def latest_good_contracts(parsed: DataFrame) -> DataFrame:
    """Per contract, the good delivery received last (ties to the larger feed row).

    Exact copies and arrival order do not change the result.
    """
    winner = F.max(
        F.struct(
            F.col("received_at"),
            F.col("feed_row_id"),
            *[F.col(c) for c in TYPED_COLUMNS if c != "contract_id"],
        )
    ).alias("w")
    good = parsed.filter(F.col("error").isNull())
    return good.groupBy("contract_id").agg(winner).select(
        "contract_id",
        *[F.col(f"w.{c}").alias(c) for c in TYPED_COLUMNS if c != "contract_id"],
        F.col("w.feed_row_id").alias("feed_row_id"),
    )


def bad_feed_rows(parsed: DataFrame) -> DataFrame:
    """Rows that failed to parse, once per feed row, with their raw fields' error."""
    return distinct_feed_rows(parsed.filter(F.col("error").isNotNull()))


def feed_redeliveries(parsed: DataFrame) -> DataFrame:
    """Contracts with two or more distinct good deliveries, and whether they disagree."""
    good = parsed.filter(F.col("error").isNull())
    typed = F.struct(*[F.col(c) for c in TYPED_COLUMNS if c != "contract_id"])
    return (
        good.groupBy("contract_id")
        .agg(
            F.countDistinct("feed_row_id").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.countDistinct(typed) > 1).alias("differs"),
        )
        .filter(F.col("deliveries") >= 2)
    )
