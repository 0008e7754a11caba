"""Making percentage shares of an expense add up to exactly 100.

Per group, one aggregation computes the residual, the counts and the row
that absorbs the residual (smallest share, NULL read as 0, ties to the
smaller member then share id).  ``min(struct(...))`` is combined map-side,
so a group holding a large fraction of all rows costs one partial row per
task instead of a sort of the whole group in one task.  The adjustment is
then merged back by ``share_id``, a unique key, so the join is not skewed
either.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import merge_update

RESIDUAL_TYPE = "decimal(21,2)"
AMOUNT_TYPE = "decimal(26,2)"


def _group_stats(share: str, total) -> list[Column]:
    return [
        (F.lit(Decimal(total)) - F.sum(share)).cast(RESIDUAL_TYPE).alias("residual"),
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col(share).isNull()).alias("null_shares"),
    ]


def share_residuals(df: DataFrame, group: str = "group_id", share: str = "share", total=100) -> DataFrame:
    """``total`` minus the sum of non-NULL shares per group; NULL when all are NULL."""
    return df.groupBy(group).agg(*_group_stats(share, total))


def selected_groups(headers: DataFrame, selected=None, group: str = "group_id") -> DataFrame:
    """Groups whose header number is selected.

    ``selected`` is a list of expense numbers, a one-column DataFrame of
    them, or ``None`` for every header with a number.
    """
    numbered = headers.filter(F.col("expense_no").isNotNull())
    if selected is None:
        chosen = numbered
    elif isinstance(selected, DataFrame):
        wanted = selected.select(F.col(selected.columns[0]).alias("expense_no"))
        chosen = numbered.join(wanted, "expense_no", "left_semi")
    else:
        chosen = numbered.filter(F.col("expense_no").isin(list(selected)))
    return chosen.select(group).distinct()


def adjustment_targets(
    shares: DataFrame,
    headers: DataFrame,
    selected=None,
    group: str = "group_id",
    member: str = "member_id",
    share: str = "share",
    total=100,
) -> DataFrame:
    """The one row of each selected group that absorbs its residual."""
    smallest = F.min(
        F.struct(
            F.coalesce(F.col(share), F.lit(Decimal("0"))).alias("rank_share"),
            F.col(member).alias("member_id"),
            F.col("share_id").alias("share_id"),
            F.col(share).alias("share"),
            F.col("version").alias("version"),
        )
    ).alias("t")
    # Aggregated before groups are selected, so that a large group's rows are never sent to one task.
    agg = shares.groupBy(group).agg(smallest, *_group_stats(share, total))
    return agg.join(selected_groups(headers, selected, group), group, "left_semi").select(
        group,
        F.col("t.share_id").alias("share_id"),
        F.col("t.member_id").alias(member),
        F.col("t.share").alias(share),
        "residual",
        F.col("t.version").alias("version"),
    )


def rebalance_shares(
    shares: DataFrame,
    headers: DataFrame,
    selected=None,
    group: str = "group_id",
    member: str = "member_id",
    share: str = "share",
    total=100,
) -> DataFrame:
    """All share rows, with each selected group's residual added to its target row.

    Only non-zero, non-NULL residuals change anything; the changed row gets
    ``coalesce(share, 0) + residual`` and ``version + 1``.
    """
    targets = adjustment_targets(shares, headers, selected, group, member, share, total)
    changes = targets.filter(F.col("residual").isNotNull() & (F.col("residual") != 0)).select(
        "share_id", "residual"
    )
    share_type = dict(shares.dtypes)[share]
    return merge_update(
        shares,
        changes,
        on=["share_id"],
        assignments={
            share: (F.coalesce(F.col(f"target.{share}"), F.lit(Decimal("0"))) + F.col("source.residual")).cast(
                share_type
            ),
            "version": F.col("target.version") + 1,
        },
        # One target row per group, and share ids are unique: no key repeats.
        check_unique_source=False,
    )


def rebalance_changes(
    shares: DataFrame,
    headers: DataFrame,
    selected=None,
    group: str = "group_id",
    member: str = "member_id",
    share: str = "share",
    total=100,
) -> DataFrame:
    """The rows ``rebalance_shares`` changes, with old and new values."""
    targets = adjustment_targets(shares, headers, selected, group, member, share, total)
    share_type = dict(shares.dtypes)[share]
    return targets.filter(F.col("residual").isNotNull() & (F.col("residual") != 0)).select(
        "share_id",
        group,
        member,
        F.col(share).alias("old_share"),
        (F.coalesce(F.col(share), F.lit(Decimal("0"))) + F.col("residual")).cast(share_type).alias("new_share"),
        (F.col("version") + 1).alias("new_version"),
    )


def unbalanced_groups(shares: DataFrame, headers: DataFrame, group: str = "group_id") -> DataFrame:
    """Groups whose shares miss 100 (or are all NULL), with their header fields."""
    res = share_residuals(shares, group).filter(F.col("residual").isNull() | (F.col("residual") != 0))
    head = headers.select(group, "expense_no", "concept", "issued_on")
    return res.join(head, group, "left").select(
        group, "expense_no", "concept", "issued_on", "residual", "members", "null_shares"
    )


def expense_allocation(shares: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each expense among its assets, to the cent; returns the rows charged and the expenses left out.

    Shares are balanced as in ``rebalance_shares``.  An expense is charged if its
    amount is known and its shares then add up to 100, NULL counting as 0.  Each
    row gets its part of ``total_amount`` rounded half away from zero, and the
    row with the group's smallest share takes the cents that rounding leaves.

    Expenses left out have a ``reason``: ``no_header``, ``no_shares``,
    ``no_amount``, ``null_shares`` or ``unbalanced``.  All figures of a group are
    added up before rows meet, so a group with a large part of all rows is no
    single task's work; joins on its number are left to adaptive execution to split.
    """
    share = F.coalesce("share", F.lit(Decimal("0")))
    smallest = F.min(F.struct(share.alias("share"), "member_id", "share_id"))["share_id"].alias("target")
    groups = shares.groupBy("group_id").agg(smallest, (F.lit(Decimal(100)) - F.sum("share")).cast(RESIDUAL_TYPE).alias("residual"))
    known = headers.select("group_id", "expense_no", "total_amount", F.lit(True).alias("headed"))
    groups = groups.join(known, "group_id", "full")
    reason = (
        F.when(F.col("headed").isNull(), "no_header")
        .when(F.col("target").isNull(), "no_shares")
        .when(F.col("total_amount").isNull(), "no_amount")
        .when(F.col("residual").isNull(), "null_shares")
        .when(F.col("expense_no").isNull() & (F.col("residual") != 0), "unbalanced")
    )
    groups = groups.withColumn("reason", reason).checkpoint()

    charged = groups.filter("reason is null").select("group_id", "target", "residual", "total_amount")
    balanced = (share + F.when(F.col("share_id") == F.col("target"), F.col("residual")).otherwise(0)).cast(dict(shares.dtypes)["share"])
    # Amount and share have two decimals each, so the product in hundredths of a percent is exact.
    amount = F.round(F.col("total_amount") * F.col("share") * F.lit(Decimal("0.01")), 2).cast(AMOUNT_TYPE)
    rows = shares.select("share_id", "group_id", "member_id", "share").join(charged, "group_id").withColumn("share", balanced).withColumn("amount", amount).checkpoint()
    cents = (F.max("total_amount") - F.sum("amount")).cast(AMOUNT_TYPE)
    left = rows.groupBy("group_id").agg(F.max("target").alias("share_id"), cents.alias("cents")).filter("cents <> 0").drop("group_id")
    total = (F.col("amount") + F.coalesce("cents", F.lit(Decimal("0")))).cast(AMOUNT_TYPE).alias("amount")
    allocation = rows.join(left, "share_id", "left").select("share_id", "group_id", "member_id", "share", total)
    return allocation, groups.filter("reason is not null").select("group_id", "expense_no", "total_amount", "reason")
