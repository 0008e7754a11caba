"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it well under a few MB.
DEFAULT_BROADCAST_ROWS = 200_000
# Rows that are little more than a key; this many take some 100 MB in memory.
LOOKUP_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Above ``max_rows`` the frame is returned as is and the join falls back
    to a shuffle (or to AQE's own runtime choice).  Meant for lookup tables
    whose size does not follow the data, such as a holiday calendar.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def looked_up(keys: DataFrame, rows: int) -> DataFrame:
    """``keys``, of which there are ``rows``, as the side of a join that a large table is looked up in.

    Few keys are broadcast, so the table stays where it is.  Many are merged:
    left open, the join may turn into a broadcast only after the table was
    shuffled, and a task then reads all that another one wrote.
    """
    return F.broadcast(keys) if rows <= LOOKUP_ROWS else keys.hint("merge")
