"""Size checks that decide when a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a narrow lookup (an id and two coordinates) that are safe to ship to
# every executor: a few tens of megabytes at most.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check itself stays cheap even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows
