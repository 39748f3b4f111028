"""Keys with so many rows that one task should not take them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may put in order by itself: some 10 MB, far below a usual partition.
BUSY_ROWS = 100_000

#: Most keys that count as busy, so that a list of them is small however large the table.
MOST_KEYS = 10_000


def busy_keys(rows: DataFrame, keys: list[str], more_than: int = BUSY_ROWS) -> DataFrame:
    """The ``keys`` with the most ``rows``, of those with over ``more_than``.

    At most ``MOST_KEYS`` are returned, small enough to broadcast. Any other key has
    ``more_than`` rows or fewer, or less than one in ``MOST_KEYS`` of all rows.
    """
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > more_than)
            .orderBy(F.desc("_rows"), *keys).limit(MOST_KEYS).select(*keys))
