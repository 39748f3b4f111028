"""Local calendar days of the tracker (UTC+3 by default)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.settings import LOCAL_OFFSET_HOURS


def local_day(ts: str | Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Date of a timestamp shifted by ``offset_hours``.

    Computed from epoch seconds, so the answer does not depend on the
    session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
