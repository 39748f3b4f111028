"""Ranking and eligibility rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.settings import CLICK_INTERVAL, CONVERSION_CAP, WAIT_CLICKS, WEIGHT_SCALE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight(revenue: str | Column = "revenue", clicks: str | Column = "clicks",
           scale: int = WEIGHT_SCALE) -> Column:
    """Revenue per ``scale`` clicks; NULL when there are no clicks."""
    return F.try_divide(_col(revenue), _col(clicks)) * F.lit(float(scale))


def category(convs: str | Column = "convs", clicks: str | Column = "clicks",
             wait_clicks: int = WAIT_CLICKS) -> Column:
    """'good' with any conversion, 'wait' with none and many clicks, else 'new'."""
    convs, clicks = _col(convs), _col(clicks)
    return (F.when(convs > 0, F.lit("good"))
            .when(clicks > wait_clicks, F.lit("wait"))
            .otherwise(F.lit("new")))


def needed_clicks(convs: str | Column = "convs", interval: int = CLICK_INTERVAL) -> Column:
    """Clicks a pair needs before its next synthetic conversion."""
    return (_col(convs) + F.lit(1)) * F.lit(interval)


def is_due(clicks: str | Column = "clicks", convs: str | Column = "convs",
           cap: int = CONVERSION_CAP, interval: int = CLICK_INTERVAL) -> Column:
    """A pair is due when it has fewer than ``cap`` conversions and enough clicks."""
    return (_col(convs) < cap) & (_col(clicks) >= needed_clicks(convs, interval))
