"""The dashboard's selection: a date range and a province choice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazelens.functions.columns import ALL_PROVINCES


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of any time zone setting."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(value) -> dt.datetime:
    """A Python datetime from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def date_range_predicate(start, end, ts: str = "ts") -> Column:
    """Calendar dates ``start`` to ``end``, both inclusive, as a stamp range.

    Written as ``start <= ts < end + 1 day`` so that it reaches the Parquet scan
    as a pushed filter.  ``None`` leaves that end open; ``start > end`` is false.
    """
    start, end = _as_date(start), _as_date(end)
    cond = F.lit(True)
    if start is not None and end is not None and start > end:
        return F.lit(False)
    if start is not None:
        cond = cond & (F.col(ts) >= ntz_literal(start))
    if end is not None:
        cond = cond & (F.col(ts) < ntz_literal(end + dt.timedelta(days=1)))
    return cond


def filter_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose calendar date lies between ``start`` and ``end`` inclusive."""
    return df.where(date_range_predicate(start, end))


def province_predicate(provinces: Sequence[str] | None) -> Column:
    """The province rule of a selection.

    A list holding ``"Select All"`` keeps rows that have a province; an empty
    list applies no filter (rows without a province stay); otherwise the
    province must equal a listed value exactly.
    """
    provinces = list(provinces) if provinces is not None else [ALL_PROVINCES]
    if ALL_PROVINCES in provinces:
        return F.col("province").isNotNull()
    if not provinces:
        return F.lit(True)
    return F.col("province").isin(sorted(set(provinces)))


def filter_provinces(df: DataFrame, provinces: Sequence[str] | None = (ALL_PROVINCES,)) -> DataFrame:
    """Rows passing the province rule of a selection."""
    return df.where(province_predicate(provinces))


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows that still have no reading after the fill are not shown."""
    return df.where(F.col("aqi").isNotNull())


def select_readings(cleaned: DataFrame, start=None, end=None,
                    provinces: Sequence[str] | None = (ALL_PROVINCES,)) -> DataFrame:
    """The cleaned rows a dashboard selection covers (repeated rows stay)."""
    return drop_missing(filter_provinces(filter_dates(cleaned, start, end), provinces))


def day_slice(df: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    """Rows dated ``days_back`` days before the date of ``as_of``."""
    day = as_datetime(as_of).date() - dt.timedelta(days=days_back)
    return filter_dates(df, day, day)


def trailing_window(df: DataFrame, as_of, days: int = 7, upper: bool = False) -> DataFrame:
    """Rows at or after ``as_of - days`` (an instant, not midnight).

    With ``upper`` the window also ends at ``as_of``, for replaying a past day.
    """
    as_of = as_datetime(as_of)
    cond = F.col("ts") >= ntz_literal(as_of - dt.timedelta(days=days))
    if upper:
        cond = cond & (F.col("ts") <= ntz_literal(as_of))
    return df.where(cond)
