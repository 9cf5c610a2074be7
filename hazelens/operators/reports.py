"""Dashboard reports over cleaned readings: trends, peaks, cards and scorecards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelens.functions.columns import (
    ALL_PROVINCES,
    GOOD_THRESHOLD,
    aqi_color,
    display_number,
    display_signed_number,
)
from hazelens.operators.filters import as_datetime, day_slice, drop_missing, filter_dates, filter_provinces, select_readings
from hazelens.operators.stations import latest_per_station


def _numbered(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number an already limited result 1..n in ``order`` (a top-k of n rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("aqi").isNotNull() & F.col("province").isNotNull())


def daily_trend(cleaned: DataFrame) -> DataFrame:
    """Mean reading per province and calendar date, weighted by row."""
    return (_known(cleaned).groupBy("province", F.to_date("ts").alias("date"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def hourly_trend(cleaned: DataFrame) -> DataFrame:
    """Mean reading per province and hour of day (0-23), weighted by row."""
    return (_known(cleaned).groupBy("province", F.hour("ts").alias("hour"))
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def hourly_province_means(cleaned: DataFrame) -> DataFrame:
    """Mean reading per province and poll stamp, weighted by row."""
    return (_known(cleaned).groupBy("province", "ts")
            .agg(F.avg("aqi").alias("avg_aqi"), F.count(F.lit(1)).alias("readings")))


def trend(cleaned: DataFrame, start, end, provinces: Sequence[str] | None = (ALL_PROVINCES,)) -> DataFrame:
    """Province trend lines of a selection.

    Hourly means (``date`` = the day) when the range is a single day, daily
    means (``hour`` NULL) otherwise.  An empty selection gives no rows.
    """
    rows = select_readings(cleaned, start, end, provinces).where(F.col("province").isNotNull())
    start_d, end_d = as_datetime(start).date(), as_datetime(end).date()
    if start_d == end_d:
        return (rows.groupBy("province", F.hour("ts").alias("hour"))
                .agg(F.avg("aqi").alias("avg_aqi"))
                .select("province", F.lit(start_d).alias("date"), F.col("hour").cast("int"), "avg_aqi"))
    return (rows.groupBy("province", F.to_date("ts").alias("date"))
            .agg(F.avg("aqi").alias("avg_aqi"))
            .select("province", "date", F.lit(None).cast("int").alias("hour"), "avg_aqi"))


def station_peaks(cleaned: DataFrame) -> DataFrame:
    """Highest cleaned reading of every station under each English name it used."""
    return (cleaned.where(F.col("aqi").isNotNull() & F.col("station_id").isNotNull()
                          & F.col("name_en").isNotNull())
            .groupBy("station_id", "name_en").agg(F.max("aqi").alias("peak")))


def _peak_order() -> list:
    return [F.desc("peak"), F.asc("station_id"), F.asc("name_en")]


def top_peak_stations(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (station, name) pairs with the highest peak; a renamed station may take two places."""
    top = station_peaks(cleaned).orderBy(*_peak_order()).limit(n)
    return _numbered(top, _peak_order()).select("rank", "station_id", "name_en", "peak")


def worst_station_cards(cleaned: DataFrame, start=None, end=None,
                        provinces: Sequence[str] | None = (ALL_PROVINCES,), n: int = 10) -> DataFrame:
    """Cards for the stations with the highest peak in a selection.

    Stations are chosen by their peak and show their latest value in the
    selection, its stamp and its severity colour; one card per station.
    """
    selected = select_readings(cleaned, start, end, provinces)
    chosen = (station_peaks(selected).orderBy(*_peak_order()).limit(n)
              .select("station_id").distinct())
    # At most n stations: a bounded broadcast for the semi-join.
    rows = selected.join(F.broadcast(chosen), "station_id", "left_semi")
    latest = latest_per_station(rows)
    return latest.select("station_id", "name_en", "ts", "aqi", aqi_color("aqi").alias("color"))


def card_display(cards: DataFrame) -> DataFrame:
    """Cards as printed: name, value with unit, ``HH:MM`` time, ISO date and colour."""
    return cards.select(
        "station_id",
        F.col("name_en").alias("station"),
        display_number("aqi").alias("value_text"),
        F.date_format("ts", "HH:mm").alias("time_text"),
        F.date_format("ts", "yyyy-MM-dd").alias("date_text"),
        "color",
    )


def top_current_stations(cleaned: DataFrame, provinces: Sequence[str] | None = (ALL_PROVINCES,),
                         n: int = 10) -> DataFrame:
    """The ``n`` stations whose latest reading is highest within a province choice."""
    rows = drop_missing(filter_provinces(cleaned, provinces))
    latest = latest_per_station(rows)
    order = [F.desc("aqi"), F.asc("station_id")]
    top = latest.orderBy(*order).limit(n)
    return _numbered(top, order).select("rank", "station_id", "name_en", "ts", "aqi")


def color_band_counts(cleaned: DataFrame) -> DataFrame:
    """Daily number of cleaned readings in each severity colour band."""
    return (cleaned.groupBy(F.to_date("ts").alias("date"), aqi_color("aqi").alias("color"))
            .agg(F.count(F.lit(1)).alias("readings")))


def national_daily_average(cleaned: DataFrame) -> DataFrame:
    """National mean of every day, with the number of readings and reporting stations."""
    return (cleaned.groupBy(F.to_date("ts").alias("date"))
            .agg(F.avg("aqi").alias("avg_aqi"),
                 F.count("aqi").alias("readings"),
                 F.count_distinct(F.when(F.col("aqi").isNotNull(), F.col("station_id"))).alias("stations")))


def _good(threshold: int) -> F.Column:
    return F.col("aqi") < threshold


def scorecard(cleaned: DataFrame, as_of, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    """Nationwide scorecard for the date of ``as_of`` (exactly one row).

    Good stations are counted by English name and good provinces by name, over
    the whole day; the means include filled values and rows without a province.
    """
    today = as_datetime(as_of).date()
    yesterday = today - dt.timedelta(days=1)
    two_days = filter_dates(cleaned, yesterday, today)
    is_today = F.to_date("ts") == F.lit(today)
    is_yesterday = F.to_date("ts") == F.lit(yesterday)
    good_today = is_today & _good(threshold)
    return (two_days.agg(
        F.count_distinct(F.when(good_today, F.col("name_en"))).alias("good_stations"),
        F.count_distinct(F.when(good_today, F.col("province"))).alias("good_provinces"),
        F.avg(F.when(is_today, F.col("aqi"))).alias("today_avg"),
        F.avg(F.when(is_yesterday, F.col("aqi"))).alias("yesterday_avg"))
        .withColumn("delta", F.col("today_avg") - F.col("yesterday_avg")))


def scorecard_display(card: DataFrame) -> DataFrame:
    """The scorecard as printed: counts with units, mean and signed change to one decimal."""
    return card.select(
        F.concat(F.col("good_stations").cast("string"), F.lit(" Stations")).alias("good_stations_text"),
        F.concat(F.col("good_provinces").cast("string"), F.lit(" Provinces")).alias("good_provinces_text"),
        display_number("today_avg").alias("today_text"),
        display_signed_number("delta").alias("delta_text"),
    )


def daily_scorecard_parts(cleaned: DataFrame, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    """Per date: good stations, good provinces and the day's mean."""
    good = _good(threshold)
    return (cleaned.groupBy(F.to_date("ts").alias("date"))
            .agg(F.count_distinct(F.when(good, F.col("name_en"))).alias("good_stations"),
                 F.count_distinct(F.when(good, F.col("province"))).alias("good_provinces"),
                 F.avg("aqi").alias("today_avg")))


def scorecard_history(cleaned: DataFrame, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    """The scorecard of every date from the lake's first to its last (gaps included)."""
    parts = daily_scorecard_parts(cleaned, threshold)
    bounds = cleaned.agg(F.to_date(F.min("ts")).alias("lo"), F.to_date(F.max("ts")).alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    before = parts.select(F.date_add("date", 1).alias("date"), F.col("today_avg").alias("yesterday_avg"))
    return (dates.join(parts, "date", "left").join(before, "date", "left")
            .select("date",
                    F.coalesce("good_stations", F.lit(0)).cast("long").alias("good_stations"),
                    F.coalesce("good_provinces", F.lit(0)).cast("long").alias("good_provinces"),
                    "today_avg", "yesterday_avg",
                    (F.col("today_avg") - F.col("yesterday_avg")).alias("delta")))


def count_currently_good_stations(cleaned: DataFrame, as_of, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    """Stations whose latest reading of the day is good (one row)."""
    today_rows = drop_missing(day_slice(cleaned, as_of))
    latest = latest_per_station(today_rows)
    return latest.agg(F.count(F.when(_good(threshold), 1)).alias("stations"))


def count_good_provinces_by_mean(cleaned: DataFrame, as_of, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    """Provinces whose mean reading of the day is below the threshold (one row)."""
    means = (day_slice(cleaned, as_of).where(F.col("province").isNotNull())
             .groupBy("province").agg(F.avg("aqi").alias("avg_aqi")))
    return means.agg(F.count(F.when(F.col("avg_aqi") < threshold, 1)).alias("provinces"))


__all__ = [
    "card_display", "color_band_counts", "count_currently_good_stations", "count_good_provinces_by_mean",
    "daily_scorecard_parts", "daily_trend", "hourly_trend", "national_daily_average", "scorecard",
    "scorecard_display", "scorecard_history", "station_peaks", "top_current_stations",
    "top_peak_stations", "trend", "worst_station_cards",
]


# --- Reference SQL (DuckDB) for the tests: views readings and legacy_readings. ---
# Default parameters: as_of is the newest stamp in the lake, the date range the
# lake's first to last date, and the province choice "Select All".

def _cleaned_cte() -> str:
    from hazelens.operators.clean import CLEAN_READINGS_SQL
    return f"WITH cleaned AS ({CLEAN_READINGS_SQL})"


_TODAY = "(SELECT CAST(max(ts) AS DATE) FROM cleaned)"
_FIRST_DAY = "(SELECT CAST(min(ts) AS DATE) FROM cleaned)"

_COLOR_SQL = """CASE WHEN aqi IS NULL THEN '#d3d3d3' WHEN aqi <= 25 THEN '#a8e05f'
  WHEN aqi <= 50 THEN '#fdd74b' WHEN aqi <= 100 THEN '#fe9b57' WHEN aqi <= 200 THEN '#fe6a69'
  WHEN aqi <= 300 THEN '#a97abc' ELSE '#a87383' END"""

DAILY_TREND_SQL = f"""{_cleaned_cte()}
SELECT province, CAST(ts AS DATE) AS date, avg(aqi) AS avg_aqi, count(*) AS readings
FROM cleaned WHERE aqi IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TREND_SQL = f"""{_cleaned_cte()}
SELECT province, CAST(hour(ts) AS INTEGER) AS hour, avg(aqi) AS avg_aqi, count(*) AS readings
FROM cleaned WHERE aqi IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2
"""

STATION_PEAKS_SQL = f"""{_cleaned_cte()}
SELECT station_id, name_en, max(aqi) AS peak FROM cleaned
WHERE aqi IS NOT NULL AND station_id IS NOT NULL AND name_en IS NOT NULL GROUP BY 1, 2
"""

TOP_PEAK_STATIONS_SQL = f"""{_cleaned_cte()}
SELECT CAST(row_number() OVER (ORDER BY peak DESC, station_id, name_en) AS INTEGER) AS rank,
       station_id, name_en, peak
FROM (SELECT station_id, name_en, max(aqi) AS peak FROM cleaned
      WHERE aqi IS NOT NULL AND station_id IS NOT NULL AND name_en IS NOT NULL GROUP BY 1, 2) p
ORDER BY rank LIMIT 10
"""

COLOR_BAND_COUNTS_SQL = f"""{_cleaned_cte()}
SELECT CAST(ts AS DATE) AS date, {_COLOR_SQL} AS color, count(*) AS readings FROM cleaned GROUP BY 1, 2
"""

NATIONAL_DAILY_AVERAGE_SQL = f"""{_cleaned_cte()}
SELECT CAST(ts AS DATE) AS date, avg(aqi) AS avg_aqi, count(aqi) AS readings,
       count(DISTINCT CASE WHEN aqi IS NOT NULL THEN station_id END) AS stations
FROM cleaned GROUP BY 1
"""

SCORECARD_SQL = f"""{_cleaned_cte()}
SELECT count(DISTINCT CASE WHEN CAST(ts AS DATE) = {_TODAY} AND aqi < 25 THEN name_en END) AS good_stations,
       count(DISTINCT CASE WHEN CAST(ts AS DATE) = {_TODAY} AND aqi < 25 THEN province END) AS good_provinces,
       avg(CASE WHEN CAST(ts AS DATE) = {_TODAY} THEN aqi END) AS today_avg,
       avg(CASE WHEN CAST(ts AS DATE) = {_TODAY} - 1 THEN aqi END) AS yesterday_avg,
       avg(CASE WHEN CAST(ts AS DATE) = {_TODAY} THEN aqi END)
         - avg(CASE WHEN CAST(ts AS DATE) = {_TODAY} - 1 THEN aqi END) AS delta
FROM cleaned
"""

SCORECARD_HISTORY_SQL = f"""{_cleaned_cte()},
days AS (SELECT CAST(d AS DATE) AS date FROM range({_FIRST_DAY}, {_TODAY} + 1, INTERVAL 1 DAY) t(d)),
parts AS (SELECT CAST(ts AS DATE) AS date,
                 count(DISTINCT CASE WHEN aqi < 25 THEN name_en END) AS good_stations,
                 count(DISTINCT CASE WHEN aqi < 25 THEN province END) AS good_provinces,
                 avg(aqi) AS today_avg
          FROM cleaned GROUP BY 1)
SELECT d.date, coalesce(t.good_stations, 0) AS good_stations, coalesce(t.good_provinces, 0) AS good_provinces,
       t.today_avg, y.today_avg AS yesterday_avg, t.today_avg - y.today_avg AS delta
FROM days d LEFT JOIN parts t ON t.date = d.date LEFT JOIN parts y ON y.date = d.date - 1
"""

COUNT_CURRENTLY_GOOD_STATIONS_SQL = f"""{_cleaned_cte()}
SELECT count(*) FILTER (WHERE aqi < 25) AS stations
FROM (SELECT aqi, row_number() OVER (PARTITION BY station_id ORDER BY
        ts DESC, aqi DESC NULLS LAST, name_en ASC NULLS LAST, year, month, day, hour, name_th,
        area_th, area_en, station_type, lat, lon, color_id, province) AS rn
      FROM cleaned WHERE CAST(ts AS DATE) = {_TODAY} AND aqi IS NOT NULL AND station_id IS NOT NULL) t
WHERE rn = 1
"""

COUNT_GOOD_PROVINCES_BY_MEAN_SQL = f"""{_cleaned_cte()}
SELECT count(*) FILTER (WHERE m < 25) AS provinces
FROM (SELECT province, avg(aqi) AS m FROM cleaned
      WHERE CAST(ts AS DATE) = {_TODAY} AND province IS NOT NULL GROUP BY 1) t
"""

SELECT_READINGS_SQL = f"""{_cleaned_cte()}
SELECT * FROM cleaned
WHERE CAST(ts AS DATE) BETWEEN {_FIRST_DAY} AND {_TODAY} AND aqi IS NOT NULL AND province IS NOT NULL
"""

TREND_SQL = f"""{_cleaned_cte()}
SELECT province, CAST(ts AS DATE) AS date, CAST(NULL AS INTEGER) AS hour, avg(aqi) AS avg_aqi
FROM cleaned
WHERE CAST(ts AS DATE) BETWEEN {_FIRST_DAY} AND {_TODAY} AND aqi IS NOT NULL AND province IS NOT NULL
GROUP BY 1, 2
"""

WORST_STATION_CARDS_SQL = f"""{_cleaned_cte()},
s AS (SELECT * FROM cleaned
      WHERE CAST(ts AS DATE) BETWEEN {_FIRST_DAY} AND {_TODAY} AND aqi IS NOT NULL AND province IS NOT NULL),
top AS (SELECT DISTINCT station_id FROM (
          SELECT station_id, name_en, max(aqi) AS peak FROM s
          WHERE station_id IS NOT NULL AND name_en IS NOT NULL GROUP BY 1, 2
          ORDER BY peak DESC, station_id, name_en LIMIT 10) p)
SELECT station_id, name_en, ts, aqi, {_COLOR_SQL} AS color
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
        ts DESC, aqi DESC NULLS LAST, name_en ASC NULLS LAST, year, month, day, hour, name_th,
        area_th, area_en, station_type, lat, lon, color_id, province) AS rn
      FROM s WHERE station_id IN (SELECT station_id FROM top)) t
WHERE rn = 1
"""
