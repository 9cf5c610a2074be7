"""Station-level views of the lake: latest rows, directory, renames, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelens.functions.columns import province_of
from hazelens.operators.clean import coerce_readings, drop_exact_duplicates
from hazelens.operators.ordering import first_by, latest_order


def latest_per_station(cleaned: DataFrame) -> DataFrame:
    """The most recent cleaned row of every station (NULL station ids excluded).

    Newest stamp first; ties go to the highest reading (NULLs last), then the
    English name, then the remaining columns in table order.
    """
    columns = cleaned.columns
    keyed = cleaned.where(F.col("station_id").isNotNull())
    return first_by(keyed, ["station_id"], latest_order(columns), columns).select(*columns)


def station_directory(cleaned: DataFrame) -> DataFrame:
    """A station dimension: current name, address, province and position, and activity span."""
    return merge_places(cleaned.withColumns({"first_ts": F.col("ts"), "last_ts": F.col("ts"), "readings": F.lit(1)}))


def merge_places(latest: DataFrame) -> DataFrame:
    """The station dimension from rows that each stand for ``readings`` of a station, as ``latest_per_place`` gives them."""
    columns = [c for c in latest.columns if c not in ("first_ts", "last_ts", "readings")]
    picked = first_by(
        latest.where(F.col("station_id").isNotNull()), ["station_id"], latest_order(columns), columns,
        extra_aggs=[F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                    F.sum("readings").alias("readings"), F.count_distinct("name_en").alias("names")])
    return picked.select("station_id", "name_en", "area_en", "province", "lat", "lon",
                         "first_ts", "last_ts", "readings", "names")


def station_renames(cleaned: DataFrame) -> DataFrame:
    """Name history of stations that reported under more than one English name."""
    per_name = (cleaned.where(F.col("station_id").isNotNull() & F.col("name_en").isNotNull())
                .groupBy("station_id", "name_en")
                .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                     F.count(F.lit(1)).alias("readings")))
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return (per_name.withColumn("_names", names).where(F.col("_names") > 1)
            .select("station_id", "name_en", "first_ts", "last_ts", "readings"))


def station_hour_conflicts(lake: DataFrame) -> DataFrame:
    """Station-hours holding more than one distinct row after duplicate removal.

    Readings are compared as stored (negative values kept).
    """
    deduped = drop_exact_duplicates(coerce_readings(lake))
    return (deduped.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "ts")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("aqi").alias("distinct_aqi"),
                 F.min("aqi").alias("min_aqi"), F.max("aqi").alias("max_aqi"))
            .where(F.col("rows") > 1))


def fill_report(traced: DataFrame) -> DataFrame:
    """Per station: rows, readings stored as missing, and how many the fill repaired.

    Takes the output of ``clean_readings_traced``.
    """
    missing = F.col("stored_aqi") < 0
    return (traced.where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(missing, 1)).alias("missing"),
                 F.count(F.when(missing & F.col("aqi").isNotNull(), 1)).alias("filled"))
            .withColumn("unfilled", F.col("missing") - F.col("filled")))


def station_provinces(lake: DataFrame) -> DataFrame:
    """The province derived from each distinct English address, to check the rule."""
    return (lake.where(F.col("area_en").isNotNull()).select("area_en").distinct()
            .withColumn("province", province_of("area_en")))


def list_provinces(cleaned: DataFrame) -> DataFrame:
    """Distinct provinces in code-point order with their 1-based position.

    The numbering window sees only the distinct province names, a small
    dimension (tens of rows), never the readings.
    """
    distinct = cleaned.where(F.col("province").isNotNull()).select("province").distinct()
    return distinct.withColumn("position", F.row_number().over(Window.orderBy("province")).cast("int"))


def date_bounds(cleaned: DataFrame) -> DataFrame:
    """Earliest and latest calendar date: the dashboard's default range (one row)."""
    return cleaned.agg(F.to_date(F.min("ts")).alias("min_date"), F.to_date(F.max("ts")).alias("max_date"))


# --- Reference SQL (DuckDB) for the tests: views readings and legacy_readings. ---

def _cleaned_cte() -> str:
    from hazelens.operators.clean import CLEAN_READINGS_SQL
    return f"WITH cleaned AS ({CLEAN_READINGS_SQL})"


def _deduped_sql() -> str:
    from hazelens.operators.clean import DEDUPED_READINGS_SQL
    return DEDUPED_READINGS_SQL


_LATEST_REST = ["year", "month", "day", "hour", "station_id", "name_th", "area_th", "area_en",
                "station_type", "lat", "lon", "color_id", "province"]
LATEST_ORDER_SQL = ("ts DESC NULLS LAST, aqi DESC NULLS LAST, name_en ASC NULLS LAST, "
                    + ", ".join(f"{c} ASC NULLS LAST" for c in _LATEST_REST))

LATEST_PER_STATION_SQL = f"""{_cleaned_cte()}
SELECT ts, year, month, day, hour, station_id, name_th, name_en, area_th, area_en, station_type,
       lat, lon, color_id, aqi, province
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {LATEST_ORDER_SQL}) AS rn
      FROM cleaned WHERE station_id IS NOT NULL) t
WHERE rn = 1
"""

STATION_HOUR_CONFLICTS_SQL = f"""
SELECT station_id, ts, count(*) AS rows, count(DISTINCT aqi) AS distinct_aqi,
       min(aqi) AS min_aqi, max(aqi) AS max_aqi
FROM ({_deduped_sql()}) d
WHERE station_id IS NOT NULL
GROUP BY station_id, ts HAVING count(*) > 1
"""

LIST_PROVINCES_SQL = f"""{_cleaned_cte()}
SELECT province, CAST(row_number() OVER (ORDER BY province) AS INTEGER) AS position
FROM (SELECT DISTINCT province FROM cleaned WHERE province IS NOT NULL) p
"""

DATE_BOUNDS_SQL = f"""{_cleaned_cte()}
SELECT CAST(min(ts) AS DATE) AS min_date, CAST(max(ts) AS DATE) AS max_date FROM cleaned
"""

STATION_RENAMES_SQL = f"""{_cleaned_cte()}
SELECT station_id, name_en, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
FROM cleaned
WHERE station_id IN (SELECT station_id FROM cleaned WHERE station_id IS NOT NULL AND name_en IS NOT NULL
                     GROUP BY station_id HAVING count(DISTINCT name_en) > 1)
  AND name_en IS NOT NULL
GROUP BY station_id, name_en
"""


def _station_provinces_sql() -> str:
    from hazelens.operators.clean import LOAD_LAKE_SQL, PROVINCE_SQL
    return f"""
SELECT area_en, {PROVINCE_SQL} AS province
FROM (SELECT DISTINCT area_en FROM ({LOAD_LAKE_SQL}) l WHERE area_en IS NOT NULL) a
"""


STATION_PROVINCES_SQL = _station_provinces_sql()

STATION_DIRECTORY_SQL = f"""{_cleaned_cte()},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {LATEST_ORDER_SQL}) AS rn
                          FROM cleaned WHERE station_id IS NOT NULL) t WHERE rn = 1),
span AS (SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
                count(DISTINCT name_en) AS names
         FROM cleaned WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT l.station_id, l.name_en, l.area_en, l.province, l.lat, l.lon, s.first_ts, s.last_ts, s.readings, s.names
FROM latest l JOIN span s ON s.station_id = l.station_id
"""
