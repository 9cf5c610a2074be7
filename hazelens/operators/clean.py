"""Cleaning the lake into the table every report reads.

Order matters and follows the dashboard's loader: parse coordinates leniently,
drop exact duplicate rows, turn negative readings into NULL, carry each
station's last valid reading forward, then derive the province.

Plan at scale.  The fill is a prefix scan over each station's time series.
Running it as one window over the station's rows would put a hot station (the
mobile fleet shares one id and may hold a large share of all rows) into a single
task.  Instead the scan runs over a pre-aggregate with one row per station and
hour (a station adds at most 8,760 a year), and its result is joined to all rows
once.  Rows are shuffled once, by station and hour: equal rows meet there, which
removes duplicates, and so do rows and the values carried to them.

That suits reports, which need few columns.  Where whole rows are stored, most of their
volume is the station's names, addresses and position, which repeat on every reading.
``clean_station_days`` keeps them once, as places, and readings refer to them by a 64-bit
hash while they are compared and filled.  They are shuffled by station and date, only the
last value of each date is carried to later ones, and a station's readings of a date then
travel as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelens.functions.columns import UNICODE_SPACE_CLASS, parse_decimal, province_of
from hazelens.operators.ordering import first_by, latest_order
from hazelens.schema import CLEAN_COLUMNS, READING_COLUMNS, TEXT_COLUMNS

PLACE_COLUMNS = [*TEXT_COLUMNS, "lat", "lon"]
MEASURE_COLUMNS = ["station_id", "place", "ts", "year", "month", "day", "hour", "color_id", "aqi"]
DAY_COLUMNS = ["ts", "hour", "color_id", "aqi", "stored_aqi"]


def coerce_readings(lake: DataFrame) -> DataFrame:
    """Coordinates parsed as numbers, unparseable ones NULL; no row dropped."""
    return lake.withColumns({"lat": parse_decimal("lat"), "lon": parse_decimal("lon")}).select(*READING_COLUMNS)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) kept once.

    Spark plans this as a hash aggregate on all columns with a map-side
    partial step, so repeated ingests of the same hour collapse before the
    shuffle.
    """
    return df.dropDuplicates()


def mask_negative(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Negative readings mean "missing" and become NULL; zero is a valid value."""
    return df.withColumn(column, F.when(F.col(column) >= 0, F.col(column)))


def station_hour_carry(df: DataFrame) -> DataFrame:
    """Per station and hour: the value a missing reading at that hour takes.

    It is the largest value at the latest hour not after it that has one, or
    NULL before the station's first valid reading.
    """
    hours = (df.where(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
               .groupBy("station_id", "ts")
               .agg(F.max("aqi").alias("hour_max")))
    upto_now = (Window.partitionBy("station_id").orderBy("ts")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hours.select("station_id", "ts",
                        F.last("hour_max", ignorenulls=True).over(upto_now).alias("carry"))


def forward_fill(df: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Fill NULL readings from the same station's previous valid reading.

    A NULL ``aqi`` takes, among rows of the same station, the largest value at
    the latest stamp not after its own that has one.  Leading gaps stay NULL,
    no rows are added for missing hours, and rows without a station get NULL.

    ``history`` (default ``df``) supplies the per-hour values; it only needs
    ``station_id``, ``ts`` and ``aqi``, and may still hold exact duplicates,
    since repeats do not change a maximum.
    """
    carried = df.join(station_hour_carry(df if history is None else history), ["station_id", "ts"], "left")
    value = F.when(F.col("station_id").isNotNull(), F.coalesce("aqi", "carry"))
    return carried.withColumn("aqi", value).select(*df.columns)


def with_province(df: DataFrame) -> DataFrame:
    """Add the province named at the end of ``area_en`` (may be NULL or empty)."""
    return df.withColumn("province", province_of("area_en"))


def clean_coerced(coerced: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Clean readings whose coordinates are numbers; ``stored_aqi`` keeps the value as it was received.

    ``history`` (default ``coerced``) supplies the readings that gaps are filled from.
    """
    history = mask_negative((coerced if history is None else history).select("station_id", "ts", "aqi"))
    deduped = drop_exact_duplicates(coerced.repartition("station_id", "ts")).withColumn("stored_aqi", F.col("aqi"))
    return with_province(forward_fill(mask_negative(deduped), history)).select(*CLEAN_COLUMNS, "stored_aqi")


def clean_readings(lake: DataFrame) -> DataFrame:
    """The cleaned readings table: 15 reading columns plus ``province``.

    The result does not depend on input order or on repeated rows.
    """
    return clean_readings_traced(lake).drop("stored_aqi")


def clean_readings_traced(lake: DataFrame) -> DataFrame:
    """Cleaned readings that also keep ``stored_aqi``, the value before masking.

    Used by reports on the fill itself (how many readings it repaired).
    """
    return clean_coerced(coerce_readings(lake), lake)


def by_place(coerced: DataFrame) -> DataFrame:
    """Readings with ``place``, a hash of the station's id, names, addresses, type and position."""
    return coerced.withColumn("place", F.xxhash64(*PLACE_COLUMNS, *[F.col(c).isNull() for c in PLACE_COLUMNS]))


def distinct_measures(coerced: DataFrame) -> DataFrame:
    """Rows equal in every column kept once, with ``place`` for the columns that describe the station."""
    return by_place(coerced).select(*MEASURE_COLUMNS).dropDuplicates()


def fill_by_day(df: DataFrame) -> DataFrame:
    """Rows kept once, their missing readings filled as by ``mask_negative`` and ``forward_fill``.

    They come back with their ``date`` and the value as it was received, partitioned by station and date.
    """
    day = ["station_id", "date"]
    dated = df.withColumn("date", F.to_date("ts"))
    valid = F.when(F.col("ts").isNotNull() & (F.col("aqi") >= 0), F.struct("ts", "aqi"))
    earlier = Window.partitionBy("station_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = dated.groupBy(*day).agg(F.max(valid).alias("last")).select(
        *day, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    upto_now = F.max(valid).over(Window.partitionBy(*day).orderBy("ts"))
    value = F.when(F.col("station_id").isNotNull(), F.coalesce(
        F.when(F.col("aqi") >= 0, F.col("aqi")), F.col("today.aqi"), F.col("before.aqi")))
    return (dated.repartition(*day).dropDuplicates().withColumn("today", upto_now).join(carried, day, "left")
            .withColumns({"stored_aqi": F.col("aqi"), "aqi": value}).select(*df.columns, "date", "stored_aqi"))


def clean_station_days(coerced: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Clean readings whose coordinates are numbers: one row per place and date, its ``readings`` in an array.
    ``history`` supplies further readings (``station_id``, ``ts``, ``aqi``) that gaps are filled from.
    """
    keyed = by_place(coerced)
    places = with_province(keyed.select("place", *PLACE_COLUMNS).distinct())
    rows = keyed.select(*MEASURE_COLUMNS)
    if history is not None:
        rows = rows.unionByName(history.select("station_id", "ts", "aqi"), allowMissingColumns=True)
    filled = fill_by_day(rows).where(F.col("place").isNotNull())
    days = filled.groupBy("station_id", "date", "place", "year", "month", "day").agg(
        F.collect_list(F.struct(*DAY_COLUMNS)).alias("readings"))
    return unpack_days(pack_days(days.drop("station_id", "date")).join(places, "place").drop("place"))


def pack_days(days: DataFrame) -> DataFrame:
    """``readings`` as an array for each column, which takes less room in a shuffle than an array of rows."""
    return days.withColumn("readings", F.struct(*[F.col(f"readings.{c}").alias(c) for c in DAY_COLUMNS]))


def unpack_days(packed: DataFrame) -> DataFrame:
    """``readings`` as an array of rows again."""
    return packed.withColumn("readings", F.arrays_zip(*[F.col(f"readings.{c}") for c in DAY_COLUMNS]))


def single_readings(days: DataFrame) -> DataFrame:
    """The readings of ``clean_station_days`` one by one."""
    return days.select(*[c for c in days.columns if c != "readings"], F.inline("readings")).select(
        *CLEAN_COLUMNS, "stored_aqi")


def latest_per_place(coerced: DataFrame) -> DataFrame:
    """The latest cleaned row under each of a station's names, addresses and positions.

    It comes with ``first_ts``, ``last_ts`` and the number of ``readings`` of its place.  Rows of a place differ
    in their measures only, so texts are not carried along to find it.
    """
    measures = [c for c in MEASURE_COLUMNS if c not in ("station_id", "place")]
    keyed = by_place(coerced)
    latest = first_by(fill_by_day(keyed.select(*MEASURE_COLUMNS)), ["place"], latest_order(measures, names=False), measures,
                      extra_aggs=[F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                  F.count(F.lit(1)).alias("readings")])
    places = with_province(keyed.select("place", *PLACE_COLUMNS).distinct())
    return latest.join(places, "place").select(*CLEAN_COLUMNS, "first_ts", "last_ts", "readings")


# --- Reference SQL (DuckDB), an independent formulation used by the tests. ---
# The views readings and legacy_readings hold the two lakes.

_WS = UNICODE_SPACE_CLASS
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '{_DEC}') THEN CAST({stripped} AS DOUBLE) END"


PROVINCE_SQL = (
    "CASE WHEN area_en LIKE '%,%' AND length(regexp_extract(area_en, ',([^,]*)$', 1)) > 0 "
    f"THEN regexp_replace(regexp_extract(area_en, ',([^,]*)$', 1), '^{_WS}+|{_WS}+$', '', 'g') END"
)

LOAD_LAKE_SQL = """
SELECT ts, year, month, day, hour, station_id, name_th, name_en, area_th, area_en, station_type,
       lat, lon, color_id, aqi
FROM readings
UNION ALL
SELECT make_timestamp(timestamp_ns // 1000) AS ts, CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, CAST(hour AS INTEGER) AS hour,
       station_id, name_th, name_en, area_th, area_en, station_type, lat, lon,
       CAST(pm25_color_id AS INTEGER) AS color_id, CAST(pm25_aqi AS INTEGER) AS aqi
FROM legacy_readings
"""

COERCE_READINGS_SQL = f"""
SELECT ts, year, month, day, hour, station_id, name_th, name_en, area_th, area_en, station_type,
       {_parse_sql('lat')} AS lat, {_parse_sql('lon')} AS lon, color_id, aqi
FROM ({LOAD_LAKE_SQL}) lake
"""

DEDUPED_READINGS_SQL = f"SELECT DISTINCT * FROM ({COERCE_READINGS_SQL}) coerced"

CLEAN_READINGS_SQL = f"""
WITH masked AS (
  SELECT ts, year, month, day, hour, station_id, name_th, name_en, area_th, area_en, station_type,
         lat, lon, color_id, CASE WHEN aqi >= 0 THEN aqi END AS aqi
  FROM ({DEDUPED_READINGS_SQL}) d
),
hourly AS (
  SELECT station_id, ts, max(aqi) AS hour_max FROM masked
  WHERE station_id IS NOT NULL GROUP BY station_id, ts
),
source_hour AS (
  SELECT station_id, ts,
         max(CASE WHEN hour_max IS NOT NULL THEN ts END)
           OVER (PARTITION BY station_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS src_ts
  FROM hourly
),
fill AS (
  SELECT s.station_id, s.ts, h.hour_max AS fill_aqi
  FROM source_hour s LEFT JOIN hourly h ON h.station_id = s.station_id AND h.ts = s.src_ts
)
SELECT m.ts, m.year, m.month, m.day, m.hour, m.station_id, m.name_th, m.name_en, m.area_th,
       m.area_en, m.station_type, m.lat, m.lon, m.color_id,
       CASE WHEN m.station_id IS NULL THEN NULL ELSE coalesce(m.aqi, f.fill_aqi) END AS aqi,
       {PROVINCE_SQL.replace('area_en', 'm.area_en')} AS province
FROM masked m LEFT JOIN fill f ON f.station_id = m.station_id AND f.ts = m.ts
"""

READ_LEGACY_READINGS_SQL = LOAD_LAKE_SQL.split("UNION ALL", 1)[1]

CONFORM_DECLARED_SCHEMA_SQL = f"""
SELECT ts, CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, CAST(day AS DOUBLE) AS day,
       CAST(hour AS DOUBLE) AS hour, station_id, name_th, name_en, area_th, area_en, station_type,
       lat, lon, CAST(color_id AS DOUBLE) AS color_id, CAST(aqi AS BIGINT) AS aqi
FROM ({COERCE_READINGS_SQL}) c
"""
