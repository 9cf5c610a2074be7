"""Table layouts.

The readings lake has 15 columns; four of them (year, month, day, hour) are
also its directory keys.  The older lake stores the same content with a
nanosecond stamp, prefixed measure names and float day and hour.  Cleaned
readings parse the coordinates and add the province.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

TEXT_COLUMNS = ["station_id", "name_th", "name_en", "area_th", "area_en", "station_type"]

READING_COLUMNS = ["ts", "year", "month", "day", "hour", *TEXT_COLUMNS,
                   "lat", "lon", "color_id", "aqi"]

CLEAN_COLUMNS = [*READING_COLUMNS, "province"]

READINGS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("color_id", T.IntegerType()),
    T.StructField("aqi", T.IntegerType()),
])

CLEAN_SCHEMA = T.StructType([
    *[T.StructField(f.name, T.DoubleType()) if f.name in ("lat", "lon") else f for f in READINGS_SCHEMA.fields],
    T.StructField("province", T.StringType()),
])

LEGACY_SCHEMA = T.StructType([
    T.StructField("timestamp_ns", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("day", T.DoubleType()),
    T.StructField("hour", T.DoubleType()),
    *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("pm25_color_id", T.LongType()),
    T.StructField("pm25_aqi", T.LongType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SELECTIONS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("provinces", T.ArrayType(T.StringType())),
])

# Station objects of a snapshot body.  Every leaf is read as text, numbers marked as such.
STATION_OBJECT_SCHEMA = T.StructType([
    T.StructField("stationID", T.StringType()),
    T.StructField("nameTH", T.StringType()),
    T.StructField("nameEN", T.StringType()),
    T.StructField("areaTH", T.StringType()),
    T.StructField("areaEN", T.StringType()),
    T.StructField("stationType", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("long", T.StringType()),
    T.StructField("AQILast", T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("PM25", T.StructType([
            T.StructField("color_id", T.StringType()),
            T.StructField("aqi", T.StringType()),
        ])),
    ])),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("stations", T.ArrayType(STATION_OBJECT_SCHEMA)),
])

# Types of the project's schema document, for consumers of that layout.
DECLARED_TYPES = {
    "ts": T.TimestampNTZType(), "year": T.LongType(), "month": T.LongType(),
    "day": T.DoubleType(), "hour": T.DoubleType(),
    **{c: T.StringType() for c in TEXT_COLUMNS},
    "lat": T.DoubleType(), "lon": T.DoubleType(),
    "color_id": T.DoubleType(), "aqi": T.LongType(),
}

# Table file names inside a folder of tables.
READINGS_TABLE = "readings.parquet"
LEGACY_TABLE = "legacy_readings.parquet"
PAYLOADS_TABLE = "payloads.parquet"
SELECTIONS_TABLE = "selections.parquet"
