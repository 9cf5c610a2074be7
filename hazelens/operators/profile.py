"""Profiles of the lake: partition listing, column profile, summary statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazelens.schema import DECLARED_TYPES, PARTITION_COLUMNS, READING_COLUMNS

# Numeric and time columns that get summary statistics.
DESCRIBED_COLUMNS = ["ts", "year", "month", "day", "hour", "lat", "lon", "color_id", "aqi"]


def partition_row_counts(lake: DataFrame) -> DataFrame:
    """Rows and distinct stations per hourly partition of the lake."""
    return (lake.groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("station_id").alias("stations")))


def conform_declared_schema(coerced: DataFrame) -> DataFrame:
    """Cast to the types the schema document declares (values unchanged)."""
    return coerced.select(*[F.col(c).cast(DECLARED_TYPES[c]).alias(c) for c in READING_COLUMNS])


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark SQL type name, non-NULL count and row count.

    A single aggregate pass counts every column; the result is unpivoted.
    """
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(names)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(names)]))
    return counts.select(stack.alias("p"), F.col("_rows").alias("rows")).select(
        "p.column_name", F.col("p.position").cast("int").alias("position"), "p.data_type",
        F.col("p.non_null").cast("long").alias("non_null"), F.col("rows").cast("long").alias("rows"))


def _as_number(column: str) -> Column:
    """A column as a double; stamps in epoch seconds."""
    if column == "ts":
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double") / F.lit(1_000_000.0)
    return F.col(column).cast("double")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot numeric and time columns to ``(column_name, value)``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_number(c).alias("value"))
                               for c in columns]))
    return df.select(pairs.alias("kv")).select("kv.column_name", "kv.value")


def _per_column(df: DataFrame, columns: list[str], **statistics: Callable[[Column, str], Column]) -> DataFrame:
    """One row per column with its statistics, all from a single aggregate over the rows."""
    wide = df.agg(*[F.struct(F.lit(c).alias("column_name"), *[
        build(_as_number(c), c).alias(name) for name, build in statistics.items()]).alias(f"_{i}")
        for i, c in enumerate(columns)])
    return wide.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(columns))])))


_MOMENTS = {
    "count": lambda value, _: F.count(value),
    "mean": lambda value, _: F.avg(value),
    "std": lambda value, column: F.lit(None).cast("double") if column == "ts" else F.stddev_samp(value),
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
}


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_ACCURACY = 10_000
# Columns with fewer values are sorted whole.
SORTED_WHOLE = 100_000


def describe_columns(deduped: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each column.

    Quartiles interpolate linearly between the order statistics at 0-based position ``q * (count - 1)``, and are
    exact.  A quantile sketch first gives two values that are sure to enclose them.  A second pass counts the rows
    below and sorts only the values between, a thousandth of the rows or so.  ``deduped`` is read twice.
    """
    columns = columns or DESCRIBED_COLUMNS
    # The sketch is off by one part in its accuracy at most; three keep well clear of that.
    margin = 3 / SKETCH_ACCURACY
    edges = [q + side * margin for q in QUARTILES.values() for side in (-1, 1)]
    moments = _per_column(deduped, columns, **_MOMENTS, edges=lambda value, _: F.percentile_approx(value, edges, SKETCH_ACCURACY))
    small = F.col("count") < SORTED_WHOLE
    ranges = moments.select("column_name", F.explode(F.array(*[F.struct(
        F.lit(name).alias("name"), (q * (F.col("count") - 1)).alias("position"),
        F.when(small, F.col("min")).otherwise(F.get("edges", F.lit(2 * k))).alias("low"),
        F.when(small, F.col("max")).otherwise(F.get("edges", F.lit(2 * k + 1))).alias("high"))
        for k, (name, q) in enumerate(QUARTILES.items())])).alias("r")).select("column_name", "r.*")
    values = _long_values(deduped, columns).where(F.col("value").isNotNull()).join(F.broadcast(ranges), "column_name")
    # All values below a range count as one.
    inside = F.when(F.col("value") >= F.col("low"), F.col("value"))
    counted = (values.where("value <= high").groupBy("column_name", "name", "position", inside.alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("column_name", "name").orderBy(F.col("value").asc_nulls_first()))
    at = lambda rank: F.max(F.when((rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto")), F.col("value")))
    position = F.col("position")
    found = counted.withColumn("upto", upto).groupBy("column_name", "name", "position").agg(
        at(F.floor(position)).alias("lower"), at(F.ceil(position)).alias("upper"))
    value = F.col("lower") + (position - F.floor(position)) * (F.col("upper") - F.col("lower"))
    quartiles = found.groupBy("column_name").agg(*[F.max(F.when(F.col("name") == n, value)).alias(n) for n in QUARTILES])
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min", *QUARTILES, "max")


def approx_describe_columns(deduped: DataFrame, columns: list[str] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """``describe_columns`` with quartiles from a mergeable quantile sketch.

    Each quartile's rank error is at most ``count / accuracy`` (1e-4 of the
    rows by default); every other statistic is exact.
    """
    columns = columns or DESCRIBED_COLUMNS
    quartiles = _per_column(deduped, columns, **_MOMENTS, quartiles=lambda value, _: F.percentile_approx(
        value, [0.25, 0.5, 0.75], accuracy))
    return quartiles.select("column_name", "count", "mean", "std", "min", *[
        F.get("quartiles", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))], "max")


# Preview order: stamp, station, name and reading first, then the other columns.
PREVIEW_LEADING = ["ts", "station_id", "name_en", "aqi"]


def preview_readings(lake: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the lake in a fixed order, numbered by ``rank``."""
    order_cols = PREVIEW_LEADING + [c for c in lake.columns if c not in PREVIEW_LEADING]
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    top = lake.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *lake.columns)


def lake_overlap(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per poll stamp stored in both lakes: rows shared, and rows found in one lake only.

    Rows compare on all 15 columns with NULLs equal (a grouping, not a join,
    so NULL-bearing rows still match).
    """
    shared_stamps = legacy.select("ts").distinct()
    tagged = (current.join(shared_stamps, "ts", "left_semi").select(*READING_COLUMNS, F.lit(1).alias("cur"), F.lit(0).alias("leg"))
              .unionByName(legacy.select(*READING_COLUMNS, F.lit(0).alias("cur"), F.lit(1).alias("leg"))))
    rows = tagged.groupBy(*READING_COLUMNS).agg(F.max("cur").alias("cur"), F.max("leg").alias("leg"))
    per_ts = (rows.groupBy("ts")
              .agg(F.count(F.when((F.col("cur") == 1) & (F.col("leg") == 1), 1)).alias("shared"),
                   F.count(F.when((F.col("cur") == 0) & (F.col("leg") == 1), 1)).alias("legacy_only"),
                   F.count(F.when((F.col("cur") == 1) & (F.col("leg") == 0), 1)).alias("current_only")))
    return per_ts.where(F.col("shared") > 0)


# --- Reference SQL (DuckDB) for the tests: views readings and legacy_readings. ---

def _lake_sql() -> str:
    from hazelens.operators.clean import LOAD_LAKE_SQL
    return LOAD_LAKE_SQL


PARTITION_ROW_COUNTS_SQL = f"""
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT station_id) AS stations
FROM ({_lake_sql()}) lake GROUP BY 1, 2, 3, 4
"""

PREVIEW_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts, station_id, name_en, aqi, year, month, day, hour, name_th,
         area_th, area_en, station_type, lat, lon, color_id) AS INTEGER) AS rank, *
FROM ({_lake_sql()}) lake
ORDER BY rank LIMIT 5
"""

_COLS = ("ts, year, month, day, hour, station_id, name_th, name_en, area_th, area_en, station_type, "
         "lat, lon, color_id, aqi")

LAKE_OVERLAP_SQL = f"""
WITH cur AS (SELECT DISTINCT {_COLS} FROM readings),
legacy AS (SELECT DISTINCT make_timestamp(timestamp_ns // 1000) AS ts, CAST(year AS INTEGER) AS year,
                  CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
                  CAST(hour AS INTEGER) AS hour, station_id, name_th, name_en, area_th, area_en,
                  station_type, lat, lon, CAST(pm25_color_id AS INTEGER) AS color_id,
                  CAST(pm25_aqi AS INTEGER) AS aqi
           FROM legacy_readings),
shared AS (SELECT * FROM cur INTERSECT SELECT * FROM legacy),
counts AS (
  SELECT ts, count(*) AS shared, 0 AS legacy_only, 0 AS current_only FROM shared GROUP BY ts
  UNION ALL SELECT ts, 0, count(*), 0 FROM (SELECT * FROM legacy EXCEPT SELECT * FROM cur) x GROUP BY ts
  UNION ALL SELECT ts, 0, 0, count(*) FROM (SELECT * FROM cur EXCEPT SELECT * FROM legacy) x GROUP BY ts)
SELECT ts, sum(shared) AS shared, sum(legacy_only) AS legacy_only, sum(current_only) AS current_only
FROM counts GROUP BY ts HAVING sum(shared) > 0
"""
