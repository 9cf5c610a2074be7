"""The readings lake: Parquet partitioned by year, month, day and hour.

Two layouts exist.  The current one has the 15 reading columns with a
microsecond ``ts``.  The older one was written with nanosecond stamps, which
Spark's Parquet reader does not accept as timestamps, so its stamp is read as
a plain ``bigint`` and converted.  ``load_lake`` unions both into the current
layout without cleaning anything.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazelens.schema import (
    LEGACY_SCHEMA,
    PARTITION_COLUMNS,
    READING_COLUMNS,
    READINGS_SCHEMA,
    TEXT_COLUMNS,
)
from hazelens.session import is_file, path_exists
from hazelens.sources.merged import read_merged_lake

# Folders of an ingest output: what batch ingest appends to, and what a stream writes.
BATCH_FOLDER, STREAMED_FOLDER = "lake", "streamed"


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a table, be it a folder that files arrive in or a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """All readings ingested into ``output_dir``, in batches or by a stream."""
    parts = [read(spark, f"{output_dir}/{folder}")
             for folder, read in ((BATCH_FOLDER, read_merged_lake), (STREAMED_FOLDER, read_readings))
             if path_exists(spark, f"{output_dir}/{folder}")]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_readings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan a lake in the current layout with an explicit schema (no inference).

    Works for a single file and for a ``year=/month=/day=/hour=`` tree, whose
    directory keys fill the four partition columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(READINGS_SCHEMA).parquet(*paths).select(*READING_COLUMNS)


def convert_legacy(df: DataFrame) -> DataFrame:
    """Rows of the older layout in the current one.

    ``ts`` is ``timestamp_ns`` nanoseconds after 1970-01-01 00:00 (no zone),
    truncated to microseconds; the float and bigint keys become integers and the
    prefixed measures take their current names.  Text is kept as stored.
    """
    ts = F.expr("timestampadd(MICROSECOND, timestamp_ns div 1000, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return df.select(
        ts.alias("ts"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.col("hour").cast("int").alias("hour"),
        *[F.col(c) for c in TEXT_COLUMNS],
        F.col("lat"),
        F.col("lon"),
        F.col("pm25_color_id").cast("int").alias("color_id"),
        F.col("pm25_aqi").cast("int").alias("aqi"),
    )


def read_legacy_readings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan the older lake and convert it to the current layout."""
    paths = [path] if isinstance(path, str) else list(path)
    return convert_legacy(spark.read.schema(LEGACY_SCHEMA).parquet(*paths))


def load_lake(spark: SparkSession, readings_path: str | list[str],
              legacy_path: str | list[str] | None = None) -> DataFrame:
    """One uncleaned readings table over both lakes (UNION ALL, repeats kept)."""
    current = read_readings(spark, readings_path)
    if legacy_path is None:
        return current
    return current.unionByName(read_legacy_readings(spark, legacy_path))


def read_lake_year(spark: SparkSession, readings_path: str | list[str],
                   legacy_path: str | list[str] | None = None,
                   years: Iterable[int] = (2025,)) -> DataFrame:
    """The lake restricted to some calendar years, by the ``year`` column alone.

    On a partitioned lake the predicate prunes directories; on flat files it
    is pushed into the Parquet scan.  An empty list gives no rows.
    """
    years = [int(y) for y in years]
    lake = load_lake(spark, readings_path, legacy_path)
    if not years:
        return lake.where(F.lit(False))
    return lake.where(F.col("year").isin(years))


def gather(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows of equal ``columns`` together before a partitioned write.

    Each folder then gets few files.  Adaptive execution merges small shares and splits large ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_readings(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append readings to a lake partitioned by year, month, day and hour.

    A write error propagates to the caller.
    """
    (gather(df.select(*READING_COLUMNS), *PARTITION_COLUMNS)
       .write.mode(mode)
       .partitionBy(*PARTITION_COLUMNS)
       .parquet(path))


def count_data_files(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Number of Parquet data files under a lake, optionally for some years.

    Uses the ``binaryFile`` source for the listing; file contents are never read.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true")
             .load(path)
             .select("path"))
    if years is not None:
        pattern = "|".join(str(int(y)) for y in years) or "^$"
        files = files.where(F.col("path").rlike(f"/year=({pattern})/"))
    return files.agg(F.count(F.lit(1)).alias("files"))
