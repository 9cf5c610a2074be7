"""What was known when: the history of every landed value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelens.functions.columns import json_integer, json_text, reading_timestamp
from hazelens.operators.snapshots import OK

SERIES = ["station_id", "name_en", "reported_ts"]
MISSING = -1


def reading_revisions(parsed: DataFrame) -> DataFrame:
    """From when to when each value was the latest known for a station and its own reported time.

    ``valid_to`` is NULL for the value that still stands.  Of records that landed at the same time, that of the largest
    payload id counts, then the largest value.  A record that repeats the value before it changes nothing; a missing
    value (NULL) is a value like others here.
    """
    records = parsed.where(F.col("status") == OK).select("payload_id", "landed_at", F.explode("stations").alias("s")).select(
        json_text("s.stationID").alias("station_id"), json_text("s.nameEN").alias("name_en"),
        reading_timestamp(json_text("s.AQILast.date"), json_text("s.AQILast.time")).alias("reported_ts"),
        "landed_at", "payload_id",
        F.greatest(F.coalesce(json_integer(F.col("s.AQILast.PM25")["aqi"]), F.lit(MISSING)), F.lit(MISSING)).alias("aqi"))
    landed = (records.dropna(subset=SERIES).groupBy(*SERIES, F.col("landed_at").alias("valid_from"))
              .agg(F.max(F.struct("payload_id", "aqi"))["aqi"].alias("aqi")))
    in_order = Window.partitionBy(*SERIES).orderBy("valid_from")
    changes = landed.withColumn("before", F.lag("aqi").over(in_order)).where("before IS NULL OR before != aqi")
    return changes.select(*SERIES, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                          F.nullif("aqi", F.lit(MISSING)).alias("aqi"))
