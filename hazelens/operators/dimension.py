"""Splitting the lake into a station dimension and a narrow fact table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelens.functions.columns import province_of
from hazelens.schema import PARTITION_COLUMNS, TEXT_COLUMNS

ATTRIBUTES = [*TEXT_COLUMNS, "lat", "lon"]


def station_dimension(lake: DataFrame) -> DataFrame:
    """One row per distinct combination of station attributes, with its own key and its span.

    Keys are numbered as the rows are computed, so store the result before using it twice.
    """
    found = lake.groupBy(*ATTRIBUTES).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings"))
    return found.select(F.monotonically_increasing_id().alias("station_key"), *ATTRIBUTES,
                        province_of("area_en").alias("province"), "first_ts", "last_ts", "readings")


def station_facts(lake: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every lake row with the key of its attributes in place of them."""
    same = reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ATTRIBUTES])
    return lake.alias("l").join(dimension.alias("d"), same).select(
        "d.station_key", *[f"l.{c}" for c in ("ts", *PARTITION_COLUMNS, "color_id", "aqi")])
