"""Advice for the public: daily notices of alerts, and when to go outside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazelens.functions.columns import GOOD_THRESHOLD, province_of
from hazelens.operators.episodes import FLEET_ID


def alert_digest(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Per province and day, the alerts that began, ended and go on, counted and as a notice of four lines.

    An alert belongs to the province that its station's address named when it began, the first by name if there are
    several; without one it is left out.  An alert that still goes on has not ended on its last day.
    """
    start = ["station_id", "name_en", "start_ts"]
    places = readings.withColumnRenamed("ts", "start_ts").groupBy(*start).agg(F.min(province_of("area_en")).alias("province"))
    first, last = F.to_date("start_ts"), F.to_date("end_ts")
    days = (alerts.join(places, start).where("province IS NOT NULL")
            .withColumn("date", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))))
    began, ended = F.col("date") == first, (F.col("date") == last) & ~F.col("ongoing")
    kinds = {"began": began, "ended": ended, "going_on": ~began & ~ended}
    counted = days.groupBy("province", "date").agg(
        *[F.count_if(kind).alias(name) for name, kind in kinds.items()],
        *[F.array_sort(F.collect_set(F.when(kind, F.col("name_en")))).alias(f"{name}_names") for name, kind in kinds.items()])

    def line(title: str, names: str) -> Column:
        listed = F.when(F.size(names) > 0, F.array_join(names, "; ")).otherwise("none")
        return F.concat(F.lit(f"{title}: "), listed)
    notice = F.concat_ws("\n", F.concat_ws(" ", "province", F.date_format("date", "yyyy-MM-dd")), line("Began", "began_names"),
                         line("Ended", "ended_names"), line("Going on", "going_on_names"))
    return counted.select("province", "date", *kinds, notice.alias("notice"))


def outdoor_outlook(forecast: DataFrame, directory: DataFrame, hours: int = 3) -> DataFrame:
    """Mean forecast of every province for each hour ahead, with the cleanest run of ``hours`` hours marked.

    ``forecast`` is that of ``forecast_next_day``.  The mobile fleet has no province of its own and is left out.
    """
    if not 1 <= hours <= 24:
        raise ValueError("hours must be from 1 to 24")
    places = directory.where((F.col("station_id") != FLEET_ID) & F.col("province").isNotNull()).select("station_id", "province")
    means = forecast.join(places, "station_id").groupBy("province", "ts").agg(
        F.avg("forecast").alias("forecast"), F.avg("actual").alias("actual"))
    # A province has one row for each of the 24 hours.
    province = Window.partitionBy("province")
    ahead = province.orderBy("ts").rowsBetween(0, hours - 1)
    run = F.when(F.count(F.lit(1)).over(ahead) == hours, F.struct(F.avg("forecast").over(ahead).alias("mean"), "ts"))
    start = F.min("run").over(province)["ts"]
    within = (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("start") + F.expr(f"INTERVAL {hours} HOURS"))
    return means.withColumn("run", run).withColumn("start", start).select(
        "province", "ts", "forecast", "actual", (F.col("forecast") < GOOD_THRESHOLD).alias("good"), within.alias("best"))
