"""Estimates for the hours in which a station reported nothing."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazelens.operators.episodes import clock_hour

STATION = ["station_id", "name_en"]
CLUES = ["previous", "following", "day_around", "same_hour", "usual", "others"]


def hourly_values(readings: DataFrame) -> DataFrame:
    """(station_id, name_en, ts, actual) for every clock hour from a station's first to its last value."""
    values = (readings.where(F.col("station_id").isNotNull() & F.col("name_en").isNotNull() & (F.col("aqi") >= 0))
              .groupBy(*STATION, clock_hour().alias("ts")).agg(F.max("aqi").alias("actual")))
    span = values.groupBy(*STATION).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    hours = span.select(*STATION, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return hours.join(values, [*STATION, "ts"], "left")


def _mean_of_others(keys: list[str]) -> Column:
    """Mean of ``actual`` over rows with equal ``keys``, without the row itself."""
    everyone = Window.partitionBy(*keys)
    own = F.coalesce("actual", F.lit(0))
    others = F.count("actual").over(everyone) - F.when(F.col("actual").isNotNull(), 1).otherwise(0)
    return F.when(others > 0, (F.sum("actual").over(everyone) - own) / others)


def with_clues(hours: DataFrame) -> DataFrame:
    """Hours with what the rest of the lake says about each; an hour's own value is in none of its clues.

    ``previous`` and ``following`` are the station's nearest values, ``day_around`` its mean from 12 hours before to 12
    after, ``same_hour`` its mean at that hour of other days, ``usual`` its mean over all other hours, and ``others`` the
    mean of all other stations then.
    """
    in_order = Window.partitionBy(*STATION).orderBy("ts")
    backwards = Window.partitionBy(*STATION).orderBy(F.desc("ts"))  # a frame that ends at the last row costs its square
    earlier = (Window.unboundedPreceding, -1)
    around = in_order.rowsBetween(-12, 12)
    known = F.when(F.col("actual").isNotNull(), 1).otherwise(0)
    near = F.count("actual").over(around) - known
    # Sums per hour are joined back, so that no task holds all stations of an hour.
    totals = hours.groupBy("ts").agg(F.sum("actual").alias("sum"), F.count("actual").alias("n"))
    rest = F.col("n") - known
    return (hours.withColumns({
        "carried": F.last("actual", True).over(in_order.rowsBetween(*earlier)),
        "following": F.last("actual", True).over(backwards.rowsBetween(*earlier)),
        "day_around": F.when(near > 0, (F.sum("actual").over(around) - F.coalesce("actual", F.lit(0))) / near)})
        .withColumn("hour", F.hour("ts")).withColumn("same_hour", _mean_of_others([*STATION, "hour"])).withColumn("usual", _mean_of_others(STATION))
        .join(totals, "ts").withColumn("others", F.when(rest > 0, (F.col("sum") - F.coalesce("actual", F.lit(0))) / rest))
        .withColumn("previous", F.col("carried")).drop("sum", "n", "hour"))


def estimate_missing_hours(clues: DataFrame) -> DataFrame:
    """An estimate for every hour, measured ones too, beside the value that a forward fill would carry.

    One linear model of logarithms is fitted to the measured hours of all stations, since stations and hours differ by
    factors rather than by amounts.  A missing clue is replaced by the next best one;
    a lone value in a lake of one station has none and is estimated as 0.
    """
    found = {name: F.log1p(F.coalesce(*[F.col(c) for c in order], F.lit(0)).cast("double")) for name, order in {
        "previous": ["previous", "following", "others"], "following": ["following", "previous", "others"],
        "day_around": ["day_around", "previous", "following", "others"],
        "same_hour": ["same_hour", "day_around", "previous", "following", "others"],
        "usual": ["usual", "others"], "others": ["others", "usual"]}.items()}
    filled = clues.select(*STATION, "ts", "actual", "carried", *[value.alias(name) for name, value in found.items()])
    measured = filled.where("actual IS NOT NULL")
    if measured.isEmpty():
        return filled.select(*STATION, "ts", "actual", "carried", F.lit(0.0).alias("estimate"))
    vectors = VectorAssembler(inputCols=CLUES, outputCol="clues")
    model = LinearRegression(featuresCol="clues", labelCol="label", regParam=1e-3, solver="normal").fit(
        vectors.transform(measured.withColumn("label", F.log1p("actual"))))
    level = sum((F.col(name) * float(weight) for name, weight in zip(CLUES, model.coefficients)), F.lit(float(model.intercept)))
    alone = F.greatest(*[F.col(name) for name in CLUES]) == 0
    return filled.select(*STATION, "ts", "actual", "carried",
                         F.when(alone, 0.0).otherwise(F.greatest(F.expm1(level), F.lit(0.0))).alias("estimate"))
