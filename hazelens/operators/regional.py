"""Air quality between stations: regional pollution episodes and a daily map."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazelens.operators.episodes import UNHEALTHY, clock_hour
from hazelens.operators.neighbours import EARTH_KM, distance_km, neighbour_pairs
from hazelens.session import fresh_folder


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder: a lost executor then never repeats the steps before."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group) for each of ``ids`` (id); ``links`` (a, b) connect them, and a group is named by its smallest id.

    Each round joins every group to the smallest group that it is linked with, follows such steps to their end by
    doubling, and keeps only links between the groups that remain.
    """
    groups = ids.select("id", F.col("id").alias("group"))
    links = _stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        steps = _stored(links.groupBy(F.col("b").alias("old")).agg(F.min("a").alias("new")), "steps")
        while True:
            further = steps.select(F.col("old").alias("new"), F.col("new").alias("end"))
            ahead = _stored(steps.join(further, "new", "left"), "steps")
            steps = ahead.select("old", F.coalesce("end", "new").alias("new"))
            if ahead.where("end IS NOT NULL").isEmpty():
                break
        moved = lambda df, column: df.join(steps.withColumnRenamed("old", column), column, "left").withColumn(
            column, F.coalesce("new", column)).drop("new")
        groups = _stored(moved(groups, "group"), "groups")
        links = _stored(moved(moved(links, "a"), "b").where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return groups.select("id", "group")


def polluted_runs(readings: DataFrame, stations: DataFrame, threshold: int = UNHEALTHY) -> DataFrame:
    """Runs of consecutive hours in which a station's largest value is above ``threshold``.

    Hours are counted from 1970.
    """
    hour = F.floor(F.unix_micros(clock_hour().cast("timestamp")) / 3_600_000_000)
    cases = (readings.where(F.col("aqi") > max(threshold, -1)).join(stations.select("station_id"), "station_id", "left_semi")
             .groupBy("station_id", hour.alias("hour")).agg(F.max("aqi").alias("value")))
    position = F.row_number().over(Window.partitionBy("station_id").orderBy("hour"))
    return (cases.withColumn("run", F.col("hour") - position).groupBy("station_id", "run")
            .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.max("value").alias("peak"))
            .select("station_id", "first", "last", "peak"))


def close_cells(stations: DataFrame, radius_km: float) -> DataFrame:
    """(station_id, lat, lon, cell): stations of one cell are never more than ``radius_km`` apart.

    A radius under a metre counts as one metre.
    """
    height = math.degrees(min(max(radius_km, 0.001) / EARTH_KM, 1.0) / 1.5)
    band = F.floor(F.col("lat") / height)
    nearest = F.least(F.abs(band), F.abs(band + 1)) * height  # to the equator, where the band is widest
    columns = F.greatest(F.lit(1), F.ceil(F.cos(F.radians(nearest)) * 360 / height))
    column = F.pmod(F.floor((F.col("lon") + 180) / 360 * columns), columns)
    return stations.select("station_id", "lat", "lon", (band * (1 << 32) + column).cast("long").alias("cell"))


def cell_spells(runs: DataFrame) -> DataFrame:
    """(cell, first, spell): the first hour of the spell that a run of a cell's stations belongs to.

    A spell is a run of hours in each of which some station of the cell is polluted.
    """
    hours = runs.select("cell", F.explode(F.sequence("first", "last")).alias("hour")).distinct()
    position = F.row_number().over(Window.partitionBy("cell").orderBy("hour"))
    return (hours.withColumn("run", F.col("hour") - position)
            .select("cell", F.col("hour").alias("first"), F.min("hour").over(Window.partitionBy("cell", "run")).alias("spell")))


def touching_spells(runs: pa.Table, radius_km: float) -> pa.Table:
    """Spells of a cell (``left``) and of cells around it with runs that touch in time and space: (a, b) of each link.

    It stops as soon as all spells that touch in time are found to be linked.
    """
    names, owner = np.unique(np.stack([runs.column(c).to_numpy() for c in ("cell", "spell")]), axis=1, return_inverse=True)
    first, last, lat, lon = (runs.column(c).to_numpy() for c in ("first", "last", "lat", "lon"))
    lat, lon = np.radians(lat), np.radians(lon)
    left = runs.column("left").to_numpy()
    a, b = np.flatnonzero(left), np.flatnonzero(~left)
    linked = np.zeros((names.shape[1],) * 2, bool)
    if len(a) and len(b):
        # Runs further from the box around the cell's stations than the radius have nothing to touch.
        spot = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        gap = spot[b] - np.clip(spot[b], spot[a].min(axis=0), spot[a].max(axis=0))
        b = b[np.sqrt((gap ** 2).sum(axis=1)) <= 2 * np.sin(min(radius_km / EARTH_KM, np.pi) / 2) + 1e-9]
        low, high = np.full((2, names.shape[1]), np.iinfo(np.int64).max), np.full((2, names.shape[1]), np.iinfo(np.int64).min)
        for side, rows in enumerate((a, b)):
            np.minimum.at(low[side], owner[rows], first[rows])
            np.maximum.at(high[side], owner[rows], last[rows] + 1)
        open_ = (low[0][:, None] <= high[1]) & (low[1] <= high[0][:, None])
        while len(a) and len(b):
            some, a = np.split(a, [max(1, (1 << 18) // len(b))])
            i, j = np.nonzero((first[some, None] <= last[b] + 1) & (first[b] <= last[some, None] + 1))
            i, j = some[i], b[j]
            half = np.sin((lat[i] - lat[j]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[i] - lon[j]) / 2) ** 2
            near = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0))) <= radius_km
            linked[owner[i[near]], owner[j[near]]] = True
            open_ &= ~linked
            a, b = a[open_.any(axis=1)[owner[a]]], b[open_.any(axis=0)[owner[b]]]
    i, j = np.nonzero(linked)
    return pa.table([names[0][i], names[1][i], names[0][j], names[1][j]], ["a", "a_spell", "b", "b_spell"])


def spell_links(runs: DataFrame, cells: DataFrame, radius_km: float) -> DataFrame:
    """Links (a, b) between spells of different cells, as pairs of (cell, spell).

    Runs of a cell and of those around it meet by day, and only the links between their spells are passed on.
    """
    # One station stands for its cell.  Others are at most a radius from it, so cells within reach are at most three apart.
    centres = cells.groupBy("cell").agg(F.min(F.struct("station_id", "lat", "lon")).alias("s")).select(
        F.col("cell").alias("station_id"), "s.lat", "s.lon")
    reach = max(radius_km, 0.001)
    other = centres.select(F.col("station_id").alias("other"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    near = (neighbour_pairs(centres, 3 * reach).select(F.col("station_id").alias("cell"), F.col("neighbour_id").alias("other"))
            .join(other, "other"))
    around = cells.join(near, "cell").where((F.col("cell") > F.col("other")) & (
        distance_km("lat", "lon", "o_lat", "o_lon") <= 2 * reach + 1e-6)).select("station_id", "lat", "lon", "cell", "other")
    sent = around.withColumn("left", F.lit(False)).unionByName(
        cells.select("*", F.col("cell").alias("other"), F.lit(True).alias("left")))
    # A run reaches one hour further, so that hours next to each other count as touching.
    days = F.explode(F.sequence(F.floor(F.col("first") / 24), F.floor((F.col("last") + 1) / 24)))
    met = runs.select("station_id", "spell", "first", "last", days.alias("day")).join(sent, "station_id").drop("station_id")
    links = met.groupBy("other", "day").applyInArrow(
        lambda rows: touching_spells(rows, radius_km), "a long, a_spell long, b long, b_spell long")
    name = lambda cell, spell: F.struct(F.col(cell).alias("cell"), F.col(spell).alias("spell"))
    return links.select(name("a", "a_spell").alias("a"), name("b", "b_spell").alias("b"))


def pollution_episodes(readings: DataFrame, stations: DataFrame, directory: DataFrame, threshold: int = UNHEALTHY,
                       radius_km: float = 50.0) -> DataFrame:
    """Episodes: polluted hours connected over stations at most ``radius_km`` apart and hours next to each other.

    Stations so close that all are neighbours share a cell, where runs of hours are one spell without being paired.
    Only spells of different cells are linked, so a dense network needs no more links than a sparse one.
    ``stations`` are those of ``placed_stations``.
    """
    cells = _stored(close_cells(stations, radius_km), "cells")
    placed = _stored(polluted_runs(readings, stations, threshold).join(cells.select("station_id", "cell"), "station_id"), "polluted-runs")
    runs = _stored(placed.join(cell_spells(placed), ["cell", "first"]).withColumn("id", F.struct("cell", "spell")), "spells")
    groups = linked_groups(runs.select("id").distinct(), spell_links(runs, cells, radius_km))
    provinces = directory.select("station_id", "province")
    members = runs.join(groups, "id").join(provinces, "station_id", "left")
    start = F.min(F.struct("first", "station_id"))
    stamp = lambda hour: F.timestamp_seconds(hour * 3600).cast("timestamp_ntz")
    return members.groupBy("group").agg(
        start.alias("start"), F.max("last").alias("end"), F.count_distinct("station_id").alias("stations"),
        F.count_distinct("province").alias("provinces"), F.sum(F.col("last") - F.col("first") + 1).alias("station_hours"),
        F.max("peak").alias("peak")).select(
        stamp(F.col("start.first")).alias("start_ts"), F.col("start.station_id").alias("first_station"),
        stamp(F.col("end")).alias("end_ts"), "stations", "provinces", "station_hours", "peak")


def _multiples(low: Column, high: Column) -> Column:
    """Whole numbers from ``low`` to ``high``, none if they are the wrong way round."""
    low, high = F.ceil(low).cast("int"), F.floor(high).cast("int")
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))


def grid_around(stations: DataFrame, step: float, radius_km: float) -> DataFrame:
    """The rows of ``stations`` with ``lat``, ``lon`` and ``km`` of each grid point within ``radius_km``.

    Points are whole multiples of ``step`` degrees.  Those of a box around the station are measured.
    """
    reach = radius_km / EARTH_KM * (1 + 1e-9) + 1e-9
    furthest = F.abs(F.radians("s_lat")) + reach
    wide = F.when(furthest < F.lit(1.5707), F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.lit(min(reach, 1.5707))) / F.cos(F.radians("s_lat"))))))
    width = F.coalesce(wide, F.lit(180.0)) + 1e-6
    height = F.degrees(F.lit(reach)) + 1e-6
    rows = _multiples(F.greatest(F.lit(-90.0), F.col("s_lat") - height) / step, F.least(F.lit(90.0), F.col("s_lat") + height) / step)
    # The box may go across the 180th meridian, on either side.
    columns = F.array_distinct(F.flatten(F.array(*[
        _multiples(F.greatest(F.lit(-180.0), F.col("s_lon") - width + turn) / step,
                   F.least(F.lit(180.0 - 1e-9), F.col("s_lon") + width + turn) / step) for turn in (-360, 0, 360)])))
    place = lambda k: F.round(F.col(k) * F.lit(step), 3)
    points = (stations.withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
              .withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns))
              .withColumns({"lat": place("row"), "lon": place("column")})
              .withColumn("km", distance_km("s_lat", "s_lon", "lat", "lon")))
    return points.where(F.col("km") <= radius_km).withColumns(
        {c: F.col(c).cast("decimal(6,3)") for c in ("lat", "lon")}).drop("s_lat", "s_lon", "row", "column")


def air_quality_map(means: DataFrame, stations: DataFrame, step: float = 0.1, radius_km: float = 50.0) -> DataFrame:
    """Daily estimate for each grid point near a station: the stations' means weighted by 1 / distance squared.

    Below one kilometre the distance counts as one.  ``means`` are those of ``neighbours.daily_means``.
    """
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    # A task gets the stations of an area for a month, so it adds up most of what meets at a grid point by itself.
    parts = int(means.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = means.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        F.collect_list(F.struct("date", "station_avg")).alias("days"))
    gathered = stations.join(months, "station_id").repartition(parts, F.floor("lat"), F.floor("lon"), "month")
    weighed = grid_around(gathered, step, radius_km).select("lat", "lon", weight.alias("weight"), F.inline("days"))
    sums = weighed.groupBy("lat", "lon", "date").agg(
        (F.sum(F.col("weight") * F.col("station_avg")) / F.sum("weight")).alias("estimate"), F.count(F.lit(1)).alias("stations"),
        F.min("station_avg").alias("low"), F.max("station_avg").alias("high"))
    # Rounding must not carry an estimate out of the range of its stations.
    return sums.select("lat", "lon", "date", F.least(F.greatest("estimate", "low"), "high").alias("estimate"), "stations")
