"""Forecasts, neighbours and the station dimension on made-up readings."""

import datetime as dt
import math
import os
import random

from hazelens.operators import dimension as D
from hazelens.plans import lake

from .helpers import as_multiset


def test_dimension_and_facts_give_back_the_lake(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    stations = lake.split_station_dimension(spark, tables, scratch)
    facts, whole = spark.read.parquet(f"{scratch}/facts"), lake.load_lake(spark, tables)
    back = facts.join(stations, "station_key").select(*whole.columns)
    assert as_multiset(back.collect(), back.columns) == as_multiset(whole.collect(), whole.columns)
    assert stations.select("station_key").distinct().count() == stations.count()
    assert stations.select(*D.ATTRIBUTES).distinct().count() == stations.count()


def test_accuracy_equals_a_replay_day_by_day(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = {r.date: r for r in lake.forecast_accuracy(spark, tables).collect()}
    for day in (dt.date(2025, 3, 26), dt.date(2025, 4, 1), dt.date(2025, 4, 17)):
        as_of = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=1)
        rows = lake.forecast_next_day(spark, tables, as_of).where("actual IS NOT NULL").collect()
        before = {(r.station_id, r.ts): r.actual for r in
                  lake.forecast_next_day(spark, tables, as_of - dt.timedelta(hours=24)).where("actual IS NOT NULL").collect()}
        errors = [(abs(r.forecast - r.actual), abs(before[key] - r.actual)) for r in rows
                  if (key := (r.station_id, r.ts - dt.timedelta(hours=24))) in before]
        if day == dt.date(2025, 3, 26):  # the first full day: the day before it has no forecast to read actuals from
            assert got[day].cases >= len(errors)
            continue
        assert got[day].cases == len(errors)
        assert abs(got[day].forecast_mae - sum(e for e, _ in errors) / len(errors)) < 1e-9
        assert abs(got[day].yesterday_mae - sum(e for _, e in errors) / len(errors)) < 1e-9


def test_forecasts_beat_repeating_yesterday(spark, data_root):
    days = lake.forecast_accuracy(spark, os.path.join(data_root, "sf0.01")).collect()
    cases = sum(r.cases for r in days)
    mean = lambda name: sum(r.cases * r[name] for r in days) / cases
    assert cases > 1000 and mean("forecast_mae") <= 0.9 * mean("yesterday_mae")
