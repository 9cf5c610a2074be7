"""Cleaning and reports on a small hand-computed table, and parity with DuckDB."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hazelens import session
from hazelens.operators import clean as C
from hazelens.operators import recommend as REC
from hazelens.operators import reports as R
from hazelens.operators import stations as S
from hazelens.plans import lake
from hazelens.sources.lake import load_lake
from tests.helpers import as_multiset, duck, readings_df

# Station a's gaps must be filled from earlier readings, never a later one:
# filling in file-listing order would put 120 in both gaps.
ROWS = [
    ("a", "Alpha", "x, North", "2025-05-01 02:00", -1),
    ("a", "Alpha", "x, North", "2025-05-01 10:00", 120),
    ("a", "Alpha", "x, North", "2025-05-02 02:00", 20),
    ("a", "Alpha", "x, North", "2025-05-02 02:00", 20),
    ("a", "Alpha", "x, North", "2025-05-02 10:00", -1),
    ("b", "Beta", "y, z, South ", "2025-05-01 10:00", 40),
    ("b", "Beta", "y, z, South ", "2025-05-02 10:00", 25),
    ("c", "Gamma", "Nowhere", "2025-05-02 10:00", 5),
    ("d", "Delta", "w, North", "2025-05-02 10:00", 80),
]
AS_OF = dt.datetime(2025, 5, 2, 12)


@pytest.fixture()
def cleaned(spark):
    return C.clean_readings(readings_df(spark, ROWS))


def test_fill_uses_previous_reading_only(cleaned):
    got = sorted((r.station_id, str(r.ts), r.aqi) for r in cleaned.where("station_id = 'a'").collect())
    assert got == [("a", "2025-05-01 02:00:00", None), ("a", "2025-05-01 10:00:00", 120),
                   ("a", "2025-05-02 02:00:00", 20), ("a", "2025-05-02 10:00:00", 20)]
    assert cleaned.count() == 8


def test_a_day_of_a_station_travels_as_one_row(spark):
    rows = [("a", "Alpha", "x, North", f"2025-05-0{day} {hour:02d}:00", hour - 1) for day in (1, 2) for hour in range(24)]
    days = C.clean_station_days(C.coerce_readings(readings_df(spark, rows + rows)))
    assert sorted((r.day, r.name_en, r.province, len(r.readings)) for r in days.collect()) == [
        (1, "Alpha", "North", 24), (2, "Alpha", "North", 24)]
    got = {(r.day, r.hour): (r.aqi, r.stored_aqi) for r in C.single_readings(days).collect()}
    assert got[1, 0] == (None, -1) and got[2, 0] == (22, -1) and got[2, 5] == (4, 4)


def test_rows_that_differ_in_which_text_is_missing_are_both_kept(spark):
    lake = readings_df(spark, [("a", "Alpha", "x, North", "2025-05-01 02:00", 5)])
    one, other = lake.withColumn("name_th", F.lit(None).cast("string")), lake.withColumn("name_th", F.col("name_en")).withColumn(
        "name_en", F.lit(None).cast("string"))
    days = C.clean_station_days(C.coerce_readings(one.unionByName(other).unionByName(one)))
    assert C.single_readings(days).count() == 2


def test_directory_from_places_equals_that_from_all_rows(spark):
    lake = C.coerce_readings(readings_df(spark, [
        ("a", "Old", "x, North", "2025-05-01 01:00", 5), ("a", "New", "x, South", "2025-05-02 03:00", -1),
        ("a", "Other", "x, North", "2025-05-02 03:00", 7), ("a", "Other", "x, North", "2025-05-02 03:00", 7),
        ("b", None, None, "2025-05-01 02:00", -1), (None, "None", "x, North", "2025-05-01 02:00", 4)]))
    latest = C.latest_per_place(lake)
    assert latest.count() == 5
    got = sorted(map(str, S.merge_places(latest).collect()))
    assert len(got) == 2 and got == sorted(map(str, S.station_directory(C.clean_readings(lake)).collect()))


def test_packed_days_hold_an_array_for_each_column(spark):
    rows = [("a", "Alpha", "x, North", "2025-05-01 01:00", 5), ("a", "Alpha", "x, North", "2025-05-01 02:00", -1)]
    days = C.clean_station_days(C.coerce_readings(readings_df(spark, rows)))
    packed = C.pack_days(days)
    readings = packed.first().readings
    assert sorted(zip(readings.hour, readings.aqi, readings.stored_aqi)) == [(1, 5, 5), (2, 5, -1)]
    assert C.unpack_days(packed).collect() == days.collect()


def test_scorecard(cleaned):
    r = R.scorecard(cleaned, AS_OF).first()
    assert (r.good_stations, r.good_provinces) == (2, 1)
    assert (r.today_avg, r.yesterday_avg, r.delta) == (30.0, 80.0, -50.0)


def test_trend_modes(cleaned):
    daily = {(r.province, str(r.date)): r.avg_aqi for r in R.trend(cleaned, "2025-05-01", "2025-05-02").collect()}
    assert daily == {("North", "2025-05-01"): 120.0, ("North", "2025-05-02"): 40.0,
                     ("South", "2025-05-01"): 40.0, ("South", "2025-05-02"): 25.0}
    hourly = {(r.province, r.hour): r.avg_aqi for r in R.trend(cleaned, "2025-05-02", "2025-05-02").collect()}
    assert hourly == {("North", 2): 20.0, ("North", 10): 50.0, ("South", 10): 25.0}
    assert R.trend(cleaned, "2025-05-03", "2025-05-02").count() == 0


def test_peaks_cards_and_current(cleaned):
    top = [(r.station_id, r.peak) for r in R.top_peak_stations(cleaned).collect()]
    assert top == [("a", 120), ("d", 80), ("b", 40), ("c", 5)]
    start, end = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    selected_top = R.worst_station_cards(cleaned, start, end, ["Select All"], n=10)
    assert sorted(r.station_id for r in selected_top.collect()) == ["a", "b", "d"]
    everything = R.worst_station_cards(cleaned, start, end, [], n=10)
    assert sorted(r.station_id for r in everything.collect()) == ["a", "b", "c", "d"]
    card = R.worst_station_cards(cleaned, start, end, ["Select All"], n=1).first()
    assert (card.station_id, card.aqi, card.color) == ("a", 20, "#a8e05f")
    current = R.top_current_stations(cleaned, ["Select All"], n=1).first()
    assert (current.station_id, current.aqi) == ("d", 80)
    assert R.count_good_provinces_by_mean(cleaned, AS_OF).first().provinces == 0


def test_recommendation(cleaned):
    means = {r.province: r.avg_aqi for r in REC.province_means(cleaned, AS_OF, 7).collect()}
    assert means == {"North": 60.0, "South": 32.5}
    clustered = REC.cluster_exact(REC.province_means(cleaned, AS_OF, 7))
    recommended = [r.province for r in REC.recommend_from_clusters(clustered).collect()]
    assert recommended == ["South"]


def test_result_does_not_depend_on_order_or_repeats(spark, cleaned):
    shuffled = readings_df(spark, list(reversed(ROWS)) + ROWS[:3]).repartition(3)
    again = C.clean_readings(shuffled)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, cleaned.collect()), key=str)


@pytest.mark.parametrize("sql_name, build", [
    ("CLEAN_READINGS_SQL", lambda lake: C.clean_readings(lake)),
    ("COERCE_READINGS_SQL", lambda lake: C.coerce_readings(lake)),
])
def test_clean_matches_reference_sql_on_odd_tables(spark, data_root, sql_name, build):
    odd = os.path.join(data_root, "odd")
    lake = load_lake(spark, f"{odd}/readings.parquet", f"{odd}/legacy_readings.parquet")
    df = build(lake)
    rows, cols = duck(odd, getattr(C, sql_name))
    assert as_multiset(df.collect(), df.columns) == as_multiset(rows, df.columns, cols)


def test_latest_per_station_matches_reference_sql_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    lake = load_lake(spark, f"{odd}/readings.parquet", f"{odd}/legacy_readings.parquet")
    df = S.latest_per_station(C.clean_readings(lake))
    rows, cols = duck(odd, S.LATEST_PER_STATION_SQL)
    assert as_multiset(df.collect(), df.columns) == as_multiset(rows, df.columns, cols)


def test_cleaning_sorts_small_shares_whatever_the_session_has(spark, data_root, monkeypatch):
    """A session's few shuffle partitions do not decide how many readings one task sorts."""
    monkeypatch.setattr(session, "SHARE_BYTES", 1000)
    small = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key) for key in small}
    coerced = lake.coerce_readings(spark, os.path.join(data_root, "sf0.001"))
    advised = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        for key, value in {**small, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b"}.items():
            spark.conf.set(key, value)
        cleaned = C.fill_by_day(C.distinct_measures(coerced)).withColumn("task", F.spark_partition_id())
        tasks = cleaned.select("task", "aqi").distinct().select("task").distinct().count()
    finally:
        for key, value in {**before, "spark.sql.adaptive.advisoryPartitionSizeInBytes": advised, session.INITIAL_SHARES: "8"}.items():
            spark.conf.set(key, value)
    assert tasks > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
