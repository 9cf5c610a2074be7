"""Expected values, worked out by hand, of reports over a few made-up readings."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from hazelens.operators import clean as C
from hazelens.operators import profile as P
from hazelens.operators import recommend as REC
from hazelens.operators import reports as R
from hazelens.operators import stations as S

from .helpers import readings_df

DAY1, DAY2, DAY3 = dt.date(2025, 5, 1), dt.date(2025, 5, 2), dt.date(2025, 5, 3)
# Alpha is renamed and misses a value; Beta has none at first; Gamma has no province.
ROWS = [
    ("a", "Alpha", "x, North", "2025-05-01 02:00", 10),
    ("a", "Alpha", "x, North", "2025-05-01 02:00", 10),
    ("a", "Alpha", "x, North", "2025-05-01 10:00", -1),
    ("a", "Alpha 2", "x, North", "2025-05-03 02:00", 60),
    ("b", "Beta", "y, South", "2025-05-01 02:00", -1),
    ("b", "Beta", "y, South", "2025-05-03 10:00", 24),
    ("c", "Gamma", "Nowhere", "2025-05-03 10:00", 302),
]


@pytest.fixture()
def lake(spark):
    return readings_df(spark, ROWS)


@pytest.fixture()
def cleaned(lake):
    return C.clean_readings(lake)


def test_bounds_provinces_and_partitions(lake, cleaned):
    assert tuple(S.date_bounds(lake).first()) == (DAY1, DAY3)
    assert sorted(tuple(r) for r in S.list_provinces(cleaned).collect()) == [("North", 1), ("South", 2)]
    counts = {(r.day, r.hour): (r.rows, r.stations) for r in P.partition_row_counts(lake).collect()}
    assert counts == {(1, 2): (3, 2), (1, 10): (1, 1), (3, 2): (1, 1), (3, 10): (2, 2)}


def test_fill_report_and_renames(lake):
    got = {r.station_id: (r.rows, r.missing, r.filled, r.unfilled)
           for r in S.fill_report(C.clean_readings_traced(lake)).collect()}
    assert got == {"a": (3, 1, 1, 0), "b": (2, 1, 0, 1), "c": (1, 0, 0, 0)}
    assert {r.station_id for r in S.station_renames(C.clean_readings(lake)).collect()} == {"a"}


def test_a_row_without_a_stamp_fills_no_gap(spark, lake):
    from pyspark.sql import functions as F
    odd = lake.where("aqi = 302").select(*[F.lit(None).cast("timestamp_ntz").alias("ts") if c == "ts" else
                                           F.lit("b").alias(c) if c == "station_id" else F.col(c) for c in lake.columns])
    values = C.clean_readings(lake.unionByName(odd)).where("station_id = 'b' AND day = 1").collect()
    assert [r.aqi for r in values] == [None]


def test_daily_reports(cleaned):
    average = {r.date: (r.avg_aqi, r.readings, r.stations) for r in R.national_daily_average(cleaned).collect()}
    assert average == {DAY1: (10.0, 2, 1), DAY3: (pytest.approx(386 / 3), 3, 3)}
    colors = {(r.date, r.color): r.readings for r in R.color_band_counts(cleaned).collect()}
    assert colors == {(DAY1, "#a8e05f"): 2, (DAY1, "#d3d3d3"): 1, (DAY3, "#fe9b57"): 1, (DAY3, "#a8e05f"): 1,
                      (DAY3, "#a87383"): 1}
    cards = {r.date: tuple(r)[1:] for r in R.scorecard_history(cleaned).collect()}
    assert cards == {DAY1: (1, 1, 10.0, None, None), DAY2: (0, 0, None, 10.0, None),
                     DAY3: (1, 1, pytest.approx(386 / 3), None, None)}
    assert R.count_currently_good_stations(cleaned, dt.datetime(2025, 5, 3, 12)).first().stations == 1
    hours = {(r.province, str(r.ts)): (r.avg_aqi, r.readings) for r in R.hourly_province_means(cleaned).collect()}
    assert hours[("North", "2025-05-01 10:00:00")] == (10.0, 1) and len(hours) == 4


def test_column_profiles(spark, lake):
    profile = {r.column_name: (r.position, r.data_type, r.non_null, r.rows) for r in P.profile_columns(lake).collect()}
    assert len(profile) == 15 and profile["ts"] == (1, "timestamp_ntz", 7, 7) and profile["aqi"] == (15, "int", 7, 7)
    coerced = C.coerce_readings(lake).dropDuplicates()
    aqi = {r.column_name: r for r in P.describe_columns(coerced).collect()}["aqi"]
    assert (aqi["count"], aqi.min, aqi.p25, aqi.p50, aqi.p75, aqi.max) == (6, -1.0, 1.75, 17.0, 51.0, 302.0)
    assert aqi.mean == pytest.approx(394 / 6) and aqi.std == pytest.approx(117.9909601)
    near = {r.column_name: r for r in P.approx_describe_columns(coerced).collect()}["aqi"]
    assert (near["count"], near.max) == (6, 302.0) and near.p50 in (10.0, 24.0)
    first = P.preview_readings(lake, 2).collect()
    assert [(r.rank, r.station_id, r.aqi) for r in first] == [(1, "a", 10), (2, "a", 10)]


def test_lakes_overlap_by_stamp(spark, lake):
    older = readings_df(spark, [ROWS[0], ("z", "Z", None, "2025-05-01 02:00", 1), ("z", "Z", None, "2025-04-01 02:00", 1)])
    assert [tuple(r) for r in P.lake_overlap(lake, older).collect()] == [(dt.datetime(2025, 5, 1, 2), 1, 1, 1)]


def test_tiers_and_recommendations(spark):
    means = spark.createDataFrame([("A", 5.0), ("B", 6.0), ("C", 50.0), ("D", 120.0)], "province string, avg_aqi double")
    clustered = REC.cluster_exact(means)
    assert {r.province: r.tier for r in REC.province_tiers(clustered).collect()} == {
        "A": "best", "B": "best", "C": "moderate", "D": "poor"}
    centres = {r.cluster: (r.members, r.center, r.min_avg, r.max_avg, r.best) for r in REC.cluster_means(clustered).collect()}
    assert centres == {0: (2, 5.5, 5.0, 6.0, True), 1: (1, 50.0, 50.0, 50.0, False), 2: (1, 120.0, 120.0, 120.0, False)}
    assert [tuple(r) for r in REC.cleanest_provinces(means, 2).orderBy("rank").collect()] == [(1, "A", 5.0), (2, "B", 6.0)]
    fitted = {r.province: r.cluster for r in REC.cluster_lloyd(means).collect()}
    assert fitted == {"A": 0, "B": 0, "C": 1, "D": 2}
    labelled = REC.label_recommendations(REC.recommend_from_clusters(clustered).select("rank", "province", "avg_aqi"))
    assert "Province" in labelled.columns and labelled.count() == 2


def test_recommendation_history_sees_no_later_day(cleaned):
    got = {(r.date, r.province): r.avg_aqi for r in REC.recommendation_history(cleaned).collect()}
    assert got == {(DAY1, "North"): 10.0, (DAY2, "North"): 10.0, (DAY3, "South"): 24.0}


def test_quartiles_equal_those_of_sorted_columns(spark, monkeypatch):
    """Also where only the values near a quartile are sorted."""
    monkeypatch.setattr(P, "SORTED_WHOLE", 10)
    rng = np.random.default_rng(7)
    n = 60_000
    columns = {"many": rng.normal(size=n), "few": rng.integers(0, 3, n).astype(float), "one": np.full(n, 4.0),
               "skewed": rng.exponential(size=n).round(2)}
    rows = pd.DataFrame(columns)
    rows["short"] = [1.0, 2.0, 4.0, 9.0] + [None] * (n - 4)
    rows["empty"] = [None] * n
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), ", ".join(f"{c} double" for c in rows))
    got = {r.column_name: r for r in P.describe_columns(df, list(rows)).collect()}
    for name in [*columns, "short"]:
        want = np.quantile(rows[name].dropna().astype(float), [0.25, 0.5, 0.75])
        assert np.allclose([got[name].p25, got[name].p50, got[name].p75], want, rtol=0, atol=1e-12), name
    assert got["empty"].p50 is None
