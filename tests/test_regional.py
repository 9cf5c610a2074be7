"""Episodes, the daily map, estimates, notices and revisions, against plain Python on made-up readings."""

import datetime as dt
import json
import math
import random

from hazelens.operators import advice as A
from hazelens.operators import estimates as ES
from hazelens.operators import regional as RG
from hazelens.plans import lake

from .helpers import readings_df

START = dt.datetime(2025, 4, 1)
PLACES = "station_id string, lat double, lon double"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_groups_of_chains_rings_and_stars(spark):
    rng = random.Random(3)
    names = list(range(200))
    rng.shuffle(names)
    links = [(names[k], names[k + 1]) for k in range(60)] + [(names[70], names[k]) for k in range(71, 110)]
    links += [(names[k], names[120 + (k - 119) % 20]) for k in range(120, 140)] + [(names[150], names[150])]
    expected = {n: n for n in names}
    for part in (names[:61], names[70:110], names[120:140]):
        expected |= dict.fromkeys(part, min(part))
    got = RG.linked_groups(spark.range(200), spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 200 and {r.id: r.group for r in got} == expected


def test_episodes_equal_brute_force(spark):
    rng = random.Random(5)
    spots = {f"s{k:02d}": (13 + rng.random() * 2, 100 + rng.random() * 2) for k in range(14)}
    value = {(s, h): rng.choice([-1, 50, 100, 101, 180]) for s in spots for h in range(60) if rng.random() < .5}
    cases = [c for c, v in value.items() if v > 100]
    group = {c: c for c in cases}

    def top(c):
        return c if group[c] == c else top(group[c])
    for a in cases:
        for b in cases:
            if abs(a[1] - b[1]) <= 1 and km(spots[a[0]], spots[b[0]]) <= 50:
                group[top(a)] = top(b)
    episodes = {}
    for c in cases:
        episodes.setdefault(top(c), []).append(c)
    province = {s: None if k % 5 == 0 else f"p{k % 3}" for k, s in enumerate(spots)}
    expected = sorted((min(h for _, h in e), min((h, s) for s, h in e)[1], max(h for _, h in e), len({s for s, _ in e}),
                       len({province[s] for s, _ in e} - {None}), len(e), max(value[c] for c in e)) for e in episodes.values())
    rows = [(s, s, "x", str(START + dt.timedelta(hours=h)), v) for (s, h), v in value.items()] * 2
    got = RG.pollution_episodes(readings_df(spark, rows), spark.createDataFrame([(s, *p) for s, p in spots.items()], PLACES),
                                spark.createDataFrame(list(province.items()), "station_id string, province string")).collect()
    since = lambda ts: (ts - START) // dt.timedelta(hours=1)
    assert len(expected) > 5
    assert sorted((since(r.start_ts), r.first_station, since(r.end_ts), r.stations, r.provinces, r.station_hours, r.peak)
                  for r in got) == expected


def test_dense_networks_need_no_more_links(spark):
    rng = random.Random(6)
    spots = [(f"{town}{k:03d}", 13 + .3 * town + rng.random() / 50, 100 + rng.random() / 50) for town in range(2) for k in range(150)]
    cells = RG.close_cells(spark.createDataFrame(spots, PLACES), 50.0)
    runs = cells.selectExpr("station_id", "cell", "20L AS first", "26L AS last", "20L AS spell")
    links = RG.spell_links(runs, cells, 50.0).collect()
    n = cells.select("cell").distinct().count()
    assert 2 <= n <= 8 and 1 <= len(links) <= n * n


def test_map_equals_brute_force_also_at_the_date_line_and_the_pole(spark):
    spots = {"a": (13.02, 100.5), "b": (13.3, 100.71), "c": (0.4, 179.9), "d": (-0.2, -179.8), "e": (89.8, 12.0)}
    day = dt.date(2025, 4, 1)
    means = {s: 10.0 * (k + 1) for k, s in enumerate(spots)}
    expected = {}
    for row in range(-180, 181):
        for column in range(-360, 360):
            point = (row * .5, column * .5)
            near = [(max(d, 1), means[s]) for s, p in spots.items() if abs(p[0] - point[0]) < 1 and (d := km(p, point)) <= 60]
            if near:
                expected[point] = (sum(m / d ** 2 for d, m in near) / sum(1 / d ** 2 for d, _ in near), len(near))
    got = RG.air_quality_map(spark.createDataFrame([(s, day, m) for s, m in means.items()], "station_id string, date date, station_avg double"),
                             spark.createDataFrame([(s, *p) for s, p in spots.items()], PLACES), 0.5, 60).collect()
    found = {(float(r.lat), float(r.lon)): (r.estimate, r.stations) for r in got}
    assert len(got) == len(found) and found.keys() == expected.keys()
    assert all(abs(found[p][0] - e) < 1e-9 and found[p][1] == n for p, (e, n) in expected.items())


def test_estimates_beat_carrying_forward(spark, data_root):
    rows = lake.estimate_missing_hours(spark, f"{data_root}/sf0.01").collect()
    assert all(r.estimate is not None and r.estimate >= 0 for r in rows)
    known = [r for r in rows if r.actual is not None and r.carried is not None]
    assert len(known) >= 1000
    assert sum(abs(r.estimate - r.actual) for r in known) <= 0.8 * sum(abs(r.carried - r.actual) for r in known)


def test_an_hours_own_value_is_in_none_of_its_clues(spark):
    def clues(value):
        rows = [(s, s, "x", str(START + dt.timedelta(hours=h)), 10 * h + n) for n, s in enumerate("ab") for h in range(30) if h != 7]
        rows = [(*r[:4], value) if r[0] == "a" and r[3] == str(START + dt.timedelta(hours=12)) else r for r in rows]
        return {(r.station_id, r.ts): r for r in ES.with_clues(ES.hourly_values(readings_df(spark, rows))).collect()}
    low, high = clues(0), clues(900)
    at = ("a", START + dt.timedelta(hours=12))
    assert len(low) == 60 and all(low[at][c] == high[at][c] for c in (*ES.CLUES, "carried"))
    gap = low["a", START + dt.timedelta(hours=7)]
    assert (gap.actual, gap.carried, gap.following, gap.others) == (None, 60, 80, None)


def test_a_lone_value_has_an_estimate(spark):
    one = readings_df(spark, [("s", "S", "x", "2025-04-01 00:00:00", 5)])
    assert [r.estimate for r in ES.estimate_missing_hours(ES.with_clues(ES.hourly_values(one))).collect()] == [0.0]
    assert ES.estimate_missing_hours(ES.with_clues(ES.hourly_values(one.limit(0)))).collect() == []


def test_outlook_marks_the_cleanest_hours_in_a_row(spark):
    ahead = [START + dt.timedelta(hours=h) for h in range(1, 25)]
    value = lambda h: {1: 0.0, 10: 20.0, 11: 5.0, 12: 20.0}.get(h, 40.0)
    forecast = [(s, ts, value(ts.hour) + d, None if s == "b" else 7.0) for s, d in (("a", 0), ("b", 2), ("m01t", 90)) for ts in ahead]
    got = A.outdoor_outlook(spark.createDataFrame(forecast, "station_id string, ts timestamp_ntz, forecast double, actual double"),
                            spark.createDataFrame([("a", ""), ("b", ""), ("m01t", ""), ("c", "Z")], "station_id string, province string")).collect()
    assert len(got) == 24 and sorted(r.ts.hour for r in got if r.best) == [10, 11, 12]
    assert sorted(r.ts.hour for r in got if r.good) == [1, 10, 11, 12] and {r.actual for r in got} == {7.0}
    assert {r.ts.hour: r.forecast for r in got}[11] == 6.0
