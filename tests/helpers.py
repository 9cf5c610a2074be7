import datetime as dt

import duckdb

from hazelens.schema import READINGS_SCHEMA


def readings_df(spark, rows):
    """Readings in the lake layout from (station_id, name_en, area_en, ts text, aqi) tuples."""
    out = []
    for station, name, area, ts, aqi in rows:
        t = dt.datetime.fromisoformat(ts)
        out.append((t, t.year, t.month, t.day, t.hour, station, f"th-{name}", name, "addr", area,
                    "GROUND", "13.7", "100.5", 1, aqi))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def duck(tables_dir, sql):
    con = duckdb.connect()
    for name in ("readings", "legacy_readings", "payloads", "selections"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", round(float(v), 6))
    return ("s", str(v))


def as_multiset(rows, cols, index=None):
    if index is None:
        return sorted(tuple(norm(r[c]) for c in cols) for r in rows)
    return sorted(tuple(norm(r[index.index(c)]) for c in cols) for r in rows)
