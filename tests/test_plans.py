"""Physical plans: reports stay on the JVM, date selections reach the Parquet scan."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from hazelens.operators import clean as C
from hazelens.operators import reports as R
from hazelens.operators.filters import select_readings
from hazelens.plans import lake
from hazelens.plans.lake import read_cleaned, write_cleaned
from hazelens.sources.lake import load_lake, write_readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lake(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    return load_lake(spark, f"{tables}/readings.parquet", f"{tables}/legacy_readings.parquet")


def test_reports_evaluate_no_python(spark, data_root):
    cleaned = C.clean_readings(_lake(spark, data_root))
    for df in (R.daily_trend(cleaned), R.scorecard(cleaned, dt.datetime(2025, 4, 28, 23)),
               R.worst_station_cards(cleaned, dt.date(2025, 4, 1), dt.date(2025, 4, 28))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_selection_is_pushed_to_the_stored_table(spark, data_root, scratch):
    path = f"{scratch}/cleaned"
    write_cleaned(C.clean_readings(_lake(spark, data_root)), path)
    stored = read_cleaned(spark, path)
    plan = _plan(select_readings(stored, dt.date(2025, 4, 10), dt.date(2025, 4, 11)))
    assert "PushedFilters" in plan and "ts" in plan.split("PushedFilters")[1][:400]



def _lake_scans(df):
    return _plan(df).count("FileScan parquet")


def test_bounds_and_provinces_need_no_cleaning(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in (lake.date_bounds(spark, tables), lake.list_provinces(spark, tables)):
        assert _lake_scans(df) == 2 and "aqi" not in _plan(df)


def test_cleaning_reads_each_lake_twice_at_most(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in (lake.daily_trend(spark, tables), lake.latest_per_station(spark, tables)):
        assert _lake_scans(df) <= 4 and _plan(df).count("readings.parquet") <= 4
    for df in (lake.compare_neighbours(spark, tables), lake.describe_columns(spark, tables)):
        assert "readings.parquet" not in _plan(df)


def test_storing_never_replaces_a_table(spark, data_root, scratch):
    cleaned = C.clean_readings(_lake(spark, data_root))
    write_cleaned(cleaned, f"{scratch}/cleaned")
    with pytest.raises(AnalysisException):
        write_cleaned(cleaned.limit(1), f"{scratch}/cleaned")
    assert read_cleaned(spark, f"{scratch}/cleaned").count() == cleaned.count()


def test_stored_days_have_few_files(spark, data_root, scratch):
    write_cleaned(C.clean_readings(_lake(spark, data_root)), f"{scratch}/cleaned")
    write_readings(_lake(spark, data_root), f"{scratch}/lake")
    for folder, _, files in os.walk(scratch):
        assert sum(f.endswith(".parquet") for f in files) <= 2, folder
