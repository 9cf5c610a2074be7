"""Jobs over the readings lake: loading, cleaning, stations and reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.functions.columns import ALL_PROVINCES, GOOD_THRESHOLD
from hazelens.operators import advice as A
from hazelens.operators import clean as C
from hazelens.operators import dimension as D
from hazelens.operators import episodes as E
from hazelens.operators import estimates as ES
from hazelens.operators import forecast as FC
from hazelens.operators import neighbours as N
from hazelens.operators import profile as P
from hazelens.operators import regional as RG
from hazelens.operators import reports as R
from hazelens.operators import stations as S
from hazelens.operators.filters import select_readings as _select_readings
from hazelens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LEGACY_TABLE, READINGS_TABLE
from hazelens.session import apply_session_conf, deal_by_size, fresh_folder
from hazelens.sources import lake as L


def table_paths(tables_dir: str) -> tuple[str, str]:
    """The current and the older lake in a folder of tables."""
    root = tables_dir.rstrip("/")
    return f"{root}/{READINGS_TABLE}", f"{root}/{LEGACY_TABLE}"


def lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_session_conf(spark)
    readings, legacy = table_paths(tables_dir)
    deal_by_size(spark, readings, legacy)
    return L.load_lake(spark, readings, legacy)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_readings(lake(spark, tables_dir))


def latest_stamp(spark: SparkSession, tables_dir: str) -> dt.datetime | None:
    """The newest poll stamp in the lake: the dashboard's "now" by default.

    One aggregate over the ``ts`` column only.
    """
    return lake(spark, tables_dir).agg(F.max("ts")).first()[0]


def lake_date_range(spark: SparkSession, tables_dir: str) -> tuple[dt.date | None, dt.date | None]:
    """First and last calendar date of the lake: the dashboard's default selection."""
    lo, hi = lake(spark, tables_dir).agg(F.min("ts"), F.max("ts")).first()
    return (lo.date() if lo else None, hi.date() if hi else None)


def _as_of(spark, tables_dir, as_of):
    return as_of if as_of is not None else latest_stamp(spark, tables_dir)


def _range(spark, tables_dir, start, end):
    if start is None or end is None:
        lo, hi = lake_date_range(spark, tables_dir)
        start = start if start is not None else lo
        end = end if end is not None else hi
    return start, end


# --- loading ---------------------------------------------------------------

def load_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lakes in the current layout, nothing cleaned."""
    return lake(spark, tables_dir)


def read_legacy_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older lake converted to the current layout."""
    apply_session_conf(spark)
    return L.read_legacy_readings(spark, table_paths(tables_dir)[1])


def read_lake_year(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2025,)) -> DataFrame:
    """The lake restricted to some calendar years."""
    apply_session_conf(spark)
    readings, legacy = table_paths(tables_dir)
    return L.read_lake_year(spark, readings, legacy, years)


def coerce_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake with coordinates parsed leniently."""
    return C.coerce_readings(lake(spark, tables_dir))


def conform_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake cast to the documented types."""
    return P.conform_declared_schema(coerce_readings(spark, tables_dir))


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.partition_row_counts(lake(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_columns(lake(spark, tables_dir))


def _deduped(spark, tables_dir):
    return C.drop_exact_duplicates(coerce_readings(spark, tables_dir))


def _measures(spark, tables_dir):
    return C.distinct_measures(coerce_readings(spark, tables_dir))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once, for plans that read it several times."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_columns(_stored(_deduped(spark, tables_dir).select(*P.DESCRIBED_COLUMNS), "described"))


def approx_describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_describe_columns(_deduped(spark, tables_dir))


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return P.preview_readings(lake(spark, tables_dir), n)


def lake_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_session_conf(spark)
    readings, legacy = table_paths(tables_dir)
    return P.lake_overlap(L.read_readings(spark, readings), L.read_legacy_readings(spark, legacy))


# --- cleaning ----------------------------------------------------------------

def clean_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the whole lake and store it, partitioned by year, month and day.

    The table is written under ``output`` (by default a new folder under the
    session's checkpoint directory) and the stored table is returned.
    """
    output = output or fresh_folder(spark, "cleaned")
    write_cleaned(C.clean_station_days(coerce_readings(spark, tables_dir)), output)
    return read_cleaned(spark, output)


def write_cleaned(df: DataFrame, path: str) -> None:
    """Store cleaned readings in a new folder, partitioned by calendar day for date-pruned reports.

    ``df`` has single readings or those of ``clean_station_days``, which are gathered by day before they are taken apart.
    An existing table is never replaced: storing over it is an error.
    """
    by_day = "readings" in df.columns
    gathered = L.gather(C.pack_days(df) if by_day else df, "year", "month", "day").sortWithinPartitions(
        "year", "month", "day", "station_id")
    rows = C.single_readings(C.unpack_days(gathered)).drop("stored_aqi") if by_day else gathered
    rows.write.partitionBy("year", "month", "day").parquet(path)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def station_hour_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.station_hour_conflicts(lake(spark, tables_dir))


def fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fill_report(C.clean_readings_traced(lake(spark, tables_dir)))


def station_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.station_provinces(lake(spark, tables_dir))


def list_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct provinces.  Cleaning changes no address, so the lake's distinct addresses are enough."""
    return S.list_provinces(S.station_provinces(lake(spark, tables_dir)))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date.  Cleaning adds and drops no stamp, so the lake's stamps are enough."""
    return S.date_bounds(lake(spark, tables_dir))


def latest_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_per_station(cleaned(spark, tables_dir))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.merge_places(C.latest_per_place(coerce_readings(spark, tables_dir)))


def station_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.station_renames(cleaned(spark, tables_dir))


# --- what happened at stations ---------------------------------------------------

def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.station_gaps(lake(spark, tables_dir))


def station_24h_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.station_24h_means(lake(spark, tables_dir))


def province_daily_exceedances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.province_daily_exceedances(lake(spark, tables_dir))


def mobile_unit_tracks(spark: SparkSession, tables_dir: str, fleet_id: str = E.FLEET_ID) -> DataFrame:
    return E.mobile_unit_tracks(lake(spark, tables_dir), fleet_id)


def forecast_next_day(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Next-day forecast; by default as of a day before the newest stamp, so that it can be judged."""
    if as_of is None:
        latest = latest_stamp(spark, tables_dir)
        as_of = latest - dt.timedelta(hours=24) if latest else dt.datetime(1970, 1, 1)
    return FC.forecast_next_day(_measures(spark, tables_dir), as_of)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the next-day forecast on every date of the lake, beside that of repeating yesterday."""
    return FC.forecast_accuracy(_stored(FC.hourly_actuals(_measures(spark, tables_dir)), "hourly-actuals"))


def compare_neighbours(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Stations beside those around them; the lake is cleaned once, for the stations' positions."""
    directory = S.station_directory(clean_readings(spark, tables_dir))
    stations = _stored(N.placed_stations(directory), "stations")
    return N.compare_neighbours(_stored(N.daily_means(_measures(spark, tables_dir), stations), "daily-means"), stations, radius_km)


def _directory_and_places(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The station directory and the positions of fixed stations; the lake is cleaned once for both."""
    directory = _stored(S.station_directory(clean_readings(spark, tables_dir)), "directory")
    return directory, N.placed_stations(directory)


def pollution_episodes(spark: SparkSession, tables_dir: str, threshold: int = E.UNHEALTHY, radius_km: float = 50.0) -> DataFrame:
    """Regional episodes of polluted air, each with its span, reach and peak."""
    directory, places = _directory_and_places(spark, tables_dir)
    return RG.pollution_episodes(lake(spark, tables_dir), places, directory, threshold, radius_km)


def air_quality_map(spark: SparkSession, tables_dir: str, step: float = 0.1, radius_km: float = 50.0) -> DataFrame:
    """Daily estimates on a grid, for places without a station."""
    places = _directory_and_places(spark, tables_dir)[1]
    return RG.air_quality_map(_stored(N.daily_means(_measures(spark, tables_dir), places), "daily-means"), places, step, radius_km)


def estimate_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station-hour with an estimate from the hours and stations around it."""
    return ES.estimate_missing_hours(_stored(ES.with_clues(_stored(ES.hourly_values(lake(spark, tables_dir)), "hours")), "clues"))


# --- advice for the public -------------------------------------------------------

def alert_digest(spark: SparkSession, tables_dir: str, threshold: int = E.UNHEALTHY) -> DataFrame:
    """Daily notice of every province's alerts."""
    readings = lake(spark, tables_dir)
    return A.alert_digest(E.pollution_alerts(readings, threshold), readings)


def outdoor_outlook(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, hours: int = 3) -> DataFrame:
    """Each province's next 24 hours, with the cleanest ``hours`` in a row marked."""
    directory = station_directory(spark, tables_dir)
    return A.outdoor_outlook(forecast_next_day(spark, tables_dir, as_of), directory, hours)


def split_station_dimension(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the lake as ``stations`` and ``facts`` under ``output``; returns the station dimension."""
    output = output or fresh_folder(spark, "station-dimension")
    D.station_dimension(lake(spark, tables_dir)).write.parquet(f"{output}/stations")
    stations = spark.read.parquet(f"{output}/stations")
    D.station_facts(lake(spark, tables_dir), stations).write.parquet(f"{output}/facts")
    return stations


# --- reports -------------------------------------------------------------------

def color_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.color_band_counts(cleaned(spark, tables_dir))


def station_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.station_peaks(cleaned(spark, tables_dir))


def top_peak_stations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return R.top_peak_stations(cleaned(spark, tables_dir), n)


def select_readings(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                    provinces: Sequence[str] = (ALL_PROVINCES,)) -> DataFrame:
    start_date, end_date = _range(spark, tables_dir, start_date, end_date)
    return _select_readings(cleaned(spark, tables_dir), start_date, end_date, provinces)


def trend(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
          provinces: Sequence[str] = (ALL_PROVINCES,)) -> DataFrame:
    start_date, end_date = _range(spark, tables_dir, start_date, end_date)
    return R.trend(cleaned(spark, tables_dir), start_date, end_date, provinces)


def worst_station_cards(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                        provinces: Sequence[str] = (ALL_PROVINCES,), n: int = 10) -> DataFrame:
    start_date, end_date = _range(spark, tables_dir, start_date, end_date)
    return R.worst_station_cards(clean_readings(spark, tables_dir), start_date, end_date, provinces, n)


def card_display(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                 provinces: Sequence[str] = (ALL_PROVINCES,), n: int = 10) -> DataFrame:
    return R.card_display(worst_station_cards(spark, tables_dir, start_date, end_date, provinces, n))


def top_current_stations(spark: SparkSession, tables_dir: str,
                         provinces: Sequence[str] = (ALL_PROVINCES,), n: int = 10) -> DataFrame:
    return R.top_current_stations(cleaned(spark, tables_dir), provinces, n)


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_trend(cleaned(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_trend(cleaned(spark, tables_dir))


def national_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.national_daily_average(cleaned(spark, tables_dir))


def scorecard(spark: SparkSession, tables_dir: str, as_of=None, threshold: int = GOOD_THRESHOLD) -> DataFrame:
    return R.scorecard(cleaned(spark, tables_dir), _as_of(spark, tables_dir, as_of), threshold)


def scorecard_display(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return R.scorecard_display(scorecard(spark, tables_dir, as_of))


def scorecard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scorecard_history(clean_readings(spark, tables_dir))


def count_currently_good_stations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return R.count_currently_good_stations(cleaned(spark, tables_dir), _as_of(spark, tables_dir, as_of))


def count_good_provinces_by_mean(spark: SparkSession, tables_dir: str, as_of=None,
                                 threshold: int = GOOD_THRESHOLD) -> DataFrame:
    return R.count_good_provinces_by_mean(cleaned(spark, tables_dir), _as_of(spark, tables_dir, as_of),
                                          threshold)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=None, start_date=None, end_date=None,
                      provinces: Sequence[str] = (ALL_PROVINCES,), output: str | None = None) -> DataFrame:
    """The dashboard's whole refresh, as one job.

    Loads and cleans the lake once, stores the cleaned table (partitioned by
    day), then computes from the stored table the scorecard, the trend of the
    selection, its cards and the recommendation.  Returns one summary row per
    panel: its name and the number of rows it produced.
    """
    from hazelens.operators import recommend as REC

    output = output or fresh_folder(spark, "dashboard")
    as_of = _as_of(spark, tables_dir, as_of)
    start_date, end_date = _range(spark, tables_dir, start_date, end_date)
    write_cleaned(C.clean_station_days(coerce_readings(spark, tables_dir)), f"{output}/cleaned")
    stored = read_cleaned(spark, f"{output}/cleaned")
    panels = {
        "scorecard": R.scorecard(stored, as_of),
        "trend": R.trend(stored, start_date, end_date, provinces),
        "cards": R.card_display(R.worst_station_cards(stored, start_date, end_date, provinces)),
        "recommendations": REC.recommend_from_clusters(REC.cluster_exact(REC.province_means(stored, as_of))),
    }
    for name, df in panels.items():
        df.write.parquet(f"{output}/{name}")
    summary = [spark.read.parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("panel"), "rows") for name in panels]
    out = summary[0]
    for df in summary[1:]:
        out = out.unionByName(df)
    return out


def count_data_files(spark: SparkSession, tables_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """Number of Parquet data files making up both lakes (a listing; contents are not read)."""
    apply_session_conf(spark)
    readings, legacy = table_paths(tables_dir)
    current = L.count_data_files(spark, readings, years)
    older = L.count_data_files(spark, legacy, years)
    return current.unionByName(older).agg(F.sum("files").cast("long").alias("files"))
