"""Readers and writers for the readings lake and the landing zone."""

from hazelens.sources.lake import (
    convert_legacy,
    count_data_files,
    load_lake,
    read_lake_year,
    read_legacy_readings,
    read_readings,
    write_readings,
)

__all__ = [
    "convert_legacy", "count_data_files", "load_lake", "read_lake_year", "read_legacy_readings",
    "read_readings", "write_readings",
]
