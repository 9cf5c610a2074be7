"""Whole jobs over a folder of tables (``readings.parquet``, ``legacy_readings.parquet``,
``payloads.parquet``, ``selections.parquet``).  Each takes ``(spark, tables_dir, ...)``
and returns a DataFrame; parameters default to the dashboard's own defaults."""
