"""hazelens: air-quality analytics on Spark.

Hourly PM2.5 readings from fixed monitoring stations and a mobile fleet are
landed as JSON snapshots, ingested into an hour-partitioned Parquet lake,
cleaned (duplicates removed, missing readings masked and forward-filled per
station, province derived from the address) and reported on: scorecards,
trends, worst stations, column profiles and clean-air recommendations by
one-feature k-means over province means.

Every operator takes and returns Spark DataFrames; the heavy lifting is left to
Catalyst and Tungsten.  ``hazelens.plans`` wires the operators into whole jobs
over a folder of tables.
"""

__version__ = "0.1.0"
