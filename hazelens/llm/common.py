"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.session import fresh_folder

SALTS = 64


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files that every executor can see, so later steps
    neither recompute ``df`` nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished jobs deleted now.

    Spark deletes them once the driver's JVM has collected their owners, which may be long after a large step.
    Owners that Python still refers to from unreachable cycles are let go of first.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_salt(rows: DataFrame, *spread_by: str | Column, salts: int = SALTS) -> DataFrame:
    """Number each row 0..salts-1 by the hash of ``spread_by``, which should vary within a key."""
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))


def totals_per_key(salted: DataFrame, keys: list[str], **totals: Column) -> DataFrame:
    """Aggregate per key; tasks combine their own rows first, so hot keys stay small.

    ``_salts`` is a bitmap of the salts that the key's rows have.
    """
    return salted.groupBy(*keys).agg(*[c.alias(n) for n, c in totals.items()],
                                     F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"))


def attach_totals(salted: DataFrame, totals: DataFrame, keys: list[str],
                  how: str = "inner") -> DataFrame:
    """Join per-key totals back to the rows, each hot key split over its salts."""
    held = F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(_salts, s) & 1L) = 1L)")
    spread = totals.withColumn("_salt", F.explode(held)).drop("_salts")
    return salted.join(spread, [*keys, "_salt"], how).drop("_salt")
