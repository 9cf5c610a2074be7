"""Clean-air recommendation jobs over the cleaned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazelens.operators import recommend as REC
from hazelens.plans.lake import _as_of, clean_readings, cleaned


def province_means_7d(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    return REC.province_means(cleaned(spark, tables_dir), _as_of(spark, tables_dir, as_of), days)


def cluster_provinces(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    return REC.cluster_exact(province_means_7d(spark, tables_dir, as_of, days), 3)


def cluster_provinces_any_k(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                            k: int = 5) -> DataFrame:
    return REC.cluster_exact(province_means_7d(spark, tables_dir, as_of, days), k)


def cluster_provinces_lloyd(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                            seed: int = 42) -> DataFrame:
    return REC.cluster_lloyd(province_means_7d(spark, tables_dir, as_of, days), 3, seed)


def cluster_means(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    return REC.cluster_means(cluster_provinces(spark, tables_dir, as_of, days))


def province_tiers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    return REC.province_tiers(cluster_provinces(spark, tables_dir, as_of, days))


def recommend_provinces(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                        n: int = 5) -> DataFrame:
    clustered = cluster_provinces(spark, tables_dir, as_of, days)
    return REC.recommend_from_clusters(clustered, n).select("rank", "province", "avg_aqi")


def cleanest_provinces(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                       n: int = 5) -> DataFrame:
    return REC.cleanest_provinces(province_means_7d(spark, tables_dir, as_of, days), n)


def recommendation_history(spark: SparkSession, tables_dir: str, days: int = 7, n: int = 5) -> DataFrame:
    return REC.recommendation_history(clean_readings(spark, tables_dir), days, n)


def label_recommendations(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7,
                          n: int = 5) -> DataFrame:
    """The recommendation as the dashboard's table: rank, Province, Average PM2.5 (µg/m³)."""
    return REC.label_recommendations(recommend_provinces(spark, tables_dir, as_of, days, n))
