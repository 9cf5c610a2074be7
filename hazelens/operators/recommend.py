"""Clean-air recommendations: province means, one-feature k-means, top provinces.

The feature table has one row per province (tens of rows, the size of the
province dimension, whatever the number of readings).  The exact clustering
solves the one-dimensional k-means objective by dynamic programming over the
sorted distinct means, inside an Arrow-batched grouped pandas function: one
group per clustering instance, so a replay of many days clusters every day in
parallel.  An MLlib variant runs the seeded iterative algorithm instead.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazelens.operators.filters import trailing_window
from hazelens.session import checkpoint_root

# The grouped pandas function is shipped to executors by value, so Python
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIER_NAMES = ["best", "moderate", "poor"]

_CLUSTERED_FIELDS = "province string, avg_aqi double, cluster int"


def province_means(cleaned: DataFrame, as_of, days: int = 7, upper: bool = False) -> DataFrame:
    """Mean reading per province since ``as_of - days``, weighted by row."""
    window = trailing_window(cleaned, as_of, days, upper).where(F.col("province").isNotNull())
    return (window.groupBy("province")
            .agg(F.avg("aqi").alias("avg_aqi"), F.count("aqi").alias("readings"))
            .where(F.col("readings") > 0))


def optimal_partition(values: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """Cut points of the least-squares partition of sorted points into ``k`` runs.

    ``values`` are sorted distinct points with integer ``weights``.  Returns the
    start index of every run after the first.  Totals are compared to nine
    decimal places; among equal totals the earliest boundaries win, the first
    boundary deciding.  Runs in O(k m^2) for m points.
    """
    m = len(values)
    k = min(k, m)
    if k <= 0:
        return []
    centred = values - np.average(values, weights=weights)
    w = np.concatenate([[0.0], np.cumsum(weights)])
    s1 = np.concatenate([[0.0], np.cumsum(weights * centred)])
    s2 = np.concatenate([[0.0], np.cumsum(weights * centred * centred)])

    def cost(i: int, j: int) -> float:
        n = w[j] - w[i]
        total = s1[j] - s1[i]
        return max(0.0, (s2[j] - s2[i]) - total * total / n)

    # best[c][i]: least cost of splitting points i..m-1 into c runs.
    inf = float("inf")
    best = np.full((k + 1, m + 1), inf)
    best[0][m] = 0.0
    choice = np.zeros((k + 1, m + 1), dtype=int)
    for c in range(1, k + 1):
        for i in range(m - c, -1, -1):
            top = m - c + 1
            candidates = [(cost(i, j) + best[c - 1][j], j) for j in range(i + 1, top + 1)
                          if best[c - 1][j] < inf]
            low = min(round(v, 9) for v, _ in candidates)
            pick = min(j for v, j in candidates if round(v, 9) == low)
            best[c][i] = cost(i, pick) + best[c - 1][pick]
            choice[c][i] = pick
    cuts, i = [], 0
    for c in range(k, 1, -1):
        i = choice[c][i]
        cuts.append(int(i))
    return cuts


def _cluster_group(pdf: pd.DataFrame, k: int, key: str) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["avg_aqi"])
    if pdf.empty:
        return pd.DataFrame({key: [], "province": [], "avg_aqi": [], "cluster": []})
    counts = pdf.groupby("avg_aqi").size().sort_index()
    values = counts.index.to_numpy(dtype=float)
    cuts = optimal_partition(values, counts.to_numpy(dtype=float), k)
    labels = np.searchsorted(np.asarray(cuts, dtype=int), np.arange(len(values)), side="right")
    label_of = dict(zip(values, labels))
    out = pdf[[key, "province", "avg_aqi"]].copy()
    out["cluster"] = out["avg_aqi"].map(label_of).astype("int32")
    return out


def cluster_exact(means: DataFrame, k: int = 3, key: str | None = None) -> DataFrame:
    """Optimal one-feature k-means of province means, clusters numbered by ascending mean.

    ``key`` names a column identifying independent clustering instances (for
    example one per replayed day); without it the whole input is one instance.
    Equal means share a cluster; fewer distinct means than ``k`` give one
    cluster each; no input gives no rows.
    """
    instance = key or "_instance"
    data = means if key else means.withColumn(instance, F.lit(0))
    key_type = data.schema[instance].dataType.simpleString()
    out = data.select(instance, "province", "avg_aqi").groupBy(instance).applyInPandas(
        lambda pdf: _cluster_group(pdf, k, instance), f"{instance} {key_type}, {_CLUSTERED_FIELDS}")
    return out if key else out.drop(instance)


def cluster_lloyd(means: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Seeded iterative k-means (MLlib) of province means, renumbered by ascending centre.

    With fewer distinct means than ``k`` each distinct mean is its own cluster.
    The fitted labels are refined by Lloyd steps written as DataFrame
    operations until no province is nearer another cluster's mean.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per province, read again by every step below.
    checkpoint_root(means.sparkSession)
    means = means.where(F.col("avg_aqi").isNotNull()).select("province", "avg_aqi").checkpoint()
    distinct = means.select("avg_aqi").distinct().count()
    if distinct == 0:
        return means.select("province", "avg_aqi", F.lit(0).alias("cluster")).limit(0)
    if distinct <= k:
        ranks = means.select("avg_aqi").distinct().withColumn(
            "cluster", (F.dense_rank().over(Window.orderBy("avg_aqi")) - 1).cast("int"))
        return means.join(ranks, "avg_aqi").select("province", "avg_aqi", "cluster")
    features = VectorAssembler(inputCols=["avg_aqi"], outputCol="features").transform(means)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="features",
                   predictionCol="label").fit(features)
    labelled = model.transform(features).select("province", "avg_aqi", "label")
    for _ in range(max_iter):
        centres = labelled.groupBy("label").agg(F.avg("avg_aqi").alias("centre")).collect()
        centre = {r["label"]: r["centre"] for r in centres}
        nearest = _nearest_label(centre)
        relabelled = labelled.withColumn("label2", nearest(F.col("avg_aqi")))
        moved = relabelled.where(F.col("label") != F.col("label2")).limit(1).count()
        labelled = relabelled.select("province", "avg_aqi", F.col("label2").alias("label"))
        if not moved:
            break
    order = sorted(centre, key=lambda lab: centre[lab])
    rank = F.lit(None).cast("int")
    for position, lab in enumerate(order):
        rank = F.when(F.col("label") == lab, F.lit(position)).otherwise(rank)
    return labelled.select("province", "avg_aqi", rank.cast("int").alias("cluster"))


def _nearest_label(centre: dict):
    """Column function mapping a value to the label of its nearest centre (ties: lower centre)."""
    items = sorted(centre.items(), key=lambda kv: kv[1])

    def expr(x):
        best_label = F.lit(items[0][0])
        best_dist = F.abs(x - F.lit(items[0][1]))
        for lab, c in items[1:]:
            d = F.abs(x - F.lit(c))
            best_label = F.when(d < best_dist, F.lit(lab)).otherwise(best_label)
            best_dist = F.least(best_dist, d)
        return best_label
    return expr


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Centre (unweighted mean of province means), size and range of every cluster."""
    return (clustered.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("members"), F.avg("avg_aqi").alias("center"),
                 F.min("avg_aqi").alias("min_avg"), F.max("avg_aqi").alias("max_avg"))
            .withColumn("best", F.col("cluster") == 0))


def province_tiers(clustered: DataFrame) -> DataFrame:
    """Provinces labelled best, moderate or poor from their cluster number."""
    names = F.array(*[F.lit(t) for t in TIER_NAMES])
    return clustered.select("province", "avg_aqi", "cluster",
                            F.element_at(names, F.col("cluster") + 1).alias("tier"))


def _ranked(df: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    order = [F.asc("avg_aqi"), F.asc("province")]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recommend_from_clusters(clustered: DataFrame, n: int = 5, by: list[str] | None = None) -> DataFrame:
    """The ``n`` cleanest members of cluster 0, ranked from 1."""
    return _ranked(clustered.where(F.col("cluster") == 0), n, by)


def cleanest_provinces(means: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest province means without clustering."""
    return _ranked(means, n).select("rank", "province", "avg_aqi")


def replay_means(cleaned: DataFrame, days: int = 7, hour: int = 23) -> DataFrame:
    """Province means for every date of the lake, each over its own trailing window.

    For date d the window is ``[d hour:00 - days, d hour:00]``.  Readings are
    first reduced to sums per province and hour; each hour's sums then fan out
    to the (at most ``days + 1``) dates whose window holds it.
    """
    bounds = cleaned.agg(F.to_date(F.min("ts")).alias("lo"), F.to_date(F.max("ts")).alias("hi"))
    hourly = (cleaned.where(F.col("province").isNotNull() & F.col("aqi").isNotNull())
              .groupBy("province", "ts").agg(F.sum("aqi").alias("total"), F.count(F.lit(1)).alias("n")))
    earliest = F.expr(f"timestampadd(HOUR, {-hour}, ts)")
    latest = F.expr(f"timestampadd(HOUR, {days * 24 - hour}, ts)")
    at_midnight = F.to_date(earliest).cast("timestamp_ntz") == earliest
    first_day = F.when(at_midnight, F.to_date(earliest)).otherwise(F.date_add(F.to_date(earliest), 1))
    fanned = hourly.select("province", "total", "n",
                           F.explode(F.sequence(first_day, F.to_date(latest))).alias("date"))
    in_lake = fanned.join(F.broadcast(bounds), F.col("date").between(F.col("lo"), F.col("hi")))
    return (in_lake.groupBy("date", "province")
            .agg((F.sum("total") / F.sum("n")).alias("avg_aqi"), F.sum("n").alias("readings")))


def recommendation_history(cleaned: DataFrame, days: int = 7, n: int = 5, k: int = 3) -> DataFrame:
    """The recommendation replayed for every date, each date seeing its own trailing days."""
    clustered = cluster_exact(replay_means(cleaned, days), k, key="date")
    return recommend_from_clusters(clustered, n, by=["date"]).select("date", "rank", "province", "avg_aqi")


# Column headers of the recommendation table on the dashboard.
RECOMMENDATION_HEADERS = {"province": "Province", "avg_aqi": "Average PM2.5 (µg/m³)"}


def label_recommendations(recommended: DataFrame) -> DataFrame:
    """The recommendation table with the dashboard's display headers (cluster dropped)."""
    kept = recommended.drop("cluster")
    return kept.withColumnsRenamed(RECOMMENDATION_HEADERS)


# --- Reference SQL (DuckDB) for the tests: views readings and legacy_readings. ---
# as_of defaults to the newest stamp in the lake; the window is the seven days before it.

def _means_sql() -> str:
    from hazelens.operators.clean import CLEAN_READINGS_SQL
    return f"""WITH cleaned AS ({CLEAN_READINGS_SQL}),
means AS (SELECT province, avg(aqi) AS avg_aqi, count(aqi) AS readings FROM cleaned
          WHERE ts >= (SELECT max(ts) FROM cleaned) - INTERVAL 7 DAY AND province IS NOT NULL
          GROUP BY province HAVING count(aqi) > 0)"""


PROVINCE_MEANS_7D_SQL = f"{_means_sql()}\nSELECT * FROM means"

CLEANEST_PROVINCES_SQL = f"""{_means_sql()}
SELECT CAST(row_number() OVER (ORDER BY avg_aqi, province) AS INTEGER) AS rank, province, avg_aqi
FROM means ORDER BY rank LIMIT 5
"""
