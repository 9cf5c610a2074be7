"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the wanted words by its weight, at most a given
multiple of its own size; the excess is shared again by weight.  Within a source,
documents are laid out by size, each as long as its expected number of copies; a
comb of unit spacing with one random offset is laid over them, and a document is
emitted once for each tooth that hits it.  Sampling in order of size keeps the
words taken close to the target even where few documents hold many words.

Defined results: a null or blank text has size 0; a null source is a source of its
own, last in the order.  Each row is a document of its own, also without an id or
under a repeated one.  An empty corpus gives an empty mix.  The seed fixes the
offsets, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, free_name, materialize, table

WORD = r"[^\x20\x09-\x0D]++"
# Expected copies are counted in units of 2**-24, so that prefix sums are exact integers.
UNIT = 1 << 24


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    With sources ordered by cap over weight, the common level that fills the rest is
    the largest level that any suffix of sources would need.  There is one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = per_source.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most).alias("cap"))
    everything = Window.partitionBy()
    from_here = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped_before = F.sum("cap").over(everything) - F.sum("cap").over(from_here)
    wanted = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn("level", (wanted - capped_before) / F.sum("weight").over(from_here))
    top = F.max("level").over(everything)
    return levels.select("source", "source_size",
                         F.least("cap", F.col("weight") * top).cast("double").alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies)."""
    # Row numbers hold once they are written.
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "source", "text")
    return _mix_rows(numbered, weights, share, most, seed).drop("_row")


def _mix_rows(numbered: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
              seed: int = 17) -> DataFrame:
    """The mix with each document's ``_row``."""
    words = F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    sizes = materialize(numbered.select(
        "_row", "doc_id", "source", F.when(F.col("text").isNull(), 0).otherwise(words).cast("long").alias("size")),
        "document-sizes")
    # Documents are laid out by size, then salt, then id and row.  Whole sizes and salts are summed first, so that
    # no task orders all documents of a source.
    laid = add_salt(sizes, F.coalesce("doc_id", "_row"), salts=32)
    cell = ["source", "size", "_salt"]
    before = Window.partitionBy("source").orderBy("size", "_salt").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = (laid.groupBy(*cell).agg(F.count(F.lit(1)).alias("held"))
             .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held"))
    targets = source_targets(sizes, weights, share, most).withColumn(
        "step", F.when(F.col("source_size") == 0, 0).otherwise(
            F.round(F.col("target") / F.col("source_size") * UNIT)).cast("long"))
    placed = _join_nulls_equal(cells, targets, ["source"])
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id", "_row"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(UNIT))
    teeth = F.floor((offset + F.col("rank") * F.col("step")) / UNIT)
    teeth_before = F.floor((offset + (F.col("rank") - 1) * F.col("step")) / UNIT)
    return _join_nulls_equal(laid, placed, cell).withColumn("rank", rank).select(
        "_row", "doc_id", "source", "size", "source_size", "target", (teeth - teeth_before).alias("copies"))


def _join_nulls_equal(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k}_right")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"{k}_right" for k in keys])


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, columns unchanged."""
    row, copies = free_name(docs, "_row"), free_name(docs, "_copies")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    mixed = _mix_rows(numbered.select(F.col(row).alias("_row"), "doc_id", "source", "text"), **options)
    chosen = numbered.join(mixed.where("copies > 0").select(F.col("_row").alias(row), F.col("copies").alias(copies)), row)
    return chosen.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copies)).select(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: how many words it takes from each, repeats counted."""
    return mix(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
