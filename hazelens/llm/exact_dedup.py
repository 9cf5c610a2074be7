"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by digest, with one row per distinct
text ever kept and the batch that brought it.  A new batch is reduced to its distinct
digests, those are sort-merge anti-joined with the index (whose side needs no shuffle),
and the new ones are appended.

A batch has a name.  Taking in a batch again, after a stop at any point or by mistake, gives the same
result as the first time: what the index holds under its own name counts as new.

Defined results: a null text counts as the empty text, which is a text like any
other.  Of equal texts within one batch the row with the largest id stays; a
text that an earlier batch holds is dropped in favour of that batch's row.  Rows
repeated under one id each get a result row.  Rows without an id are dropped for no
other and stay where no equal text has an id.  An empty batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, free_name, materialize, table, totals_per_key
from hazelens.session import fresh_folder


def open_index(spark: SparkSession, name: str, location: str, buckets: int = 64) -> str:
    """Register the index stored at ``location`` as table ``name``; an empty folder starts a new one."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest STRING, kept_id BIGINT, batch STRING) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'""")
    spark.sql(f"REFRESH TABLE {name}")
    return name


def ingest_batch(docs: DataFrame, index: str, batch: str, buckets: int = 64, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Add the rows of ``batch`` to the index; return per row its digest, group size in the batch, and who stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    spark = docs.sparkSession
    digests = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest")), "digests")
    salted = add_salt(digests, "doc_id")
    texts = totals_per_key(salted, ["digest"], top=F.max("doc_id"), group_size=F.count(F.lit(1)))
    known = spark.table(index).select("digest", "kept_id", F.col("batch").alias("known_batch"))
    groups = materialize(texts.join(known, "digest", "left"), "digest-groups")
    new = groups.select("digest", "top").join(known, "digest", "left_anti")
    (new.repartition(buckets, "digest").sortWithinPartitions("digest")
        .select("digest", F.col("top").alias("kept_id"), F.lit(batch).alias("batch")).write.insertInto(index))
    keep = groups.select(
        "digest", "group_size", "_salts",
        F.when(F.col("known_batch").isNull(), F.col("top")).otherwise(F.col("kept_id")).alias("keep_id"),
        F.coalesce(F.col("known_batch") == batch, F.lit(True)).alias("is_new"))
    return attach_totals(salted, keep, ["digest"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, columns unchanged; rows repeated under one id collapse."""
    found = materialize(deduplicate(docs), "exact-copies")
    # An id may be reused for another text, which stays.
    gone_id, gone_digest = free_name(docs, "_gone_id"), free_name(docs, "_gone_digest")
    gone = found.where("NOT kept AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias(gone_id), F.col("text_sha256").alias(gone_digest)).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    left = docs.join(gone, (F.col("doc_id") == F.col(gone_id)) & (digest == F.col(gone_digest)), "left_anti")
    # Texts are compared again only where an id is repeated at all.
    repeated = found.where("kept").groupBy("text_sha256").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def deduplicate(docs: DataFrame) -> DataFrame:
    """Exact deduplication of one corpus, with a new index in the shared folder."""
    spark = docs.sparkSession
    index = open_index(spark, f"digest_index_{uuid.uuid4().hex}", fresh_folder(spark, "digest-index"))
    found = ingest_batch(docs, index, "corpus")
    spark.sql(f"DROP TABLE {index}")  # only its name: the result needs no index, whose files stay in the folder
    return found


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return deduplicate(table(spark, tables_dir, "documents"))
