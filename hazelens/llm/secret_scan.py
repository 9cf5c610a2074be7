"""Secrets in texts, told apart by how widely they are copied.

Every text is searched for credentials and for long mixed strings that may be one.  A
hash of each value found is counted over the whole corpus: by how many owners and in
how many of their repositories it occurs.  An example key that everybody copies has many
owners; a live credential has one.  Long mixed strings are reported only when they have a
single owner.  The values themselves never leave the row they were found in.

Defined results: a null text is an empty one, a null owner or repository counts as one
of its own.  Every row gets a result row, repeated rows too.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, materialize, table, totals_per_key

# Kind, pattern, the group that holds the value, and how long the value must be at least.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("mixed", r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
BASE_KINDS = ("assign", "access", "hex")
# A mixed string must hold digits, capitals and small letters.
MIXED = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"
COPIED_FROM_OWNERS = 3


def _matches(text: Column, rank: int) -> Column:
    """Each match as (length of the text before it, its length, its value), in order."""
    kind, pattern, group, _ = KINDS[rank]
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.transform(value, lambda v, i: F.struct(
        F.get(between, i).alias("gap"), F.get(whole, i).alias("length"), v.alias("value")))
    return F.when(text.rlike(pattern), F.struct(F.lit(rank).alias("rank"), found.alias("found")))


def find_candidates(docs: DataFrame, owner: str, repository: str) -> tuple[DataFrame, DataFrame]:
    """All rows, numbered, and the spans found in them with a hash of each value."""
    text = F.coalesce("text", F.lit(""))
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.array_compact(F.array(*[_matches(text, k) for k in range(len(KINDS))])).alias("kinds")), "secret-scan")
    each = (scanned.select("row_id", "owner", "repository", F.explode("kinds").alias("k"))
            .select("row_id", "owner", "repository", "k.rank", F.posexplode("k.found").alias("i", "m")))
    so_far = Window.partitionBy("row_id", "rank").orderBy("i")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("rank") + 1)
    spans = (each.withColumn("end", end).where(F.length("m.value") >= least)
             .where((F.col("rank") != len(KINDS) - 1) | F.col("m.value").rlike(MIXED))
             .select("row_id", "owner", "repository", "rank", (F.col("end") - F.col("m.length")).alias("start"),
                     "end", F.sha2("m.value", 256).alias("value_hash")))
    return scanned.select("row_id", "doc_id"), materialize(spans, "secret-candidates")


def count_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every candidate hash over the whole corpus."""
    return (candidates.select("value_hash", "owner", "repository").distinct()
            .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"),
                                       F.sum("repositories").alias("repositories")))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Secrets of every row: (doc_id, spans), each span with its kind, place, owners and repositories."""
    rows, candidates = find_candidates(docs, owner, repository)
    salted = add_salt(candidates, "row_id", "start")
    judged = attach_totals(salted, totals_per_key(salted, ["value_hash"]).join(count_owners(candidates), "value_hash"), ["value_hash"])
    name = F.element_at(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("rank") + 1)
    spans = (judged.where((F.col("rank") < len(BASE_KINDS)) | (F.col("owners") == 1))
             .groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "rank", "end", name.alias("kind"), "owners", "repositories"))).alias("spans")))
    return rows.join(spans, "row_id", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them look live or widely copied."""
    spans = F.col("spans")
    count = lambda keep: F.size(F.filter(spans, keep)).cast("long")
    of_kind = lambda kind: count(lambda s: s.kind == kind).alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))
    return scan(table(spark, tables_dir, "documents")).select(
        "doc_id", *[of_kind(kind) for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        count(lambda s: s.owners == 1).alias("n_single_owner"),
        count(lambda s: s.owners >= COPIED_FROM_OWNERS).alias("n_widely_copied"))
