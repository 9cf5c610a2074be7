"""Removing text that repeats across documents, by windows of consecutive lines.

Every run of three consecutive lines is hashed.  Where a run occurs more than once in the
corpus, its first occurrence (by document id, then position) stays, and the lines of all later
ones are covered; overlapping windows merge by covering the same lines.  Covered lines are removed.

Web text often holds a whole paragraph without a line break, so a line also ends after a sentence.
Sentences can be long, and a repeated passage can begin and end within one.  So a line ends within
sentences too: after a comma, or a word ending in "d", that follows a stretch without such a place.
Only the 20 characters before decide, so equal passages have equal lines whatever surrounds them, and
nearly every passage of 50 words holds three whole lines.
White space at a line's end is not compared, but stays with the lines that stay.

A line begins only where a letter or digit comes before the next mark or line break.  Closing braces, rules
and blank lines therefore belong to the line before them, and code keeps its own.

Defined results: a null text stays null and has no lines.  A text of fewer than three lines has no
window and stays whole; a run that repeats within one document is removed there too, but for its
first place.  A document that is covered whole becomes the empty text.  Rows that repeat an id are one
document; rows without an id lose nothing.  Other columns are kept, but ``lines`` and ``removed_lines`` are
replaced.  The noncharacter U+FFFF marks the ends of lines inside the operator; a text that holds it is one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, free_name, materialize, table, totals_per_key

WINDOW = 3
LINE_ENDS = (r"(?:\n|[.!?] |, (?<=[^,.!?\n]{20}, )|d (?<=[^,.!?\nd]{20}d ))"
             r"(?=[^\p{L}\p{N}\n,.!?]*+[\p{L}\p{N}])")
MARK = "\uffff"


def split_lines(text: Column) -> Column:
    """The text's lines, each with its end."""
    return F.when(F.contains(text, F.lit(MARK)), F.array(text)).otherwise(
        F.split(F.regexp_replace(text, LINE_ENDS, f"$0{MARK}"), MARK))


def repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """(doc_id, covered): the lines of each document, counted from 0, that an earlier text holds."""
    hashed = materialize(docs.select("doc_id", F.transform(
        split_lines(F.col("text")), lambda x: F.xxhash64(F.rtrim(x, F.lit(" \t\r\n")))).alias("lines")), "line-hashes")
    starts = F.when(F.size("lines") >= width, F.sequence(F.lit(0), F.size("lines") - width))
    windows = hashed.select("doc_id", "lines", F.explode(starts).alias("line"))
    # Hashes of 64 and 32 bits, so that different windows never meet by chance.
    run = [F.get("lines", F.col("line") + k) for k in range(width)]
    salted = add_salt(windows.select(
        "doc_id", "line", F.xxhash64(*run).alias("h"), F.hash(*run).alias("g")), "doc_id", "line")
    repeated = totals_per_key(salted, ["h", "g"], first_doc=F.min("doc_id"), n=F.count(F.lit(1))).where("n > 1")
    found = materialize(attach_totals(salted, repeated, ["h", "g"]).select("doc_id", "line", "h", "g", "first_doc"),
                        "repeated-windows")
    # Within the first document, all but the first place count as later ones too.
    at_home = found.where("doc_id = first_doc").withColumn(
        "first_line", F.min("line").over(Window.partitionBy("h", "g"))).where("line > first_line")
    later = found.where("doc_id > first_doc").select("doc_id", "line").unionByName(at_home.select("doc_id", "line"))
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("starts")).select(
        "doc_id", F.array_distinct(F.flatten(F.transform(
            "starts", lambda s: F.sequence(s, s + width - 1)))).alias("covered"))


def remove_repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents without covered lines, with ``lines`` and ``removed_lines`` counted."""
    lines, covered = free_name(docs, "_lines"), free_name(docs, "_covered")
    found = materialize(repeated_lines(docs, width), "covered-lines").withColumnRenamed("covered", covered)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(covered))
    kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "")
    return docs.join(found, "doc_id", "left").withColumn(lines, split_lines(F.col("text"))).select(
        *[c for c in docs.columns if c not in ("text", "lines", "removed_lines")],
        F.when(F.col(covered).isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("lines"),
        F.coalesce(F.size(covered), F.lit(0)).alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "lines", "removed_lines")
