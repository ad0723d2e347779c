"""Exact de-duplication of documents by content hash, with the bytes compared.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Equal texts meet by their 128-bit MD5, and the grouping
key holds the text itself too, so texts whose hashes collide stay apart. Copies
are combined before the shuffle: a text with millions of copies costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, numbered

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """The 128-bit hash by which equal texts meet."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=content_hash, row_col: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the smallest id is kept, a null id coming last;
    of rows that repeat both id and text, one is kept. ``row_col`` may name a
    column that numbers the rows of a stored table, which then isn't stored again.
    """
    normal = F.regexp_replace("text", WHITE_SPACE, " ")
    given = [F.col(row_col).alias("row")] if row_col else []
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *given)
    rows = rows.withColumn("text", normal).withColumns({"digest": digest(F.col("text")), "text_sha256": F.sha2(F.encode("text", "UTF-8"), 256)})
    rows = numbered(rows, "row" if row_col else None, "exact-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = (
        rows.groupBy("digest", "text")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size"), F.first("text_sha256").alias("text_sha256"))
        .select("digest", "text_sha256", "first", "group_size")
    )
    # A text is known again by both hashes, so that texts need not be moved a second time.
    return rows.drop("text").join(groups, ["digest", "text_sha256"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the stored documents repeat an earlier text."""
    return deduplicate(documents(spark, tables_dir))
