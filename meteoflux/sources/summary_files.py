"""Appended monthly-summary files (comma-separated text with a header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.schemas import SUMMARY_TEXT


def append_summary_csv(summary: DataFrame, path: str) -> None:
    """Append summary rows as new CSV part files with a header line each.

    Append mode only adds files; earlier files stay as they are. Nulls are
    written as empty fields, NaN as 'NaN', and every float and double with the
    shortest text that reads back to the same value.
    """
    summary.write.mode("append").option("header", True).option("nullValue", "").csv(path)


def read_summary_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file appended so far; all seven columns as text.

    An explicit all-text schema means no inference pass over the files, and an
    empty field reads back as null.
    """
    return spark.read.schema(SUMMARY_TEXT).option("header", True).csv(path)
