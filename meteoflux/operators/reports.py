"""Report preparation over the appended monthly summary.

The summary is read back as text (as appended CSV files are); these
operators type it, select it, round it, merge partial rows and shape the
yearly series of mean, mode and median per station that the charts show.
Every operator is one grouped plan over all stations and years: nothing is
looped over or collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions.numbers import round_half_even_tenths, strict_number, text_to_report_value
from meteoflux.schemas import KEYS, REPORT_METRICS, SUMMARY_COLUMNS


def typed_summary(text: DataFrame) -> DataFrame:
    """The seven summary columns typed: int, int, string, double, float, float, float.

    Text that is not a decimal number becomes null, 'NaN' becomes NaN, and each
    number is the value of its type nearest to the text.
    """
    return text.select(
        strict_number(F.col("station_id"), "int").alias("station_id"),
        strict_number(F.col("year"), "int").alias("year"),
        F.col("year_month"),
        strict_number(F.col("average_temperature"), "double").alias("average_temperature"),
        strict_number(F.col("temperature_range"), "float").alias("temperature_range"),
        strict_number(F.col("median_temperature"), "float").alias("median_temperature"),
        strict_number(F.col("mode_temperature"), "float").alias("mode_temperature"),
    )


def _int_key(text: DataFrame, name: str) -> Column:
    return strict_number(F.col(name), "int")


def filter_year(text: DataFrame, year: int) -> DataFrame:
    """Rows whose year, read as an integer, equals ``year``; columns unchanged."""
    return text.where(_int_key(text, "year") == F.lit(year))


def filter_station_year(text: DataFrame, station_id: int, year: int) -> DataFrame:
    """Rows of one station in one year, the input of a single report; columns unchanged."""
    return text.where((_int_key(text, "station_id") == F.lit(station_id)) & (_int_key(text, "year") == F.lit(year)))


def distinct_years(text: DataFrame) -> DataFrame:
    """Distinct non-null years with summary data."""
    return text.select(_int_key(text, "year").alias("year")).where(F.col("year").isNotNull()).distinct()


def stations_per_year(text: DataFrame) -> DataFrame:
    """Distinct (year, station_id) pairs: the station-year reports to build."""
    pairs = text.select(_int_key(text, "year").alias("year"), _int_key(text, "station_id").alias("station_id"))
    return pairs.where(F.col("year").isNotNull() & F.col("station_id").isNotNull()).distinct()


def partial_summary_rows(text: DataFrame) -> DataFrame:
    """Station-months held more than once, with their row and distinct-row counts.

    Months are grouped by their text as given (nulls equal); station and year
    are read as int for the output. Exact duplicate rows are first collapsed
    per month (an aggregate that combines map-side), so the per-month count
    works on distinct rows only.
    """
    per_row = text.groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    counted = per_row.groupBy(*KEYS).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counted.where(F.col("rows") > 1).select(
        _int_key(counted, "station_id").alias("station_id"),
        _int_key(counted, "year").alias("year"),
        "year_month",
        "rows",
        "distinct_rows",
    )


def rounded_metrics(text: DataFrame) -> DataFrame:
    """Per input row: keys plus mean, mode and median rounded to tenths, half to even."""
    return text.select(
        _int_key(text, "station_id").alias("station_id"),
        _int_key(text, "year").alias("year"),
        F.col("year_month"),
        *[round_half_even_tenths(text_to_report_value(F.col(src))).alias(name) for name, src, _ in REPORT_METRICS],
    )


def metric_points(rounded: DataFrame) -> DataFrame:
    """Long form: one row per input row and metric with a value (null and NaN dropped)."""
    long = rounded.unpivot(KEYS, [m for m, _, _ in REPORT_METRICS], "metric", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def merge_partial_points(rounded: DataFrame) -> DataFrame:
    """One point per (station, year, month, metric): the mean of its rounded values over all rows."""
    points = metric_points(rounded).where(F.col("station_id").isNotNull() & F.col("year").isNotNull())
    return points.groupBy(*KEYS, "metric").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("rows"))


def order_series(text: DataFrame) -> DataFrame:
    """Each station-year's distinct months with ``position``, their 1-based rank in text order.

    The window is per station-year, at most twelve months each.
    """
    months = (
        text.select(_int_key(text, "station_id").alias("station_id"), _int_key(text, "year").alias("year"), "year_month")
        .where(F.col("station_id").isNotNull() & F.col("year").isNotNull() & F.col("year_month").isNotNull())
        .distinct()
    )
    return months.withColumn("position", F.row_number().over(Window.partitionBy("station_id", "year").orderBy("year_month")))


def _labels_frame(pairs: DataFrame) -> DataFrame:
    metric_rows = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(label).alias("label")) for m, _, label in REPORT_METRICS])
    )
    out = pairs.select("station_id", "year", metric_rows.alias("m")).select("station_id", "year", "m.metric", "m.label")
    return out.withColumn("title", _title()).withColumn("path", _path())


def _title() -> Column:
    return F.format_string("Temperature Metrics in %d (Station: %d)", F.col("year"), F.col("station_id"))


def _path() -> Column:
    return F.concat_ws("/", F.col("station_id").cast("string"), F.col("year").cast("string"))


def report_labels(text: DataFrame) -> DataFrame:
    """Per station-year and metric: label, title and relative output path."""
    return _labels_frame(stations_per_year(text)).select("station_id", "year", "metric", "label", "title", "path")


def report_series(rounded: DataFrame) -> DataFrame:
    """Chart-ready series: per station, year and metric, the months in order with their values.

    ``rounded`` is the output of ``rounded_metrics`` (or the same columns from
    another summary). Partial rows of a month merge by averaging; months without
    a value are left out, and positions count only the months shown.
    """
    merged = merge_partial_points(rounded)
    # Months in text order, a month without a label last (as a pandas sort leaves it).
    order = Window.partitionBy("station_id", "year", "metric").orderBy(F.col("year_month").asc_nulls_last())
    labels = {m: label for m, _, label in REPORT_METRICS}
    label = F.create_map(*[x for m, lab in labels.items() for x in (F.lit(m), F.lit(lab))])[F.col("metric")]
    return merged.select(
        "station_id",
        "year",
        "metric",
        label.alias("label"),
        F.row_number().over(order).alias("position"),
        "year_month",
        "value",
        _title().alias("title"),
        _path().alias("path"),
    )


def rounded_from_summary(summary: DataFrame) -> DataFrame:
    """Round a typed summary for reports, reading each float from its shortest decimal text.

    A float widened directly to double (0.35f -> 0.3499999940395355) would round
    differently from the value the summary text shows; going through the text
    keeps the two in step.
    """
    def as_text_double(c: str) -> Column:
        return text_to_report_value(F.col(c).cast("string"))

    return summary.select(
        *KEYS, *[round_half_even_tenths(as_text_double(src)).alias(name) for name, src, _ in REPORT_METRICS]
    )
