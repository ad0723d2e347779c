"""Monthly temperature statistics per station.

All statistics run over a value histogram: rows are first counted per group
and distinct value (``groupBy(keys, value).count()``), which Spark aggregates
partially on the map side before the shuffle. A group's later work is bounded
by its number of distinct values, not its number of rows, so a station that
holds a large share of the data does not turn into one huge task.

From the histogram, one window partitioned by the group keys gives each
value's running count, and a single aggregate on the same keys (no further
shuffle: the window output is already partitioned by those keys) produces

* mean = sum(value * count) / sum(count)
* range = max - min in 32-bit float arithmetic
* lower median = the smallest value whose running count reaches ceil(n / 2)
* mode = the largest value whose count equals the group's top count

Value order follows Spark's float order: NaN above every number, -0.0 equal
to 0.0 (grouping on a float normalises the two zeros).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions.calendar import calendar_year, month_label, utc_date
from meteoflux.functions.numbers import normalize_zero
from meteoflux.schemas import KEYS

VALUE = "temperature"


def with_calendar_keys(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``year`` and ``year_month`` (UTC) for the reading time ``ts``."""
    return readings.withColumn("year", calendar_year(F.col(ts))).withColumn(
        "year_month", month_label(F.col(ts))
    )


def with_month_index(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``month_index`` = year * 12 + month - 1 of the UTC month of ``ts``.

    Grouping on this int is cheaper than on the text label: the label is
    formatted once per group after aggregation instead of once per row.
    """
    d = utc_date(F.col(ts))
    return readings.withColumn("month_index", F.year(d) * 12 + F.month(d) - 1)


def label_months(df: DataFrame) -> DataFrame:
    """Replace ``month_index`` with ``year`` (int) and ``year_month`` ('yyyy-MM')."""
    idx = F.col("month_index")
    year = F.floor(idx / F.lit(12)).cast("int")
    month = idx - year * 12 + 1
    return (
        df.withColumn("year", year)
        .withColumn("year_month", F.when(idx.isNotNull(), F.format_string("%04d-%02d", year, month)))
        .drop("month_index")
    )


def monthly_statistics(
    readings: DataFrame, extra_keys: Sequence[str] = (), ts: str = "timestamp", value: str = VALUE
) -> DataFrame:
    """The monthly summary of readings that carry a timestamp, keyed by
    ``extra_keys`` plus station and UTC calendar month."""
    keys = [*extra_keys, "station_id", "month_index"]
    hist = value_histogram(with_month_index(readings, ts), keys, value)
    return label_months(summarize_histogram(hist, keys, value)).select(
        *extra_keys, *KEYS, "average_temperature", "temperature_range", "median_temperature", "mode_temperature"
    )


def value_histogram(
    rows: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE, count: str = "count"
) -> DataFrame:
    """Rows per group and distinct value. Null is a value; -0.0 and 0.0 are one value."""
    v = normalize_zero(F.col(value)).alias(value)
    return rows.groupBy(*[F.col(k) for k in keys], v).agg(F.count(F.lit(1)).alias(count))


def _stats_from_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, count: str, mode: str | None
) -> DataFrame:
    """Aggregate a histogram to mean, range, lower median and, optionally, a mode.

    ``mode`` is ``"values"`` (nulls ignored), ``"with_nulls"`` (null counted as
    a value, losing ties) or None. The group's top count comes from the same
    window as the running counts; the mode is then the largest value holding
    that count, so every output column is a plain numeric aggregate.
    """
    v = F.col(value)
    present = F.when(v.isNotNull(), F.col(count)).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(v.asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # All frames share one partitioning and order, so Spark evaluates them in one Window operator.
    ranked = hist.withColumn("_cum", F.sum(present).over(running)).withColumn("_n", F.sum(present).over(whole))
    if mode == "values":
        ranked = ranked.withColumn("_top", F.max(F.when(v.isNotNull(), F.col(count))).over(whole))
    elif mode == "with_nulls":
        ranked = ranked.withColumn("_top", F.max(F.col(count)).over(whole))
    half = F.ceil(F.col("_n") / F.lit(2))
    aggs = [
        F.try_divide(F.sum(v.cast("double") * present), F.sum(present)).alias("average_temperature"),
        (F.max(v) - F.min(v)).cast("float").alias("temperature_range"),
        F.min(F.when(v.isNotNull() & (F.col("_cum") >= half), v)).alias("median_temperature"),
    ]
    if mode is not None:
        # Among the values holding the top count the largest wins (NaN above numbers);
        # max() skips null, so a null value only wins when it alone holds the top count.
        aggs.append(F.max(F.when(F.col(count) == F.col("_top"), v)).alias("mode_temperature"))
    return ranked.groupBy(*keys).agg(*aggs)


def summarize_histogram(hist: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE, count: str = "count") -> DataFrame:
    """Mean, range, lower median and largest-tie mode from a value histogram."""
    return _stats_from_histogram(hist, keys, value, count, mode="values").select(
        *keys, "average_temperature", "temperature_range", "median_temperature", "mode_temperature"
    )


def monthly_summary(readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE) -> DataFrame:
    """The four monthly statistics per group; null keys form their own groups.

    ``readings`` must already carry the key columns (see ``with_calendar_keys``).
    Nulls in ``value`` are ignored; a group with no value gets four nulls.
    """
    return summarize_histogram(value_histogram(readings, keys, value), keys, value)


def monthly_mean(readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE) -> DataFrame:
    """Unweighted mean of the non-null values per group, as double; NaN if any NaN.

    Mean is algebraic, so this is a single partial/final aggregate.
    """
    return readings.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("average_temperature"))


def monthly_range(readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE) -> DataFrame:
    """Maximum minus minimum per group in 32-bit float arithmetic; NaN if any NaN."""
    v = F.col(value)
    return readings.groupBy(*keys).agg((F.max(v) - F.min(v)).cast("float").alias("temperature_range"))


def monthly_median(readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest) per group, always an observed value."""
    hist = value_histogram(readings, keys, value)
    return _stats_from_histogram(hist, keys, value, "count", mode=None).select(*keys, "median_temperature")


def lower_median(hist: DataFrame, keys: Sequence[str], value: str, count: str = "count") -> DataFrame:
    """Per group, the smallest value that half of the group's rows or more don't exceed, as ``median``.

    ``hist`` holds distinct non-null values with their counts, so the work per
    group follows its distinct values.
    """
    ordered = Window.partitionBy(*keys).orderBy(value)
    below = F.sum(count).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(count).over(Window.partitionBy(*keys))
    ranked = hist.withColumn("_below", below).withColumn("_total", total)
    return ranked.where(2 * F.col("_below") >= F.col("_total")).groupBy(*keys).agg(F.min(value).alias("median"))


def approx_monthly_median(
    readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE, accuracy: int = 50_000
) -> DataFrame:
    """Approximate lower median per group from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so memory per group stays bounded whatever its
    size. With the default accuracy the rank error stays within n/10000, and
    groups below 10,000 values get the exact lower median. NaN is mapped to +inf
    (and +inf to a finite stand-in) for the sketch so that it ranks above
    every number, then mapped back.
    """
    v = F.col(value).cast("double")
    big = F.lit(1e300)
    key = F.when(F.isnan(v), F.lit(float("inf"))).when(v == F.lit(float("inf")), big).otherwise(v)
    approx = F.percentile_approx(key, 0.5, accuracy)
    back = F.when(approx == F.lit(float("inf")), F.lit(float("nan"))).when(approx == big, F.lit(float("inf"))).otherwise(approx)
    return readings.groupBy(*keys).agg(back.cast("float").alias("median_temperature"))


def rank_by_frequency(
    hist: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE, count: str = "count"
) -> DataFrame:
    """Rank each value of a group by count, then value, both descending; null last.

    Values are unique within a group, so ranks run 1, 2, 3, ... without ties.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(value).desc_nulls_last())
    return hist.withColumn("rank", F.rank().over(order))


def top_value_per_group(
    hist: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE, count: str = "count", alias: str = "mode_temperature"
) -> DataFrame:
    """The rank-1 value of each group: most frequent, ties to the largest, null counted but losing ties.

    Computed as ``max(struct(count, value))``, an aggregate Spark combines
    map-side; struct order puts null below every value, which is the tie rule.
    """
    best = F.max(F.struct(F.col(count), F.col(value)))
    return hist.groupBy(*keys).agg(best[value].alias(alias))


def grouped_mode(
    rows: DataFrame, keys: Sequence[str], value: str = VALUE, alias: str = "mode_temperature"
) -> DataFrame:
    """Most frequent value per group for any key list; null counts as a value and loses ties."""
    return top_value_per_group(value_histogram(rows, keys, value), keys, value, alias=alias)


def reference_monthly_summary(readings: DataFrame, keys: Sequence[str] = KEYS, value: str = VALUE) -> DataFrame:
    """Statistics plus the null-counting mode matched on the keys by equality.

    Equality never matches a null key, so a group with any null key gets a
    null mode. The match is one-to-one on the same keys, so it is computed in
    the same aggregate as the other statistics rather than with a join.
    """
    stats = _stats_from_histogram(value_histogram(readings, keys, value), keys, value, "count", mode="with_nulls")
    all_keys: Column = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    return stats.withColumn("mode_temperature", F.when(all_keys, F.col("mode_temperature")))
