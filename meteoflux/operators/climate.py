"""Long-term views of the readings: monthly means, days and gaps, and readings that don't fit their month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions.calendar import utc_date
from meteoflux.operators.stats import label_months, lower_median, monthly_mean, value_histogram, with_month_index

#: A reading is suspect from this many times the usual distance on.
TIMES_SPREAD = 5
#: The feed's value for a missing measurement.
MISSING_VALUE = -999.0


def suspect_readings(readings: DataFrame, times: float = TIMES_SPREAD) -> DataFrame:
    """Readings further from their station-month's median than ``times`` the median distance there.

    ``readings`` keeps its columns and gains ``median_temperature`` and
    ``spread``, the median distance. Both medians are lower ones and come from
    the month's value histogram, so no reading is sorted. Readings without a
    station, time or number are neither counted nor listed, and months whose
    spread is 0 list none.
    """
    month = ["station_id", "month_index"]
    usable = F.col("station_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    known = with_month_index(readings.where(usable))
    hist = value_histogram(known, month)
    middle = lower_median(hist, month, "temperature").withColumnRenamed("median", "median_temperature")
    distance = F.abs(F.col("temperature").cast("double") - F.col("median_temperature").cast("double"))
    distances = hist.join(middle, month).groupBy(*month, "median_temperature", distance.alias("distance")).agg(F.sum("count").alias("count"))
    limits = lower_median(distances, [*month, "median_temperature"], "distance").withColumnRenamed("median", "spread").where("spread > 0")
    return known.join(limits, month).where(distance > times * F.col("spread")).select(*readings.columns, "median_temperature", "spread")


def usable_monthly_means(readings: DataFrame) -> DataFrame:
    """``station_id, year, year_month, month`` (1 to 12) and ``average_temperature`` of the months that have one."""
    keyed = with_month_index(readings.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()))
    means = monthly_mean(keyed, ["station_id", "month_index"]).where(F.col("average_temperature").isNotNull() & ~F.isnan("average_temperature"))
    return label_months(means.withColumn("month", F.pmod("month_index", F.lit(12)) + 1))


def _against_normal(readings: DataFrame) -> DataFrame:
    """Usable monthly means with the station's mean for that calendar month, the years it comes from, and the difference."""
    all_years = Window.partitionBy("station_id", "month")
    normal = F.avg("average_temperature").over(all_years)
    means = usable_monthly_means(readings).withColumns({"normal_temperature": normal, "years": F.count("*").over(all_years)})
    return means.withColumn("anomaly", F.col("average_temperature") - F.col("normal_temperature"))


def temperature_anomalies(readings: DataFrame) -> DataFrame:
    """How far each monthly mean lies from the station's mean for that calendar month over all its years."""
    return _against_normal(readings).select(
        "station_id", "year_month", "month", "average_temperature", "normal_temperature", "years", "anomaly"
    )


def missing_months(readings: DataFrame) -> DataFrame:
    """Estimated monthly means for the months that a station lacks between its first and its last.

    The estimate is the station's usual value for the calendar month plus the mean
    anomaly of the ``stations`` that have that month. Months without either are left
    out. Gaps are found between neighbouring months of a station and spread into
    single months, so no table of all stations and months is made.
    """
    means = _against_normal(readings).withColumn("month_index", F.col("year") * 12 + F.col("month") - 1).checkpoint()  # three uses
    others = means.groupBy("month_index").agg(F.avg("anomaly").alias("shift"), F.count("*").alias("stations"))
    normals = means.groupBy("station_id", "month").agg(F.first("normal_temperature").alias("normal_temperature"))
    following = F.lead("month_index").over(Window.partitionBy("station_id").orderBy("month_index"))
    gaps = means.select("station_id", "month_index", following.alias("next")).where("next > month_index + 1")
    months = gaps.select("station_id", F.explode(F.sequence(F.col("month_index") + 1, F.col("next") - 1)).alias("month_index"))
    found = months.join(others, "month_index").withColumn("month", F.pmod("month_index", F.lit(12)) + 1).join(normals, ["station_id", "month"])
    estimate = (F.col("normal_temperature") + F.col("shift")).alias("estimated_temperature")
    return label_months(found).select("station_id", "year", "year_month", estimate, "stations")


def daily_extremes(readings: DataFrame) -> DataFrame:
    """``station_id, day, low, high`` of every UTC day on which a station measured anything."""
    temperature = F.col("temperature")
    measured = temperature.isNotNull() & ~F.isnan(temperature) & (temperature != MISSING_VALUE)
    known = readings.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull() & measured)
    return known.groupBy("station_id", utc_date(F.col("timestamp")).alias("day")).agg(F.min(temperature).alias("low"), F.max(temperature).alias("high"))


def climate_days(readings: DataFrame) -> DataFrame:
    """Days of each station and year by the usual thresholds: frost, ice, summer and hot days, and tropical nights."""
    return daily_extremes(readings).groupBy("station_id", F.year("day").alias("year")).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("low") < 0).alias("frost_days"),
        F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") >= 25).alias("summer_days"),
        F.count_if(F.col("high") >= 30).alias("hot_days"),
        F.count_if(F.col("low") >= 20).alias("tropical_nights"),
    )


def station_outages(readings: DataFrame) -> DataFrame:
    """Runs of days without a measurement between two days with one, and how many whole months each holds.

    Readings become days before they are ordered, so a station's task gets one short row per day.
    """
    following = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    gaps = daily_extremes(readings).select("station_id", "day", following.alias("next")).where(F.date_diff("next", "day") > 1)
    month_of_next, month_of_day = (F.year(c) * 12 + F.month(c) for c in ("next", "day"))
    return gaps.select(
        "station_id",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("next", 1).alias("last_day"),
        (F.date_diff("next", "day") - 1).cast("long").alias("days"),
        F.greatest(F.lit(0), month_of_next - month_of_day - 1).cast("long").alias("empty_months"),
    )


def station_trends(readings: DataFrame) -> DataFrame:
    """Degrees per decade of each station: ``station_id, trend, pairs, months``.

    Any two years of the same calendar month give a slope, and the trend is ten
    times the lower median of all slopes, so that neither the seasons nor a few
    bad months matter. A station and calendar month has one mean per year, which
    bounds its pairs. Stations without a pair are left out.
    """
    by_year = F.sort_array(F.collect_list(F.struct("year", "average_temperature")))
    series = usable_monthly_means(readings).groupBy("station_id", "month").agg(by_year.alias("means")).where(F.size("means") > 1)

    def slopes(early, i):
        later = F.slice("means", i + 2, F.size("means"))
        return F.transform(later, lambda late: (late["average_temperature"] - early["average_temperature"]) / (late["year"] - early["year"]))

    every = series.select("station_id", F.posexplode(F.flatten(F.transform("means", slopes))).alias("place", "slope"), F.size("means").alias("months"))
    months = F.sum(F.when(F.col("place") == 0, F.col("months")))
    middle = F.expr("percentile_disc(0.5) within group (order by slope)")
    return every.groupBy("station_id").agg((10 * middle).alias("trend"), F.count("*").alias("pairs"), months.alias("months"))
