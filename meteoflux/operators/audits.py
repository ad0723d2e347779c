"""Checks of the feed and of what was made from it.

Repeated deliveries, lost readings, fields of the messages, landing delays and
gaps, burst by burst reports, and chart errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions.codec import decode_frame, one_json_object
from meteoflux.functions.numbers import decimal_cell_value, normalize_zero
from meteoflux.operators import reports, sessions, stats
from meteoflux.operators.messages import commit_batch_ranges
from meteoflux.operators.ranges import join_points_to_ranges, merged_ranges

POLL_SECONDS = 10


def redelivered_readings(log: DataFrame) -> DataFrame:
    """Log records that deliver a reading again, with the place of its first delivery.

    The deliveries of a station's reading time are numbered by arrival, then
    partition and offset. ``changed`` compares each temperature with the one
    delivered before it; null, NaN and zeros of either sign equal themselves.
    """
    keep = ("topic", "partition", "offset", "arrival")
    decoded = decode_frame(log.withColumnRenamed("timestamp", "arrival"), "value", keep)
    order = Window.partitionBy("topic", "station_id", "timestamp").orderBy("arrival", "partition", "offset")
    numbered = decoded.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "partition", "offset", "station_id", "timestamp",
        F.row_number().over(order).cast("long").alias("delivery"),
        F.first("partition").over(order).alias("first_partition"),
        F.first("offset").over(order).alias("first_offset"),
        (~F.col("temperature").eqNullSafe(F.lag("temperature").over(order))).alias("changed"),
    )
    return numbered.where("delivery > 1")


def message_fields(log: DataFrame) -> DataFrame:
    """The top-level fields of the messages by JSON type: ``field, type, messages, first_arrival, last_arrival``.

    ``type`` is string, boolean, null, object, array, integer (a number written
    without fraction and exponent) or decimal. Only complete JSON objects count; one
    that names a field twice counts both values.
    """
    text = one_json_object(F.col("value").cast("string"))

    def fields(values: str):
        return F.map_entries(F.from_json(text, f"map<string,{values}>", {"allowSingleQuotes": "false"}))

    # The typed value doesn't tell 1.0 from 1, so numbers are looked at as text.
    found = log.select("timestamp", F.inline(F.arrays_zip(fields("variant").alias("typed"), fields("string").alias("plain"))))
    kind = F.substring_index(F.substring_index(F.schema_of_variant("typed.value"), "<", 1), "(", 1)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    number = F.when(F.col("plain.value").rlike(r"^-?[0-9]+\z"), "integer").otherwise("decimal")
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in named.items() for x in pair])[F.coalesce(kind, F.lit("VOID"))], number)
    return found.groupBy(F.col("typed.key").alias("field"), kind.alias("type")).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")
    )


def lost_readings(log: DataFrame) -> DataFrame:
    """Readings that no record delivers in the valid form, but some record does in another.

    Such a record may hold numbers as strings, and its time as ``dd.MM.yyyy HH:mm`` or
    as the twelve digits ``yyyyMMddHHmm``, in UTC. Numbers that a float can't hold stay
    unread. Of several records, the one that arrived last counts (ties: larger partition, then offset).
    """
    keep = ("partition", "offset", "arrival", "value")
    decoded = decode_frame(log.withColumnRenamed("timestamp", "arrival"), "value", keep)
    complete = F.col("station_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    text = one_json_object(F.col("value").cast("string"))
    plain = F.from_json(text, "timestamp string, station_id string, temperature string", {"allowSingleQuotes": "false"})
    # Twelve digits are a date and time, though the decoder takes them for seconds, which then lie beyond the year 5000.
    twelve = r"^[0-9]{12}\z"
    sound = complete & F.when(F.unix_seconds("timestamp") < 10**11, True).otherwise(~plain["timestamp"].rlike(twelve))
    marked = decoded.withColumn("sound", F.coalesce(sound, F.lit(False))).withColumn("plain", F.when(~F.col("sound"), plain))

    def time(pattern: str, *places: int):
        """The time whose year, month, day, hour and minute start at these places of a text of this pattern."""
        parts = [F.substring("plain.timestamp", at, 4 if i == 0 else 2).cast("int") for i, at in enumerate(places)]
        return F.when(F.col("plain.timestamp").rlike(pattern), F.try_make_timestamp(*parts, F.lit(0).cast("decimal(16,6)"), F.lit("UTC")))

    digits = F.col("plain.timestamp").rlike(twelve)
    german = time(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}\z", 7, 4, 1, 12, 15)
    number = decimal_cell_value(F.col("plain.temperature")).cast("float")
    read = marked.select(
        F.coalesce("station_id", F.when(F.col("plain.station_id").rlike(r"^[0-9]+\z"), F.col("plain.station_id").try_cast("int"))).alias("station_id"),
        F.when(digits, time(".", 1, 5, 7, 9, 11)).otherwise(F.coalesce("timestamp", german)).alias("timestamp"),
        F.coalesce("temperature", F.when(F.abs(number) < float("inf"), number)).alias("temperature"),
        "sound", "arrival", "partition", "offset",
    ).where(complete)
    last = F.max(F.struct("arrival", "partition", "offset", "temperature")).alias("last")
    delivered = F.bool_or("sound").alias("delivered")
    return read.groupBy("station_id", "timestamp").agg(last, delivered).where(~F.col("delivered")).select(
        "station_id", "timestamp", "last.temperature", "last.partition", "last.offset"
    )


def landing_audit(log: DataFrame, landings: DataFrame) -> DataFrame:
    """Runs of log records that were not landed exactly once: ``partition, from_offset, until_offset, state, batches, messages``.

    ``state`` is repeated (in several batches), skipped (in none, though a later
    record was landed) or waiting. The ranges of all batches cut each partition into
    stretches held by the same number of batches, so that records only meet the one
    stretch that they lie in.
    """
    partition = F.col("partition").cast("long").alias("partition")
    ends = log.groupBy(partition).agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    ranges = merged_ranges(landings.select("landing_id", F.inline("ranges")), ["landing_id", "partition"], "from_offset", "until_offset")
    held = ranges.join(ends, "partition").select(  # one row per partition; ranges may reach beyond the log
        "partition", F.greatest("from_offset", "first").alias("lo"), F.least("until_offset", "end").alias("hi")
    ).where("lo < hi")
    edges = held.select("partition", F.inline(F.expr("array(struct(lo AS at, 1 AS step), struct(hi AS at, -1 AS step))")))
    edges = edges.unionByName(ends.select("partition", F.inline(F.expr("array(struct(first AS at, 0 AS step), struct(end AS at, 0 AS step))"))))
    order = Window.partitionBy("partition").orderBy("at")
    stretches = edges.groupBy("partition", "at").agg(F.sum("step").alias("step")).select(
        "partition", F.col("at").alias("lo"), F.lead("at").over(order).alias("hi"), F.sum("step").over(order).alias("batches")
    )
    stretches = stretches.where("hi IS NOT NULL").checkpoint()  # about two rows per landed range, used twice
    records = join_points_to_ranges(log.select(partition, "offset"), "offset", stretches, "lo", "hi", keys=["partition"])
    counted = records.groupBy("partition", "lo", "batches").agg(
        F.count("*").alias("messages"), F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )
    landed_until = F.max(F.when(F.col("batches") > 0, F.col("lo"))).over(Window.partitionBy("partition"))
    missing = F.when(F.col("lo") < landed_until, "skipped").otherwise("waiting")
    state = F.when(F.col("batches") > 1, "repeated").when(F.col("batches") == 0, missing).otherwise("once")
    order = Window.partitionBy("partition").orderBy("lo")
    known = F.struct("batches", "state")
    runs = counted.withColumn("state", state).withColumn("starts", ~known.eqNullSafe(F.lag(known).over(order)))
    runs = runs.withColumn("run", F.count_if("starts").over(order)).where("state != 'once'")
    return runs.groupBy("partition", "run", "state", "batches").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"), F.sum("messages").alias("messages")
    ).select(F.col("partition").cast("int").alias("partition"), "from_offset", "until_offset", "state", "batches", "messages")


def landing_lag(log: DataFrame, landings: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Per landing batch, how long after their arrival its records were landed, in seconds.

    Ranges of a batch that overlap are merged first, so that a record counts
    once there. A batch without records has no delays.
    """
    ranges = landings.select("landing_id", "landed_at", F.inline("ranges"))
    spans = merged_ranges(ranges, ["landing_id", "landed_at", "partition"], "from_offset", "until_offset")
    records = log.select(F.col("partition").cast("long").alias("partition"), "offset", F.unix_micros("timestamp").alias("arrival"))
    held = join_points_to_ranges(records, "offset", spans, "from_offset", "until_offset", keys=["partition"])
    delay = F.unix_micros("landed_at") - F.col("arrival")
    lags = held.groupBy("landing_id").agg(
        F.count("*").alias("messages"),
        (F.min(delay) / 1e6).alias("min_delay"),
        (F.avg(delay) / 1e6).alias("mean_delay"),
        (F.max(delay) / 1e6).alias("max_delay"),
        F.count_if(delay > poll_seconds * 1_000_000).alias("over_poll"),
    )
    none = F.lit(0).cast("long")
    return landings.select("landing_id", "landed_at").join(lags, "landing_id", "left").select(
        "landing_id", "landed_at", F.coalesce("messages", none).alias("messages"), "min_delay", "mean_delay", "max_delay",
        F.coalesce("over_poll", none).alias("over_poll"),
    )


def reports_due(log: DataFrame, gap_seconds: int = sessions.QUIET_SECONDS) -> DataFrame:
    """The station-year reports that each burst of arrivals affects, due when the burst is followed by quiet.

    Records are counted per arrival bucket, station and month before they meet
    their burst: a bucket never spans two bursts, so no task gets all arrivals of
    a topic. Only complete readings affect a report.
    """
    bursts = sessions.bucket_sessions(sessions.arrival_buckets(log, "timestamp", gap_seconds), gap_seconds).select("topic", "bucket", "quiet_at")
    arrived = log.withColumn("bucket", sessions.arrival_bucket(F.col("timestamp"), gap_seconds))
    readings = stats.with_month_index(decode_frame(arrived, "value", ("topic", "bucket"))).where(
        F.col("station_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    )
    months = readings.groupBy("topic", "bucket", "station_id", "month_index").agg(F.count("*").alias("readings"))
    per_month = months.join(bursts, ["topic", "bucket"]).groupBy("topic", "quiet_at", "station_id", "month_index").agg(F.sum("readings").alias("readings"))
    year = F.floor(F.col("month_index") / 12).cast("int").alias("year")
    per_year = per_month.groupBy("topic", "quiet_at", "station_id", year).agg(F.sum("readings").alias("readings"), F.count("*").alias("months"))
    first = F.min("quiet_at").over(Window.partitionBy("topic", "station_id", "year"))
    return per_year.withColumn("is_new", F.col("quiet_at") == first)


def chart_errors(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Report points averaged from several processing batches beside the value over all their readings.

    One histogram of the batches serves both values. The ranges of the saves
    always cover the log from its start to the highest position saved so far, so
    a record is new where it lies at or beyond that position; a later batch
    that reads it again does not count it again in the correct value.
    """
    month = ["station_id", "month_index"]
    tagged = join_points_to_ranges(log, "offset", commit_batch_ranges(commits), "lo", "hi", keys=["partition"])
    tagged = tagged.withColumn("is_new", (F.col("offset") >= F.col("peak")).cast("int"))
    readings = stats.with_month_index(decode_frame(tagged, "value", ("commit_id", "is_new")))
    value = normalize_zero(F.col("temperature")).alias("temperature")
    hist = readings.groupBy("commit_id", *month, value).agg(F.count("*").alias("count"), F.sum("is_new").alias("new"))
    hist = hist.checkpoint()  # both statistics start from it

    def points(rows: DataFrame, keys: list[str]) -> DataFrame:
        return reports.rounded_from_summary(stats.label_months(stats.summarize_histogram(rows, keys)))

    shown = reports.merge_partial_points(points(hist, ["commit_id", *month])).withColumnRenamed("value", "shown").drop("rows")
    whole = hist.where("new > 0").groupBy(*month, "temperature").agg(F.sum("new").alias("count"))
    metrics = [name for name, _, _ in reports.REPORT_METRICS]
    correct = points(whole, month).unpivot(["station_id", "year", "year_month"], metrics, "metric", "correct")
    parts = stats.label_months(hist.groupBy(*month).agg(F.count_distinct("commit_id").alias("parts"))).where("parts > 1")
    keys = ["station_id", "year", "year_month"]
    return shown.join(parts, keys).join(correct, [*keys, "metric"]).select("station_id", "year", "metric", "year_month", "parts", "shown", "correct")
