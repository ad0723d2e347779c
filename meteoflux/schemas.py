"""Schemas and column names shared by every job."""

from pyspark.sql import types as T

# Group keys of the monthly statistics.
KEYS = ["station_id", "year", "year_month"]

# A decoded reading, as carried inside one message value.
READING = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("temperature", T.FloatType()),
    ]
)

# The message log, with the columns a Kafka source produces.
MESSAGE_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# History of saved read positions.
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField(
            "positions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("partition", T.StringType()),
                        T.StructField("next_offset", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

# Readings as the processing job lands them.
LANDED_READINGS = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

# One monthly summary row, typed.
MONTHLY_SUMMARY = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("average_temperature", T.DoubleType()),
        T.StructField("temperature_range", T.FloatType()),
        T.StructField("median_temperature", T.FloatType()),
        T.StructField("mode_temperature", T.FloatType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in MONTHLY_SUMMARY.fields]
STAT_COLUMNS = SUMMARY_COLUMNS[3:]

# The monthly summary as text, the way appended CSV files read back.
SUMMARY_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in SUMMARY_COLUMNS])

# Report metrics: short name, summary column and chart label.
REPORT_METRICS = [
    ("mean", "average_temperature", "Average Temperature"),
    ("mode", "mode_temperature", "Mode Temperature"),
    ("median", "median_temperature", "Median Temperature"),
]
