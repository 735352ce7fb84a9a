"""Schemas of the data roadflow reads and writes."""

from pyspark.sql import types as T

#: One message as delivered by the readings topic.
MESSAGE_SCHEMA = T.StructType([T.StructField("value", T.BinaryType())])

#: A reading as sent on the wire: the event time is still text.
WIRE_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("avg_speed", T.DoubleType()),
])

#: A reading with its event time parsed.
READING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("avg_speed", T.DoubleType()),
])

#: A per-sensor window aggregate.
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("total_vehicles", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
])

#: The stored window log: window rows stamped with the micro-batch that wrote them.
WINDOW_LOG_SCHEMA = T.StructType(WINDOW_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

WINDOW_COLUMNS = [f.name for f in WINDOW_SCHEMA.fields]
WINDOW_LOG_COLUMNS = [f.name for f in WINDOW_LOG_SCHEMA.fields]

#: Hourly volume and peak-hour reports.
HOURLY_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("total_vehicles", T.LongType()),
])

#: The sensor summary report.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("total_vehicles", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("critical_count", T.LongType()),
    T.StructField("report_date", T.DateType()),
])

#: Columns every window-based report needs.
REPORT_REQUIRED_COLUMNS = ("sensor_id", "window_start", "total_vehicles")
