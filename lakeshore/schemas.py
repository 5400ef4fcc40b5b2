"""Column lists and declared schemas of the stored layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a delivered event record, in file order.
EVENT_FIELDS = [
    "event_id",
    "event_time_utc",
    "ingested_at_utc",
    "user_id",
    "event_type",
    "page",
    "referrer",
    "device",
    "country",
    "error_code",
]

EVENT_JSON_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_FIELDS])

# Raw and staged event tables: the record with typed times plus lineage.
EVENT_COLUMNS = EVENT_FIELDS + ["source_file", "loaded_at"]
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time_utc", T.TimestampType()),
        T.StructField("ingested_at_utc", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The four event types that the daily mart counts by name.
COUNTED_EVENT_TYPES = {"page_views": "page_view", "clicks": "click", "signups": "signup", "errors": "error"}

# Hourly readings, raw and staged.
READING_COLUMNS = ["station_id", "datetime_utc", "temperature_c", "humidity_pct", "source_file", "ingested_at"]
READING_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("datetime_utc", T.TimestampType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Run-to-failure text: unit, cycle, three operating settings, 21 sensors.
CYCLE_VALUE_COLUMNS = [f"op_setting_{i}" for i in range(1, 4)] + [f"sensor_{i}" for i in range(1, 22)]
CYCLE_INPUT_COLUMNS = ["unit", "cycle"] + CYCLE_VALUE_COLUMNS
CYCLE_COLUMNS = CYCLE_INPUT_COLUMNS + ["source_file", "loaded_at"]
CYCLE_SCHEMA = T.StructType(
    [T.StructField("unit", T.IntegerType()), T.StructField("cycle", T.IntegerType())]
    + [T.StructField(name, T.DoubleType()) for name in CYCLE_VALUE_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

# Sensors kept as model inputs.
FEATURE_SENSORS = [2, 3, 4, 7, 11, 12, 15, 20, 21]
SENSOR_COLUMNS = [f"sensor_{n}" for n in FEATURE_SENSORS]
DELTA_COLUMNS = [f"sensor_{n}_delta" for n in FEATURE_SENSORS]
ROLLMEAN_COLUMNS = [f"sensor_{n}_rollmean_5" for n in FEATURE_SENSORS]
# The 27 model inputs in training order.
MODEL_FEATURES = SENSOR_COLUMNS + DELTA_COLUMNS + ROLLMEAN_COLUMNS

# A series is one engine unit within one delivered file.
SERIES_KEYS = ["source_file", "unit"]
FEATURE_KEYS = ["source_file", "unit", "cycle"]
FEATURE_COLUMNS = FEATURE_KEYS + ["rul"] + MODEL_FEATURES

CHECK_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
