"""Fixed schemas of the telemetry feed, its decoded records and the output tables.

Nothing is inferred: every source is read with one of these structs, and every
decoder works from the typed record struct declared here.
"""

from pyspark.sql import types as T

# Column layout of a broker topic, as Spark's Kafka source exposes it.
FEED = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Identity of one broker message; copies of a message agree on these.
MESSAGE_ID = ["topic", "partition", "offset"]

# Envelope wrapped around both key and value of a raw device message.
ENVELOPE = T.StructType(
    [
        T.StructField("schema", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Device record inside a room-sensor payload (numbers are integers here).
TEMPERATURE_DEVICE = T.StructType(
    [
        T.StructField("applicationVersion", T.IntegerType()),
        T.StructField("dateCode", T.StringType()),
        T.StructField("friendlyName", T.StringType()),
        T.StructField("hardwareVersion", T.IntegerType()),
        T.StructField("ieeeAddr", T.StringType()),
        T.StructField("manufacturerID", T.IntegerType()),
        T.StructField("manufacturerName", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("networkAddress", T.IntegerType()),
        T.StructField("powerSource", T.StringType()),
        T.StructField("stackVersion", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("zclVersion", T.IntegerType()),
    ]
)

# One room-sensor reading, in JSON field order.
TEMPERATURE_READING = T.StructType(
    [
        T.StructField("battery", T.IntegerType()),
        T.StructField("device", TEMPERATURE_DEVICE),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("linkquality", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("voltage", T.IntegerType()),
    ]
)

# Firmware update record inside a meter payload.
METER_UPDATE = T.StructType(
    [
        T.StructField("latest_version", T.DoubleType()),
        T.StructField("installed_version", T.DoubleType()),
        T.StructField("state", T.StringType()),
    ]
)

# Device record inside a meter payload (numbers are doubles here).
METER_DEVICE = T.StructType(
    [
        T.StructField("applicationVersion", T.DoubleType()),
        T.StructField("manufacturerName", T.StringType()),
        T.StructField("dateCode", T.StringType()),
        T.StructField("manufacturerID", T.DoubleType()),
        T.StructField("powerSource", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("networkAddress", T.DoubleType()),
        T.StructField("stackVersion", T.DoubleType()),
        T.StructField("ieeeAddr", T.StringType()),
        T.StructField("zclVersion", T.DoubleType()),
        T.StructField("hardwareVersion", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("softwareBuildID", T.StringType()),
        T.StructField("friendlyName", T.StringType()),
    ]
)

# One electricity-meter reading, in JSON field order. current_summ_delivered is
# the cumulative index in kWh; MOTDETAT and mot_d_etat are distinct fields.
METER_READING = T.StructType(
    [
        T.StructField("apparent_power", T.DoubleType()),
        T.StructField("last_seen", T.StringType()),
        T.StructField("rms_current", T.IntegerType()),
        T.StructField("MOTDETAT", T.StringType()),
        T.StructField("update", METER_UPDATE),
        T.StructField("active_register_tier_delivered", T.StringType()),
        T.StructField("rms_current_max", T.DoubleType()),
        T.StructField("mot_d_etat", T.StringType()),
        T.StructField("current_tarif", T.StringType()),
        T.StructField("linkquality", T.DoubleType()),
        T.StructField("current_summ_delivered", T.DoubleType()),
        T.StructField("device", METER_DEVICE),
        T.StructField("available_power", T.DoubleType()),
        T.StructField("update_available", T.StringType()),
        T.StructField("meter_serial_number", T.StringType()),
        T.StructField("warn_d_p_s", T.DoubleType()),
    ]
)

# One closed power window as published on the power topic.
POWER_MEASUREMENT = T.StructType(
    [
        T.StructField("currentSummDeliveredWh", T.LongType()),
        T.StructField("powerConsumedWh", T.LongType()),
        T.StructField("apparentPower", T.DoubleType()),
    ]
)

TEMPERATURES_TABLE = T.StructType(
    [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("room", T.StringType()),
        T.StructField("battery", T.IntegerType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("link_quality", T.IntegerType()),
        T.StructField("voltage", T.IntegerType()),
    ]
)

POWER_TABLE = T.StructType(
    [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("current_summ_delivered", T.LongType()),
        T.StructField("power_consumed", T.LongType()),
        T.StructField("apparent_power", T.DoubleType()),
    ]
)

PER_METER_POWER_TABLE = T.StructType(
    [
        T.StructField("meter", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("current_summ_delivered", T.LongType()),
        T.StructField("power_consumed", T.LongType()),
        T.StructField("apparent_power", T.DoubleType()),
    ]
)
