"""Read broker topics with a fixed schema, as batch or as a stream.

A topic is either a Kafka topic or a Parquet folder (or file) in Spark's Kafka
column layout: key, value, topic, partition, offset, timestamp. The schema is
fixed in advance and never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.json_codec import END_MILLIS, FIRST_MILLIS

# Topic names used by the application.
RAW_FEED_TOPIC = "zigbee2mqtt"
TEMPERATURE_TOPIC = "sensors-temperatures"
METER_TOPIC = "sensors-linky"
POWER_TOPIC = "sensors-power"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads the path from."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` or a folder ``name``."""
    file_form, folder_form = os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)
    return folder_form if not path_exists(spark, file_form) and path_exists(spark, folder_form) else file_form


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic folder or file with the fixed broker schema."""
    return spark.read.schema(schemas.FEED).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic folder with the fixed broker schema.

    A file source streams the files of a folder; a single file is streamed as
    the only matching file of its folder.
    """
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


# Header that carries a record's event time (epoch milliseconds as text) across a topic hop.
EVENT_TIME_HEADER = "event_time"


def with_event_time(records: DataFrame) -> DataFrame:
    """Take ``timestamp`` from the event-time header when present, else keep the broker time.

    Spark's Kafka writer stamps records with the time of writing, so republished
    records carry their source event time in a header; readers of republished
    topics prefer it.
    """
    header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(EVENT_TIME_HEADER))
    millis = F.get(header, 0)["value"].cast("string").try_cast("bigint")
    return records.withColumn("timestamp", F.coalesce(
        F.when((millis >= FIRST_MILLIS) & (millis < END_MILLIS), F.timestamp_millis(millis)), F.col("timestamp")))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True, **options) -> DataFrame:
    """Read a Kafka topic in the broker layout; needs the spark-sql-kafka package on the classpath.

    Headers are read so that a republished record's event time is kept.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("includeHeaders", "true"))
    if not stream:
        reader = reader.option("startingOffsets", "earliest")
    for key, value in options.items():
        reader = reader.option(key, value)
    return with_event_time(reader.load()).select(*[c.name for c in schemas.FEED.fields])


def as_text(df: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, unchanged; null stays null."""
    return df.withColumn("key_text", F.col("key").cast("string")).withColumn(
        "value_text", F.col("value").cast("string")
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); stored copies of a message are equal."""
    return df.dropDuplicates(schemas.MESSAGE_ID)


def feed_scan(raw: DataFrame) -> DataFrame:
    """The raw feed with key and value as text, one row per message."""
    return distinct_messages(
        as_text(raw).select("topic", "partition", "offset", "timestamp", "key_text", "value_text")
    )
