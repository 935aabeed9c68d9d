"""Open the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.session import configure
from hearth.sources.feed import read_topic, table_path

DEVICE_FEED = "device_feed"
METER_MESSAGES = "meter_messages"
TEMPERATURE_MESSAGES = "temperature_messages"
POWER_MESSAGES = "power_messages"
MIXED_MESSAGES = "mixed_messages"


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Broker-layout table ``name`` of ``data_dir``, read with the fixed schema."""
    configure(spark)
    return read_topic(spark, table_path(spark, data_dir, name))


def device_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, DEVICE_FEED)


def meter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, METER_MESSAGES)


def temperature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, TEMPERATURE_MESSAGES)


def power_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, POWER_MESSAGES)
