"""Writers: broker records, Parquet tables, JDBC tables and idempotent appends.

Published records use the broker column layout with an identity of their own and carry
the source event time in ``timestamp``, so that a consumer reading the published
folder or topic sees the same event time as the producer did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.json_codec import encode_json
from hearth.functions.scalars import METER_KEY, MINUTE_MS
from hearth.schemas import MESSAGE_ID
from hearth.session import checkpointed
from hearth.sources.feed import EVENT_TIME_HEADER, POWER_TOPIC, path_exists


RECORD = ["topic", "partition", "offset", "key", "value", "timestamp"]


def power_records(power: DataFrame, minutes: int, key: str = METER_KEY) -> DataFrame:
    """Power rows as broker records: the measurement as JSON, event time = observed_at.

    A window has one row, so its number since the epoch serves as a stable offset.
    """
    measurement = F.struct(
        F.col("current_summ_delivered").alias("currentSummDeliveredWh"),
        F.col("power_consumed").alias("powerConsumedWh"),
        F.col("apparent_power").alias("apparentPower"),
    )
    window = F.floor(F.unix_millis("observed_at") / F.lit(int(minutes) * MINUTE_MS)).cast("bigint")
    return power.select(F.lit(POWER_TOPIC).alias("topic"), F.lit(0).alias("partition"), window.alias("offset"),
                        F.lit(key).alias("key"), encode_json(measurement).alias("value"),
                        F.col("observed_at").alias("timestamp"))


def write_records(records: DataFrame, path: str) -> None:
    """Add broker records to a topic folder that consumers can read; records already there are left out."""
    rows = records.select("topic", "partition", "offset", F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), "timestamp")
    append_new(rows, path, MESSAGE_ID)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records to Kafka; needs the spark-sql-kafka package on the classpath.

    Spark's Kafka writer sets the record time itself, so the event time travels
    in a header named ``event_time`` (epoch milliseconds as text).
    """
    headers = F.array(F.struct(F.lit(EVENT_TIME_HEADER).alias("key"),
                               F.unix_millis("timestamp").cast("string").cast("binary").alias("value")))
    (records.select("key", "value", headers.alias("headers"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("includeHeaders", "true").save())


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Append rows to a database table in batches, one transaction per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    rows.write.jdbc(url, table, mode="append", properties=props)


def append_new(rows: DataFrame, path: str, key_cols: list[str], partition_col: str | None = None,
               opened: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append rows whose key is not yet in the table at ``path``; a rerun adds nothing twice.

    The rows are made unique on ``key_cols`` and written to the checkpoint folder once.
    Of the existing table only what can hold the same keys is read: the partitions of
    ``partition_col`` (a day that the key determines) that occur in the rows, or, without
    one, the row groups within the rows' span of ``timestamp``.

    ``opened`` makes the table's rows from the new ones just before they are written, where one
    of these stands for many; it keeps ``key_cols`` and ``partition_col``.
    """
    spark = rows.sparkSession
    fresh = checkpointed(rows.dropDuplicates(key_cols))
    columns = fresh.columns
    if path_exists(spark, path):
        held = fresh.select(*dict.fromkeys([*key_cols, partition_col or "timestamp"]))
        existing = spark.read.schema(held.schema).parquet(path)
        if partition_col:
            # One entry per calendar day of the rows, as literals that prune partitions.
            days = [r[0] for r in fresh.select(partition_col).distinct().toLocalIterator()]
            existing = existing.filter(F.col(partition_col).isin(days))
        else:
            first, last = fresh.agg(F.min("timestamp"), F.max("timestamp")).first()
            existing = existing.filter(F.col("timestamp").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(existing.select(*key_cols), key_cols, "left_anti")
    fresh = fresh.select(*columns)
    writer = (opened(fresh) if opened else fresh).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
