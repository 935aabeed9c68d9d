"""The last known value of every field of every device, kept up to date from the running feed.

Each micro-batch writes its newest value per device and field as one part of the state
table, and every ``MERGE_EVERY`` batches a part holds the whole state. Readers start at
the latest whole part, so neither a batch nor a reader goes through the feed's history.
A value counts by its event time, so the order in which batches see it does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.plans.measurements import measurements

MERGE_EVERY = 32
STATE = "device_topic STRING, field STRING, observed_at TIMESTAMP, partition INT, offset BIGINT, number DOUBLE, text STRING"


def newest_values(values: DataFrame) -> DataFrame:
    """One row per device topic and field: the value with the greatest event time, then place in the feed."""
    place = ["observed_at", "partition", "offset"]
    newest = F.max_by(F.struct(*place, "number", "text"), F.struct(*place))
    return values.groupBy("device_topic", "field").agg(newest.alias("v")).select("device_topic", "field", "v.*")


def _parts(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    rows = spark.read.schema(f"{STATE}, batch BIGINT").parquet(path)
    return rows.filter(F.col("batch").between(first, end - 1)).drop("batch")


def start_device_state(stream: DataFrame, path: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the state table at ``path`` from a raw-feed stream; a batch that is run again replaces its own part."""

    def write(batch: DataFrame, number: int) -> None:
        rows = newest_values(measurements(batch))
        if number and number % merge_every == 0:  # batches are numbered without gaps
            rows = newest_values(rows.unionByName(_parts(batch.sparkSession, path, number - merge_every, number)))
        rows.write.mode("overwrite").parquet(f"{path}/batch={number}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_device_state(spark: SparkSession, path: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """The state table as it is now, one row per device topic and field."""
    last = spark.read.schema(f"{STATE}, batch BIGINT").parquet(path).agg(F.max("batch")).first()[0] or 0
    rows = newest_values(_parts(spark, path, last - last % merge_every, last + 1))
    return rows.select("device_topic", "field", "observed_at", "number", "text")
