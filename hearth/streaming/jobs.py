"""Streaming jobs over a data folder: run, restart from the checkpoint, return the output table.

Each job streams its input table with ``availableNow`` (every file present is
consumed, then the query stops), then starts again from the same checkpoint:
the restart must neither repeat nor lose output. The result is the output
table as a consumer would read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import tables
from hearth.session import run_folder
from hearth.sources.feed import POWER_TOPIC, TEMPERATURE_TOPIC, table_path
from hearth.streaming import device_state, grace, queries as q


def _run(start, runs: int = 2) -> list:
    finished = []
    for _ in range(runs):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        finished.append(query)
    return finished


def temperature_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed streamed into the temperatures table, with quarantine, across a restart."""
    root = run_folder(spark, "temperature-ingest-stream")
    feed, out, bad, ck = (table_path(spark, data_dir, tables.DEVICE_FEED), q.folder(root, "temperatures"),
                          q.folder(root, "quarantine"), q.folder(root, "checkpoint"))
    _run(lambda: q.start_temperature_ingest(spark, feed, out, bad, ck))
    return spark.read.parquet(out).select(*q.TEMPERATURE_COLUMNS)


def meter_normalise_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded meter readings of the raw feed streamed into the meter topic folder."""
    root = run_folder(spark, "meter-normalise-stream")
    feed, out, bad, ck = (table_path(spark, data_dir, tables.DEVICE_FEED), q.folder(root, "sensors-linky"),
                          q.folder(root, "quarantine"), q.folder(root, "checkpoint"))
    _run(lambda: q.start_meter_normalise(spark, feed, out, bad, ck))
    return spark.read.parquet(out).select("key", "value", "timestamp")


def temperature_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature topic streamed into the temperatures table, exactly once across a restart."""
    root = run_folder(spark, "temperature-consumer-stream")
    src, ck = table_path(spark, data_dir, tables.TEMPERATURE_MESSAGES), q.folder(root, "checkpoint")
    _run(lambda: q.start_topic_consumer(spark, src, TEMPERATURE_TOPIC, root, ck))
    return spark.read.parquet(q.folder(root, "temperatures")).select(*q.TEMPERATURE_COLUMNS)


def power_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power topic streamed into the power table, exactly once across a restart."""
    root = run_folder(spark, "power-consumer-stream")
    src, ck = table_path(spark, data_dir, tables.POWER_MESSAGES), q.folder(root, "checkpoint")
    _run(lambda: q.start_topic_consumer(spark, src, POWER_TOPIC, root, ck))
    return spark.read.parquet(q.folder(root, "power")).select("observed_at", "current_summ_delivered", "power_consumed",
                                          "apparent_power")


POWER_COLUMNS = ["observed_at", "current_summ_delivered", "power_consumed", "apparent_power"]


def record_stream_metrics(spark: SparkSession, finished: list, totals: q.StreamTotals, path: str) -> None:
    """Write one row per run of a stream: micro-batches, input rows and readings dropped as late."""
    rows = [(i, *totals.of(query)) for i, query in enumerate(finished)]
    spark.createDataFrame(rows, "run INT, batches INT, input_rows BIGINT, dropped_as_late BIGINT").write.mode(
        "overwrite").parquet(path)


def power_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's meter readings rolled up as a stream; each closed window emitted once.

    Readings the watermark drops as late are reported per run in a metrics table
    next to the output.
    """
    root = run_folder(spark, "power-rollup-stream")
    out, ck = q.folder(root, "power"), q.folder(root, "checkpoint")
    with q.stream_totals(spark) as totals:
        finished = _run(lambda: q.start_power_stream(
            q.stream_meter_readings(q.feed_stream(spark, data_dir, tables.DEVICE_FEED)), out, ck))
        record_stream_metrics(spark, finished, totals, q.folder(root, "metrics"))
    return spark.read.parquet(out).select(*POWER_COLUMNS)


def power_rollup_from_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded meter topic rolled up as a stream; each closed window emitted once."""
    root = run_folder(spark, "power-topic-stream")
    out, ck = q.folder(root, "power"), q.folder(root, "checkpoint")
    _run(lambda: q.start_power_stream(
        q.stream_topic_meter_readings(q.feed_stream(spark, data_dir, tables.METER_MESSAGES)), out, ck))
    return spark.read.parquet(out).select(*POWER_COLUMNS)


def power_per_meter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter power windows of the raw feed as a stream; each closed window emitted once."""
    root = run_folder(spark, "power-per-meter-stream")
    out, ck = q.folder(root, "power"), q.folder(root, "checkpoint")

    def start():
        readings = q.stream_meter_readings(q.feed_stream(spark, data_dir, tables.DEVICE_FEED)).withColumn(
            "meter", F.col("meter_serial_number"))
        return q.start_power_stream(readings, out, ck, keys=["meter"])

    _run(start)
    return spark.read.parquet(out).select("meter", "window_start", *POWER_COLUMNS)


def dedup_consecutive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive index de-duplication as a stream with per-meter state, across a restart."""
    root = run_folder(spark, "dedup-stream")
    out, ck = q.folder(root, "kept"), q.folder(root, "checkpoint")
    _run(lambda: q.start_dedup_stream(q.stream_meter_readings(q.feed_stream(spark, data_dir, tables.DEVICE_FEED)),
                                      out, ck))
    return q.kept_readings(spark.read.parquet(out))


def power_rollup_with_grace(spark: SparkSession, data_dir: str, grace_minutes: int = 30) -> DataFrame:
    """Power windows of a stream that waits ``grace_minutes`` for late readings and counts those that came later still."""
    root = run_folder(spark, "power-grace-stream")
    readings = lambda: q.stream_meter_readings(q.feed_stream(spark, data_dir, tables.DEVICE_FEED))
    _run(lambda: grace.start_graced_power(readings(), root, q.folder(root, "checkpoint"), grace_minutes))
    return grace.graced_windows(spark, root)


def device_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known value of every device's fields, kept by a stream across a restart."""
    root = run_folder(spark, "device-state-stream")
    path, ck = q.folder(root, "state"), q.folder(root, "checkpoint")
    _run(lambda: device_state.start_device_state(q.feed_stream(spark, data_dir, tables.DEVICE_FEED), path, ck))
    return device_state.read_device_state(spark, path)


def telemetry_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole application as two chained streams over one feed, each with its own checkpoint.

    The feed stage decodes each micro-batch once and writes temperatures
    continuously, the quarantine and a narrow meter-readings table; the power
    stage streams those readings and emits each closed window once. Both are
    run, stopped and restarted. Returns one row per output table with its row count.
    """
    root = run_folder(spark, "application-stream")
    feed = table_path(spark, data_dir, tables.DEVICE_FEED)
    temps, readings, bad, power = (q.folder(root, n) for n in ("temperatures", "meter-readings", "quarantine", "power"))

    def feed_stage():
        return q.start_feed_stage(spark, feed, temps, readings, bad, q.folder(root, "checkpoint-feed"))

    def power_stage():
        return q.start_power_stream(q.read_readings_stream(spark, readings), power,
                                    q.folder(root, "checkpoint-power"))

    for _ in range(2):
        _run(feed_stage, runs=1)
        _run(power_stage, runs=1)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
             for n, p in (("temperatures", temps), ("power", power), ("quarantine", bad))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
