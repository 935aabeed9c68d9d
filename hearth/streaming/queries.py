"""Structured Streaming versions of the jobs, checkpointed and restartable.

Stateless streams (ingestion, normalisation, topic consumers) write each
micro-batch with :func:`hearth.sources.sinks.append_new`, keyed by the broker
message identity, so a replayed micro-batch or a re-read message never adds a
row twice: exactly-once output without keeping per-message state in the
stream. Windowed power streams use a zero-delay event-time watermark (the
no-grace rule), emit each window once in append mode, and write through the
checkpointed file sink.
"""

from __future__ import annotations

import os
import threading
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from hearth import schemas
from hearth.functions.scalars import kwh_to_wh, utc_day
from hearth.operators.readings import METER_FIELDS
from hearth.operators.validation import classify, routed_readings
from hearth.operators.windows import DEFAULT_MINUTES, window_of
from hearth.sources.feed import METER_TOPIC, read_topic_stream
from hearth.sources.sinks import append_new

IDENTITY = schemas.MESSAGE_ID
# Fields of decoded readings that the temperatures table and the power windows are made of.
ROOM_FIELDS = ("battery", "humidity", "temperature", "linkquality", "voltage")
POWER_FIELDS = ("meter_serial_number", "current_summ_delivered", "apparent_power")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


# ---------------------------------------------------------------- stateless streams


def classified_batch(batch: DataFrame, temperature_fields: Iterable[str] = (), meter_fields: Iterable[str] = ()) -> DataFrame:
    """Every message of one micro-batch classified once (route, reason, decoded readings), kept in memory.

    Both the table rows and the quarantine rows of the batch are taken from it,
    so each payload of the batch is decoded once. Only what these rows hold is kept:
    the named fields of valid readings, and the topic and raw bytes of rejected messages.
    """
    rejected = F.col("reason").isNotNull()

    def reading(route: str, fields: Iterable[str]) -> list[Column]:
        name = f"{route}_reading"
        held = F.struct(*[F.col(name)[f].alias(f) for f in fields])
        return [F.when(~rejected & (F.col("route") == route), held).alias(name)] if fields else []

    return classify(batch).select(
        *IDENTITY, "timestamp", "route", "reason", "room",
        *reading("temperature", temperature_fields), *reading("meter", meter_fields),
        *[F.when(rejected, F.col(c)).alias(c) for c in ("device_topic", "key", "value")]).persist()


def temperature_batch_rows(classified: DataFrame) -> DataFrame:
    """Temperature rows of one classified micro-batch with message identity and day."""
    r = F.col("temperature_reading")
    rows = classified.filter((F.col("route") == "temperature") & F.col("reason").isNull())
    return rows.select(
        *IDENTITY, F.col("timestamp").alias("observed_at"), "room", r.battery.alias("battery"),
        r.humidity.alias("humidity"), r.temperature.alias("temperature"),
        r.linkquality.alias("link_quality"), r.voltage.alias("voltage"),
    ).withColumn("day", utc_day(F.col("observed_at")))


def rejected_batch_rows(classified: DataFrame) -> DataFrame:
    rejected = classified.filter(F.col("reason").isNotNull())
    return rejected.select(*IDENTITY, "timestamp", "device_topic", "reason", "key", "value").withColumn(
        "day", utc_day(F.col("timestamp")))


def start_temperature_ingest(spark: SparkSession, feed_path: str, table_path: str, quarantine_path: str,
                             checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the raw feed into the temperatures table, rejected messages into quarantine."""

    def write(batch: DataFrame, _epoch: int) -> None:
        classified = classified_batch(batch, temperature_fields=ROOM_FIELDS)
        append_new(temperature_batch_rows(classified), table_path, IDENTITY, "day")
        append_new(rejected_batch_rows(classified), quarantine_path, IDENTITY, "day")
        classified.unpersist()

    stream = read_topic_stream(spark, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def meter_batch_records(classified: DataFrame) -> DataFrame:
    """Decoded meter readings of one classified micro-batch as broker records, with identity and day."""
    from hearth.functions.json_codec import encode_json
    from hearth.functions.scalars import METER_KEY

    rows = classified.filter((F.col("route") == "meter") & F.col("reason").isNull())
    reading = F.col("meter_reading")
    value = F.struct(*[reading[f].alias(f) for f in METER_FIELDS])
    return rows.select(F.lit(METER_TOPIC).alias("topic"), "partition", "offset", F.lit(METER_KEY).alias("key"),
                       encode_json(value).alias("value"), "timestamp").withColumn("day", utc_day(F.col("timestamp")))


def start_meter_normalise(spark: SparkSession, feed_path: str, topic_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream decoded meter readings of the raw feed into the meter topic folder, keeping event time."""

    def write(batch: DataFrame, _epoch: int) -> None:
        classified = classified_batch(batch, meter_fields=METER_FIELDS)
        append_new(meter_batch_records(classified), topic_path, IDENTITY, "day")
        append_new(rejected_batch_rows(classified), quarantine_path, IDENTITY, "day")
        classified.unpersist()

    stream = read_topic_stream(spark, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


READINGS_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, meter_serial_number STRING, wh BIGINT, "
    "apparent_power DOUBLE, day DATE"
)


def meter_batch_readings(classified: DataFrame) -> DataFrame:
    """Narrow meter readings of one classified micro-batch: identity, event time, meter, wh, power."""
    m = F.col("meter_reading")
    rows = classified.filter((F.col("route") == "meter") & F.col("reason").isNull())
    return rows.select(*IDENTITY, F.col("timestamp").alias("ts"), m.meter_serial_number.alias("meter_serial_number"),
                       kwh_to_wh(m.current_summ_delivered).alias("wh"), m.apparent_power.alias("apparent_power")
                       ).withColumn("day", utc_day(F.col("ts")))


def start_feed_stage(spark: SparkSession, feed_path: str, temperatures_path: str, readings_path: str,
                     quarantine_path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """First stage of the streaming application: decode each micro-batch of the raw feed once.

    Writes the temperatures table, the quarantine and a narrow table of meter
    readings (each message once), which the power stage streams in turn.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        classified = classified_batch(batch, ROOM_FIELDS, POWER_FIELDS)
        append_new(temperature_batch_rows(classified), temperatures_path, IDENTITY, "day")
        append_new(meter_batch_readings(classified), readings_path, IDENTITY, "day")
        append_new(rejected_batch_rows(classified), quarantine_path, IDENTITY, "day")
        classified.unpersist()

    stream = read_topic_stream(spark, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_readings_stream(spark: SparkSession, readings_path: str) -> DataFrame:
    """Stream the narrow meter readings written by :func:`start_feed_stage`."""
    return spark.readStream.schema(READINGS_SCHEMA).parquet(readings_path).drop("day")


def start_topic_consumer(spark: SparkSession, topic_path: str, name: str, folder: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the republished topic ``name`` into its table below ``folder``, unreadable messages into quarantine there."""
    from hearth.plans.topics import load_topic

    def write(batch: DataFrame, _epoch: int) -> None:
        load_topic(batch, name, folder)

    stream = read_topic_stream(spark, topic_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


# ---------------------------------------------------------------- windowed power streams


def stream_meter_readings(stream: DataFrame) -> DataFrame:
    """Valid meter readings of a raw-feed stream (no de-duplication; see :func:`windowed_power`)."""
    rows = routed_readings(stream, "meter", "quarantine")
    reading = F.col("meter_reading")
    return rows.select(*IDENTITY, F.col("timestamp").alias("ts"),
                       *[reading[f].alias(f) for f in METER_FIELDS]).withColumn(
        "wh", kwh_to_wh(F.col("current_summ_delivered")))


def stream_topic_meter_readings(stream: DataFrame) -> DataFrame:
    """Meter readings of a decoded meter-topic stream."""
    from hearth.operators.decode import decode_topic_values

    decoded = decode_topic_values(stream, schemas.METER_READING).filter(~F.col("reading_error"))
    r = F.col("reading")
    return decoded.select(*IDENTITY, F.col("timestamp").alias("ts"), *[r[f].alias(f) for f in METER_FIELDS]).withColumn(
        "wh", kwh_to_wh(F.col("current_summ_delivered")))


def windowed_power(readings: DataFrame, keys: list[str] | None = None, minutes: int = DEFAULT_MINUTES,
                   grace_seconds: int = 0) -> DataFrame:
    """Power rows per key and window from a reading stream, each emitted once when its window closes.

    The watermark trails the greatest event time seen by ``grace_seconds`` (no
    grace by default). Copies of a message are removed per window, so the
    de-duplication state of a window is dropped together with the window; a copy
    arriving after its window closed is dropped as late, like any late reading.
    """
    keys = list(keys or [])
    marked = readings.withWatermark("ts", f"{int(grace_seconds)} seconds").withColumn(
        "window", window_of(F.col("ts"), minutes))
    # Reading time without event-time marking, so that the window is the only event-time column.
    timed = marked.withColumn("reading_ts", F.col("ts") + F.make_dt_interval()).drop("ts")
    unique = timed.dropDuplicates(IDENTITY + ["window"])
    grouped = unique.groupBy(*keys, "window").agg(
        F.max("reading_ts").alias("observed_at"), F.max("wh").alias("current_summ_delivered"),
        F.try_subtract(F.max("wh"), F.min("wh")).alias("power_consumed"), F.avg("apparent_power").alias("apparent_power"),
        F.count(F.lit(1)).alias("readings"))
    return grouped.select(*keys, F.col("window.start").alias("window_start"), "observed_at",
                          "current_summ_delivered", "power_consumed", "apparent_power", "readings")


def start_power_stream(readings: DataFrame, table_path: str, checkpoint: str, keys: list[str] | None = None,
                       minutes: int = DEFAULT_MINUTES, grace_seconds: int = 0, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append closed power windows of a reading stream to a Parquet table (exactly once)."""
    rows = windowed_power(readings, keys, minutes, grace_seconds)
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


class StreamTotals(StreamingQueryListener):
    """Adds up every progress report of the streams that run while it is attached.

    A query itself only remembers its latest reports.
    """

    def __init__(self):
        self.batches, self.input_rows, self.dropped_as_late = Counter(), Counter(), Counter()
        self._ended = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run = str(progress.runId)
        self.batches[run] += 1
        self.input_rows[run] += int(progress.numInputRows)
        self.dropped_as_late[run] += sum(int(op.numRowsDroppedByWatermark) for op in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, patience: float = 60) -> tuple[int, int, int]:
        """Micro-batches, input rows and rows dropped as late of a finished query; reports arrive a little after its end."""
        run = str(query.runId)
        if not self._ended[run].wait(patience):
            raise TimeoutError(f"no final report of stream {run}")
        return self.batches[run], self.input_rows[run], self.dropped_as_late[run]


@contextmanager
def stream_totals(spark: SparkSession) -> Iterator[StreamTotals]:
    """Totals of all streams that run inside the ``with`` block."""
    totals = StreamTotals()
    spark.streams.addListener(totals)
    try:
        yield totals
    finally:
        spark.streams.removeListener(totals)


# ---------------------------------------------------------------- consecutive de-duplication


DEDUP_OUTPUT = ("partition INT, offset BIGINT, meter STRING, ts TIMESTAMP, current_summ_delivered DOUBLE, topic STRING, "
                "compared_with BIGINT, kept BOOLEAN")
DEDUP_STATE = "offsets ARRAY<BIGINT>, kwh ARRAY<DOUBLE>, times ARRAY<BIGINT>, cut BOOLEAN"


def consecutive_dedup_stream(readings: DataFrame) -> DataFrame:
    """Stream of decisions of the consecutive de-duplication, per meter serial and feed partition.

    A reading that arrives out of order can change the decision on a later one, which is
    then told again; :func:`kept_readings` takes the last word on each.
    """
    from pyspark import cloudpickle

    from hearth.streaming import dedup_state

    cloudpickle.register_pickle_by_value(dedup_state)
    keyed = readings.select("partition", "offset", F.col("meter_serial_number").alias("meter"), "ts",
                            "current_summ_delivered", "topic")
    return keyed.groupBy("meter", "topic", "partition").applyInPandasWithState(
        dedup_state.decide_changed_indexes, DEDUP_OUTPUT, DEDUP_STATE, "append", "NoTimeout")


def kept_readings(decisions: DataFrame) -> DataFrame:
    """The readings that the de-duplication keeps, each once, from the table of its decisions."""
    last = decisions.groupBy(*IDENTITY).agg(F.max_by(F.struct("meter", "ts", "current_summ_delivered", "kept"), "compared_with").alias("last"))
    return last.filter("last.kept").select("partition", "offset", "last.meter", "last.ts", "last.current_summ_delivered")


def start_dedup_stream(readings: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    rows = consecutive_dedup_stream(readings)
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def feed_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from hearth.sources.feed import table_path

    return read_topic_stream(spark, table_path(spark, data_dir, table), max_files_per_trigger)


def folder(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


TEMPERATURE_COLUMNS = ["observed_at", "room", "battery", "humidity", "temperature", "link_quality", "voltage"]


def start_kafka_sink(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Publish a stream of broker records (key, value, timestamp) to Kafka, event time in a header.

    Needs the spark-sql-kafka package on the classpath.
    """
    from hearth.sources.feed import EVENT_TIME_HEADER

    headers = F.array(F.struct(F.lit(EVENT_TIME_HEADER).alias("key"),
                               F.unix_millis("timestamp").cast("string").cast("binary").alias("value")))
    writer = (records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                             headers.alias("headers"))
              .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def start_jdbc_append(rows: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch of table rows to a database table, one transaction per partition.

    A replayed micro-batch can insert its rows again (at-least-once), as plain
    inserts do; the checkpointed Parquet sinks are the exactly-once option.
    """
    from hearth.sources.sinks import write_jdbc

    def write(batch: DataFrame, _epoch: int) -> None:
        write_jdbc(batch, url, table, properties)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()
