"""Readers: event time from headers, single-file streams, table locations."""

import datetime as dt
import os

import pytest

from pyspark.sql import types as T

from hearth.session import checkpoint_root
from hearth.sources.feed import EVENT_TIME_HEADER, table_path, with_event_time

HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))


def test_event_time_header_wins_over_broker_time(spark):
    written = dt.datetime(2025, 2, 3, 12, 0, 0)
    event = dt.datetime(2025, 2, 3, 11, 58, 30, 125000)
    millis = str(int((event - dt.datetime(1970, 1, 1)).total_seconds() * 1000)).encode()
    schema = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("headers", HEADERS)])
    # Made-up records: one with an event-time header, one with another header, one with none.
    df = spark.createDataFrame([(written, [(EVENT_TIME_HEADER, millis)]), (written, [("other", b"1")]),
                                (written, None)], schema)
    got = [r.timestamp for r in with_event_time(df).collect()]
    assert got == [event, written, written]


def test_table_path_accepts_file_or_folder(spark, tmp_path):
    folder = tmp_path / "device_feed"
    folder.mkdir()
    assert table_path(spark, str(tmp_path), "device_feed") == os.path.join(str(tmp_path), "device_feed")
    (tmp_path / "power_messages.parquet").write_bytes(b"")
    assert table_path(spark, str(tmp_path), "power_messages").endswith("power_messages.parquet")


class _StubContext:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _StubConf:
    def get(self, key, default=None):
        return default


class _StubSession:
    def __init__(self, master):
        self.conf = _StubConf()
        self.sparkContext = _StubContext(master)


def test_unset_checkpoint_folder_is_an_error_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_StubSession("yarn"))
