"""Joins of wide rows with a list of ids, and tables between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hearth.session import run_folder

# Longest list of ids that is sent to every task, about 16 bytes each.
SENT_IDS = 1_000_000


def join_ids(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined with the distinct ``ids(key, ...)``, without moving the rows where the list is short.

    The list is counted first; a longer one is joined by a shuffle of both sides. It is
    read twice, so it should come from a written table.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, key, how)


def written(rows: DataFrame) -> DataFrame:
    """``rows`` from a compressed table below the checkpoint folder.

    Takes less room than a checkpoint, and its known size lets Spark send short tables
    to every task instead of shuffling both sides of a join.
    """
    path = run_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
