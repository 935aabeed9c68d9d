"""Consecutive de-duplication of meter readings by raw kWh index.

A reading is kept when it is the first of its sequence or its raw kWh index
differs from the previous reading's; other fields are ignored. This is not a
global distinct: indexes 1, 1, 2, 2, 1 keep positions 0, 2 and 4. Equality is
Spark's: 0.0 equals -0.0 and NaN equals NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.sequences import OFFSET_BUCKET, offset_bucket, previous_values

INDEX = "current_summ_delivered"


def keep_changed(readings: DataFrame, key: str | None = None, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Readings whose kWh index differs from the previous one of their sequence.

    Sequences are per feed partition in offset order, and per ``key`` when given
    (by default all meters form one sequence per partition, as with one constant key).
    """
    keys = ([key] if key else []) + ["topic", "partition"]
    with_prev = previous_values(readings, keys, ["offset"], [INDEX], offset_bucket(F.col("offset"), bucket_width),
                                prefix="__prev_")
    # The decoded index is never null, so the first reading (no previous) always differs.
    changed = ~F.col(INDEX).eqNullSafe(F.col("__prev_" + INDEX))
    return with_prev.filter(changed).drop("__prev_" + INDEX)
