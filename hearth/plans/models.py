"""Load profiles and short-term forecasts per meter, trained with Spark MLlib.

Both start from index rises between consecutive readings of a meter, which a
meter swap or an index-less message cannot inflate: falling indexes count as 0
and zero indexes are left out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.windows import DEFAULT_MINUTES, window_of
from hearth.plans.energy import _with_previous_wh, keyed_readings
from hearth.session import checkpointed

# Model fitting scans its input many times; a checkpoint keeps those scans from
# re-running the decode pipeline.
materialized = checkpointed


def rises_of(keyed: DataFrame) -> DataFrame:
    """Each reading's index rise over the meter's previous reading (0 when the index falls).

    ``keyed`` holds meter readings with ``meter`` set and zero indexes removed.
    """
    with_prev = _with_previous_wh(keyed).filter(F.col("previous_wh").isNotNull())
    return with_prev.withColumn("rise_wh", F.greatest(F.col("wh") - F.col("previous_wh"), F.lit(0)))


def reading_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    return rises_of(keyed_readings(spark, data_dir))


def hourly_shares(rises: DataFrame) -> DataFrame:
    """Per meter: total energy and the share of it used in each hour of day (UTC), hour 0 first."""
    hourly = rises.groupBy("meter", F.hour("ts").alias("hour")).agg(F.sum("rise_wh").cast("double").alias("e"))
    totals = hourly.groupBy("meter").agg(F.sum("e").alias("total_wh")).filter(F.col("total_wh") > 0)
    grid = totals.select("meter", "total_wh", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(hourly, ["meter", "hour"], "left").withColumn(
        "share", F.coalesce(F.col("e"), F.lit(0.0)) / F.col("total_wh"))
    return filled.groupBy("meter", "total_wh").agg(
        F.sort_array(F.collect_list(F.struct("hour", "share"))).alias("__s")).select(
        "meter", "total_wh", F.col("__s.share").alias("hourly_shares"))


def meter_load_profiles(spark: SparkSession, data_dir: str, clusters: int = 4, iterations: int = 50,
                        seed: int = 7) -> DataFrame:
    """Group meters by the shape of their daily load with k-means over hourly energy shares.

    Each meter's hourly energies are divided by its total, so meters of any size
    with the same daily rhythm fall together. One row per meter: its cluster,
    total energy, peak hour and hourly shares.
    """
    return load_profiles(reading_rises(spark, data_dir), clusters, iterations, seed)


def load_profiles(rises: DataFrame, clusters: int = 4, iterations: int = 50, seed: int = 7) -> DataFrame:
    """k-means clusters of the meters' hourly shares of energy; see :func:`meter_load_profiles`."""
    shares = hourly_shares(rises)
    features = materialized(shares.withColumn("features", array_to_vector("hourly_shares")))
    model = KMeans(k=clusters, maxIter=iterations, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    peak = F.array_position(F.col("hourly_shares"), F.array_max("hourly_shares")) - 1
    return model.transform(features).select(
        "meter", F.col("cluster").cast("int").alias("cluster"), F.col("total_wh").cast("bigint").alias("total_wh"),
        peak.cast("int").alias("peak_hour"), "hourly_shares")


LAGS = 3


def window_energy(rises: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Energy per meter and window: the sum of the index rises of its readings."""
    return rises.groupBy("meter", window_of(F.col("ts"), minutes).alias("w")).agg(
        F.sum("rise_wh").cast("double").alias("energy_wh")).select(
        "meter", F.col("w.start").alias("window_start"), "energy_wh")


def _features(windows: DataFrame, minutes: int) -> DataFrame:
    """Lagged energies of the meter's previous windows (0 for windows without readings) and time of day."""
    w = Window.partitionBy("meter").orderBy("window_start")
    out = windows
    step_ms = int(minutes) * 60_000
    for k in range(1, LAGS + 1):
        prev_start = F.lag("window_start", k).over(w)
        prev_energy = F.lag("energy_wh", k).over(w)
        # A lagged row counts only if it is exactly k windows back; gaps read as no use.
        exact = (F.unix_millis("window_start") - F.unix_millis(prev_start)) == F.lit(k * step_ms)
        out = out.withColumn(f"lag{k}", F.when(exact, prev_energy).otherwise(F.lit(0.0)))
    minute_of_day = F.hour("window_start") * 60 + F.minute("window_start")
    angle = minute_of_day * F.lit(2 * 3.141592653589793 / 1440)
    return out.withColumn("tod_sin", F.sin(angle)).withColumn("tod_cos", F.cos(angle))


FEATURES = [f"lag{k}" for k in range(1, LAGS + 1)] + ["tod_sin", "tod_cos"]


def next_window_energy_forecast(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Forecast each meter's energy in the window after its latest one.

    A linear model is trained on all meters' windows with the energies of the
    three previous windows and the time of day as features. Each meter's
    forecast uses its latest windows and the time of day of the next window.
    """
    return energy_forecast(reading_rises(spark, data_dir), minutes)


def energy_forecast(rises: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Next-window energy per meter from a linear model; see :func:`next_window_energy_forecast`."""
    windows = window_energy(rises, minutes)
    step = F.make_dt_interval(mins=F.lit(int(minutes)))
    # The next window of each meter, with the energy of the latest ones as its lags.
    latest = windows.groupBy("meter").agg(F.max("window_start").alias("last_start"))
    future = latest.select("meter", (F.col("last_start") + step).alias("window_start"),
                           F.lit(None).cast("double").alias("energy_wh"))
    with_future = windows.unionByName(future)
    featured = materialized(_features(with_future, minutes))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(featured.filter(F.col("energy_wh").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="energy_wh", predictionCol="forecast_wh",
                             regParam=0.01).fit(train)
    to_score = assembler.transform(featured.filter(F.col("energy_wh").isNull()))
    return model.transform(to_score).select(
        "meter", "window_start", F.greatest(F.col("forecast_wh"), F.lit(0.0)).alias("forecast_wh"),
        F.col("lag1").alias("last_window_wh"))
