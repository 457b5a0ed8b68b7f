"""Next-close forecaster: data-parallel training and forecasting for every symbol.

Training data are the sixty-session windows of per-symbol scaled closes. Each
round, the current weights are broadcast, every partition runs mini-batch Adam
over its own windows in NumPy, one Arrow batch after the other, and returns its
weights with its row count, and
the weights are averaged by row count (parameter averaging, Zinkevich et al.,
"Parallelized Stochastic Gradient Descent", 2010) in a per-position
aggregation on executors, so the driver only ever receives one weight vector.
The windows are never stored: they are derived from the training table inside
each round's scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..operators import indicators as ind
from ..operators import lstm
from ..session import ship_package
from . import training
from .direction import _exists, model_dir
from .quotes import latest_close_windows, stitched_job

WEIGHTS_SCHEMA = "rows long, loss double, weights array<double>"


ROWS_PER_TASK = 25_000


def spread(table: DataFrame) -> DataFrame:
    """The closes dealt by symbol over all cores, or over fewer if there are few rows.

    Closes take little space, so adaptive execution would put them into a few
    uneven tasks, though each makes a window that takes long to learn from.
    """
    tasks = min(table.sparkSession.sparkContext.defaultParallelism, table.count() // ROWS_PER_TASK)
    return table.select("symbol", "date", "close").repartition(max(1, tasks), "symbol")


def _train_partition(weights_bc, batch_size: int, lr: float, seed: int):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        adam = lstm.Adam(np.asarray(weights_bc.value), batch_size, lr, seed)
        for pdf in batches:
            if len(pdf):
                adam.train(np.stack(pdf["history"].to_numpy()).astype(float), pdf["target"].to_numpy(dtype=float))
        if adam.rows:
            yield pd.DataFrame({"rows": [adam.rows], "loss": [adam.summed_loss / adam.rows], "weights": [adam.weights.tolist()]})
    return fn


def train_forecaster(windows: DataFrame, rounds: int = 1, batch_size: int = 32, lr: float = 0.001,
                     seed: int = 42, partitions: int | None = None):
    """Fit the network on ``history``/``target`` windows; returns weights and per-round loss."""
    spark = windows.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    data = windows.select("history", "target")
    if partitions:
        data = data.repartition(partitions)
    weights = lstm.init(seed)
    losses = []
    for r in range(rounds):
        bc = sc.broadcast(weights.tolist())
        parts = data.mapInPandas(_train_partition(bc, batch_size, lr, seed + r), WEIGHTS_SCHEMA)
        averaged, total, loss = average_weights(parts)
        bc.unpersist()
        if total == 0:
            break
        weights = averaged
        losses.append(loss)
    return weights, losses


def average_weights(parts: DataFrame):
    """Row-weighted mean of the partitions' weight vectors, reduced on executors.

    Each partition's vector is exploded to (position, value * rows) and summed
    per position, so the driver receives one vector whatever the number of
    partitions.
    """
    summed = (parts.select("rows", "loss", F.posexplode("weights").alias("pos", "w"))
              .groupBy("pos").agg(F.sum(F.col("w") * F.col("rows")).alias("w"),
                                  F.sum("rows").alias("n"), F.sum(F.col("loss") * F.col("rows")).alias("l")))
    rows = summed.collect()
    if not rows:
        return None, 0, None
    n = int(rows[0]["n"])
    vec = np.zeros(len(rows))
    for row in rows:
        vec[row["pos"]] = row["w"]
    return vec / n, n, float(rows[0]["l"]) / n


def save_forecaster(spark: SparkSession, weights: np.ndarray, scaler: DataFrame, path: str) -> None:
    spark.createDataFrame([(weights.tolist(),)], "weights array<double>").write.mode("overwrite").parquet(
        os.path.join(path, "forecaster_weights"))
    scaler.write.mode("overwrite").parquet(os.path.join(path, "forecaster_scaler"))


def load_forecaster(spark: SparkSession, path: str):
    w = np.asarray(spark.read.parquet(os.path.join(path, "forecaster_weights")).first()["weights"])
    return w, spark.read.parquet(os.path.join(path, "forecaster_scaler"))


def forecast(windows: DataFrame, weights: np.ndarray, scaler: DataFrame) -> DataFrame:
    """Next close per symbol from its last sixty closes: scale, predict, unscale.

    ``windows`` holds ``symbol``, ``last_date`` and ``closes``; ``scaler`` the
    per-symbol ``close_min``/``close_max`` saved with the model. A symbol the
    model was not trained on is scaled by its own window's range.
    """
    spark = windows.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights.tolist())
    j = windows.join(scaler, "symbol", "left")
    lo = F.coalesce("close_min", F.array_min("closes"))
    hi = F.coalesce("close_max", F.array_max("closes"))
    j = j.withColumn("__lo", lo).withColumn("__hi", hi)
    rng = F.col("__hi") - F.col("__lo")
    scaled = F.transform("closes", lambda c: F.when(rng == 0, F.lit(0.0)).otherwise((c - F.col("__lo")) / rng))
    j = j.withColumn("history", scaled)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = np.asarray(bc.value)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["history"].to_numpy()).astype(float)
            pred = lstm.predict(w, x)
            span = (pdf["__hi"] - pdf["__lo"]).to_numpy(dtype=float)
            yield pd.DataFrame({
                "symbol": pdf["symbol"], "last_date": pdf["last_date"],
                "last_close": [c[-1] for c in pdf["closes"]],
                "predicted_scaled": pred, "predicted_close": pdf["__lo"].to_numpy(dtype=float) + pred * span})

    return j.select("symbol", "last_date", "closes", "history", "__lo", "__hi").mapInPandas(
        predict, "symbol string, last_date date, last_close double, predicted_scaled double, "
                 "predicted_close double")


def earlier_windows(table: DataFrame, n: int = 60) -> DataFrame:
    """The last ``n`` closes before each session, scaled by the symbol's range of closes before it.

    Rows with fewer than ``n`` earlier rows give none. Nothing of a session's own
    day or later is in its ``history``, ``low`` or ``high``; ``target`` is its own
    close on the same scale, and ``previous`` the close before it.
    """
    before = ind.series_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = table.select("symbol", "date", "close", F.min("close").over(before).alias("low"), F.max("close").over(before).alias("high"),
                        F.collect_list("close").over(ind.series_window().rowsBetween(-n, -1)).alias("closes"))
    span = F.col("high") - F.col("low")
    scaled = lambda close: F.when(span == 0, F.lit(0.0)).otherwise(F.try_divide(close - F.col("low"), span))
    return rows.filter(F.size("closes") == n).select(
        "symbol", "date", "close", "low", "high", F.element_at("closes", -1).alias("previous"),
        F.transform("closes", scaled).alias("history"), scaled(F.col("close")).alias("target"))


def session_at(table: DataFrame, fraction: float) -> DataFrame:
    """One row: ``cutoff``, the session at position floor(fraction * n) of the n dates, which are put in one order."""
    dates = table.select("date").distinct()
    place = F.row_number().over(Window.orderBy("date")) - 1
    return (dates.select("date", place.alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
            .filter(F.col("place") == F.floor(F.col("n") * F.lit(fraction))).select(F.col("date").alias("cutoff")))


def past_forecasts(table: DataFrame, fraction: float = 0.8, rounds: int = 1, seed: int = 42) -> DataFrame:
    """A ``forecast`` for every session from the cut-off on, from the closes before it.

    The forecaster is trained on the windows of the sessions before the cut-off.
    """
    windows = earlier_windows(spread(table)).crossJoin(F.broadcast(session_at(table, fraction)))
    weights, _ = train_forecaster(windows.filter(F.col("date") < F.col("cutoff")), rounds=rounds, seed=seed)
    sent = table.sparkSession.sparkContext.broadcast(weights)

    @pandas_udf("double")
    def predicted(history: pd.Series) -> pd.Series:
        return pd.Series(lstm.predict(sent.value, np.stack(history.to_numpy()).astype(float)) if len(history) else [], dtype=float)

    held_out = windows.filter(F.col("date") >= F.col("cutoff")).withColumn("scaled", predicted("history"))
    return held_out.select("symbol", "date", "close", "previous",
                           (F.col("low") + F.col("scaled") * (F.col("high") - F.col("low"))).alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """How far forecasts are off, per symbol, next to the guess that the close stays as it was.

    Mean absolute errors are in the prices' currency. ``skill`` is above 0 where
    the forecaster beats the guess, and null if the guess is always right.
    """
    return forecasts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("windows"), F.avg(F.abs(F.col("close") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("close") - F.col("previous"))).alias("naive_mae")
    ).withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.try_divide("model_mae", "naive_mae")))


def train_and_save_forecaster(spark: SparkSession, root: str, rounds: int = 1):
    table = training.build_training_table_job(spark, root)
    windows = training.sequence_windows(spread(table))
    weights, losses = train_forecaster(windows, rounds=rounds)
    scaler = training.closes_minmax(table)
    save_forecaster(spark, weights, scaler, model_dir(spark, root))
    return weights, losses


def train_price_forecaster_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on all windows, save weights and per-symbol scaler; one row per round with its loss."""
    _, losses = train_and_save_forecaster(spark, root)
    return spark.createDataFrame([(i, float(l)) for i, l in enumerate(losses)], "round int, loss double")


def forecast_next_close_job(spark: SparkSession, root: str) -> DataFrame:
    path = model_dir(spark, root)
    if not _exists(spark, os.path.join(path, "forecaster_weights")):
        train_and_save_forecaster(spark, root)
    weights, scaler = load_forecaster(spark, path)
    return forecast(latest_close_windows(stitched_job(spark, root)), weights, scaler)


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the next-close forecaster over the latest fifth of the sessions."""
    return forecast_errors(past_forecasts(training.build_training_table_job(spark, root)))
