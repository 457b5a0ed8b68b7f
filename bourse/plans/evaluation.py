"""How good the direction model's signals are: on past sessions, and on symbols it never saw."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_return
from ..functions.signals import trade_signal
from ..operators import indicators as ind
from ..operators.boosting import BoostedTrees
from ..session import ship_package
from ..sources import tables
from ..sources.landed import read_landed
from . import direction, training
from .macro import macro_snapshots
from .quotes import _bars, _candles, stitched_series

HISTORY = "symbol string, as_of date, close double, prediction string, confidence double, split string"
RECENT_MOVES = ("symbol string, day int, close double, pct_change double, sessions long, up double, moved double, "
                "up_before double, moved_before double")


def symbol_split(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Tag the first ``fraction`` of the rows by (symbol, date) 'train', the others 'test'.

    ``seen`` tells whether the symbol has training rows. Only row counts, one per
    symbol, are put into one order.
    """
    earlier = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("__n"))
    cut = rows.agg(F.floor(F.count(F.lit(1)) * F.lit(fraction)).alias("__cut"))
    before = counts.select("symbol", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.row_number().over(ind.series_window()) - 1
    return (rows.join(before, "symbol").crossJoin(F.broadcast(cut))
            .withColumn("split", F.when(place < F.col("__cut"), "train").otherwise("test"))
            .withColumn("seen", F.col("__before") < F.col("__cut")).drop("__before", "__cut"))


def unseen_symbol_accuracy(table: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Fit on the first symbols of a training table and report the accuracy for each symbol after them."""
    rows = symbol_split(training.labelled(table).checkpoint(), fraction)
    stats = training.scaler_stats(rows.filter("split = 'train'"))
    data = training.standardise(rows, stats).select("symbol", "seen", "split", "label", "features").checkpoint()
    model = direction.fit(data.filter("split = 'train'"), direction.DEFAULT_SETTINGS, seed)
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return direction.score(model, data.filter("split = 'test'")).groupBy("symbol", "seen").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("up_rate"), F.avg(hit).alias("accuracy"))


def fading_sums(moves: np.ndarray, first: np.ndarray, fade: float) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the sums over the moves after its ``first`` up to it, which fade with every step; and those a step before.

    ``moves`` has one row per kind of move. All places take a step at once, so a
    year costs as many passes over a symbol's moves as it has sessions.
    """
    sums, steps = np.zeros(moves.shape), np.arange(len(first)) - first
    before = sums
    for back in range(steps.max(initial=0) - 1, -1, -1):
        if not back:
            before = sums.copy()
        sums *= fade
        later = sums[:, back:]
        np.add(later, moves[:, :len(first) - back], out=later, where=steps[back:] > back)
    return sums, before


def recent_moves(rows: pa.Table) -> pa.Table:
    """Fading sums of the rises and of all moves in the sessions after ``since``, for each session of one symbol."""
    rows = rows.sort_by("day")
    day, since, change = (rows[c].to_numpy() for c in ("day", "since", "change"))
    first, last = np.searchsorted(day, since, "right"), np.searchsorted(day, day, "right") - 1
    sums, before = fading_sums(np.stack([np.maximum(change, 0.0), np.abs(change)]), first, 1 - 1 / 14)
    found = dict(zip(("up", "moved", "up_before", "moved_before"), (*sums[:, last], *before[:, last])))
    return pa.table({c: rows[c] for c in ("symbol", "day", "close", "pct_change")} | {"sessions": last - first + 1} | found)


def past_features(series: DataFrame, macro: DataFrame, months: int = 12, min_rows: int = 50) -> DataFrame:
    """The model features of each session, as they would have been served on that day.

    A session's features rest on the symbol's rows of the ``months`` up to it, of
    which it needs ``min_rows``, and on market data up to it. The RSI is summed
    over just these rows, since its weights start with the first of them.
    """
    ship_package(series.sparkSession)
    before = F.lag("close").over(ind.series_window())
    rows = series.select("symbol", F.unix_date("date").alias("day"), F.unix_date(F.add_months("date", -months)).alias("since"),
                         "close", safe_return("close", before).alias("pct_change"),
                         F.coalesce(F.col("close") - before, F.lit(0.0)).alias("change"))
    rows = rows.groupBy("symbol").applyInArrow(recent_moves, RECENT_MOVES).filter(F.col("sessions") >= min_rows)
    index = lambda up, moved: F.when(F.col(moved) > 0, 100 * F.col(up) / F.col(moved))
    rows = (rows.withColumn("date", F.date_from_unix_date("day")).withColumn("rsi", index("up", "moved"))
            .withColumn("rsi_slope", F.col("rsi") - index("up_before", "moved_before")))
    # One row per calendar date.
    context = macro_snapshots(macro, series.select(F.col("date").alias("as_of")).distinct()).groupBy("as_of").agg(
        *direction.market_context())
    return rows.withColumnRenamed("date", "as_of").join(F.broadcast(context), "as_of").select(
        "symbol", "as_of", "close", direction.feature_array("rsi", "rsi_slope", "pct_change").alias("features"))


def signal_history(series: DataFrame, macro: DataFrame, model: BoostedTrees, stats: DataFrame,
                   data: DataFrame) -> DataFrame:
    """The signal of every symbol and session; ``split`` is 'test' from the first date that the model was not fitted on.

    ``data`` are the split rows of the model's training set.
    """
    rows = direction.standardise_array(past_features(series, macro), stats).select(
        "symbol", "as_of", "close", F.col("scaled").alias("features"), F.lit(0).alias("label"))
    cut = data.filter("split = 'test'").agg(F.min("date").alias("cut"))
    return (direction.score(model, rows).withColumn("signal", trade_signal("prediction", "p_up")).crossJoin(F.broadcast(cut))
            .select("symbol", "as_of", "close", "signal.prediction", "signal.confidence",
                    F.when(F.col("as_of") >= F.col("cut"), "test").otherwise("train").alias("split")))


def signal_track_record(history: DataFrame, series: DataFrame) -> DataFrame:
    """Per symbol, how often the signals of unseen dates were right about the next close, and what followed a BUY."""
    following = series.select("symbol", F.col("date").alias("as_of"), F.lead("close").over(ind.series_window()).alias("next"))
    rows = (history.filter("split = 'test'").join(following, ["symbol", "as_of"]).filter("next IS NOT NULL")
            .withColumn("up", F.col("next") > F.col("close")).withColumn("buy", F.col("prediction") == "BUY")
            .withColumn("return", safe_return("next", "close")))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("signals"), F.avg(F.col("up").cast("int")).alias("up_rate"),
        F.avg((F.col("up") == F.col("buy")).cast("int")).alias("hit_rate"), F.avg("return").alias("mean_return"),
        F.avg(F.when(F.col("buy"), F.col("return"))).alias("buy_return"))


# ---------------------------------------------------------------------------
# Jobs over landed tables.


def unseen_symbol_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per unseen symbol; the accuracy over all their rows is saved beside the models."""
    folder = os.path.join(direction.model_dir(spark, root), "unseen_symbols")
    found = unseen_symbol_accuracy(training.training_table_handoff(spark, root)).checkpoint()
    total = F.try_divide(F.sum(F.col("accuracy") * F.col("test_rows")), F.sum("test_rows"))
    found.agg(F.sum("test_rows").alias("test_rows"), total.alias("accuracy")).write.mode("overwrite").parquet(folder)
    return found


def _whole_series(spark: SparkSession, root: str) -> DataFrame:
    return stitched_series(_bars(spark, root), _candles(spark, root), months=None)


def signal_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the signal history table anew, so that a rerun repeats no row, and return it."""
    history = signal_history(_whole_series(spark, root), read_landed(spark, root, "macro_closes"),
                             *direction.fitted_model(spark, root))
    tables.write_table(history, direction.model_dir(spark, root), "signal_history")
    return tables.read_table(spark, direction.model_dir(spark, root), "signal_history", HISTORY)


def signal_track_record_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_track_record(signal_history_job(spark, root), _whole_series(spark, root))
