"""Next-session direction model: tuning, fitting, persistence, serving features and signals.

Training data is the standardised, time-split table of ``training.py``. Trials
of a seeded random search over boosted-tree settings are fitted on executors,
all in the same passes over one cached copy of the split data; the driver only
holds parameters, accuracies and the fitted trees.
"""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import missing_to_zero, safe_return
from ..functions.signals import trade_signal
from ..operators import boosting
from ..operators import indicators as ind
from ..session import ship_package, work_dir
from ..sources.landed import read_landed
from . import training
from .macro import macro_snapshot
from .quotes import _bars, _candles, history_sufficiency, quote_snapshot, stitched_series

# Search space of the boosted-tree classifier: (low, high) per setting.
SEARCH_SPACE = {
    "n_trees": (100, 500),
    "learning_rate": (0.01, 0.1),
    "max_depth": (3, 7),
    "subsample": (0.6, 1.0),
    "feature_fraction": (0.6, 1.0),
}
# Settings of a fit for which no search was made.
DEFAULT_SETTINGS = {"n_trees": 100, "learning_rate": 0.05, "max_depth": 4, "subsample": 0.8, "feature_fraction": 0.8}
TRIAL_SCHEMA = ("trial int, n_trees int, learning_rate double, max_depth int, subsample double, "
                "feature_fraction double, accuracy double, is_best boolean")


def draw_trials(trials: int = 20, seed: int = 42) -> list[dict]:
    """Seeded random draws of the search space; the same seed gives the same trials."""
    rng = random.Random(seed)
    out = []
    for t in range(trials):
        out.append({
            "trial": t,
            "n_trees": rng.randint(*SEARCH_SPACE["n_trees"]),
            "learning_rate": rng.uniform(*SEARCH_SPACE["learning_rate"]),
            "max_depth": rng.randint(*SEARCH_SPACE["max_depth"]),
            "subsample": rng.uniform(*SEARCH_SPACE["subsample"]),
            "feature_fraction": rng.uniform(*SEARCH_SPACE["feature_fraction"]),
        })
    return out


def fit(train: DataFrame, settings: dict, seed: int = 42) -> boosting.BoostedTrees:
    """One model with the given settings."""
    return dict(boosting.grow(train, [settings], seed))[0]


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose predicted class equals the label."""
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else 0.0


def tune(data: DataFrame, trials: int = 20, seed: int = 42, parallelism: int | None = None, folder: str | None = None):
    """Fit every trial on 'train' rows and score it on 'test' rows.

    All trials are fitted in the same passes over the rows unless ``parallelism``
    limits how many. Each is saved under ``folder`` when it ends, and a repeated
    search of the same ``folder`` only runs the missing ones. Returns the trial
    table (one row per trial, the best flagged: highest accuracy, lowest trial on
    ties) and the fitted model of the best trial.
    """
    spark = data.sparkSession
    folder = folder or work_dir(spark, "direction-search")
    params = draw_trials(trials, seed)
    paths = [os.path.join(folder, f"seed={seed}-trial={p['trial']}") for p in params]
    missing = [p for p, path in zip(params, paths) if not _exists(spark, os.path.join(path, "tested", "_SUCCESS"))]
    d = data.select("features", "label", "split").persist()
    train, test = (d.filter(F.col("split") == s) for s in ("train", "test"))
    try:
        at_once = parallelism or max(1, trials)
        for start in range(0, len(missing), at_once):
            group = missing[start:start + at_once]
            for i, model in boosting.grow(train, group, seed):
                path = paths[group[i]["trial"]]
                model.save(spark, os.path.join(path, "trees"))
                spark.createDataFrame([(accuracy(score(model, test)),)], "accuracy double").write.mode(
                    "overwrite").parquet(os.path.join(path, "tested"))
    finally:
        d.unpersist()
    results = [spark.read.parquet(os.path.join(path, "tested")).first()[0] for path in paths]
    best = results.index(max(results))
    rows = [(p["trial"], p["n_trees"], p["learning_rate"], p["max_depth"], p["subsample"],
             p["feature_fraction"], tested, p["trial"] == best) for p, tested in zip(params, results)]
    return (spark.createDataFrame(rows, TRIAL_SCHEMA),
            boosting.BoostedTrees.load(spark, os.path.join(paths[best], "trees")))


def score(model: boosting.BoostedTrees, rows: DataFrame) -> DataFrame:
    """Probability of a rise and the predicted class (1 when above one half)."""
    ship_package(rows.sparkSession)
    return rows.withColumn("p_up", model.p_up("features")).withColumn("prediction", (F.col("p_up") > 0.5).cast("int"))


# ---------------------------------------------------------------------------
# Model store: the fitted trees plus the scaler statistics, side by side.


def model_dir(spark: SparkSession, root: str) -> str:
    """Where the models trained on ``root`` live: ``bourse.model.dir`` or the checkpoint folder."""
    base = spark.conf.get("bourse.model.dir", None) or os.path.join(
        spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir(), "models")
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, digest)


def save_direction_model(model: boosting.BoostedTrees, stats: DataFrame, path: str) -> None:
    """Save the scaler and then the trees, whose presence tells that both are there."""
    stats.write.mode("overwrite").parquet(os.path.join(path, "direction_scaler"))
    model.save(stats.sparkSession, os.path.join(path, "direction_trees"))


def load_direction_model(spark: SparkSession, path: str):
    model = boosting.BoostedTrees.load(spark, os.path.join(path, "direction_trees"))
    stats = spark.read.parquet(os.path.join(path, "direction_scaler"))
    return model, stats


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def training_mark(data: DataFrame) -> str:
    """Identifies the rows of a training set, whatever their order."""
    row = data.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*data.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1] or 0}".replace("--", "-n")


def _training_set(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, str]:
    """The split rows and scaler, written once to the shared folder, and the folder of their models."""
    data, stats = training.direction_training_set(training.training_table_handoff(spark, root))
    data, stats = data.checkpoint(eager=True), stats.checkpoint(eager=True)
    return data, stats, os.path.join(model_dir(spark, root), training_mark(data))


def search_and_save(spark: SparkSession, root: str, trials: int = 20, seed: int = 42) -> DataFrame:
    """Search the settings and save the best trial's fit with its scaler; returns the trials."""
    data, stats, path = _training_set(spark, root)
    trial_table, model = tune(data, trials, seed, folder=os.path.join(path, "search"))
    save_direction_model(model, stats, path)
    return trial_table


def fitted_model(spark: SparkSession, root: str, seed: int = 42):
    """The direction model for the present data, its scaler and the split rows.

    A model is saved under a mark of the rows it was fitted on, so new data get a
    new fit. Without a search on these rows, one model is fitted with
    DEFAULT_SETTINGS. Its accuracy on the test rows is saved beside it.
    """
    data, stats, path = _training_set(spark, root)
    if not _exists(spark, os.path.join(path, "direction_trees", "_SUCCESS")):
        model = fit(data.filter(F.col("split") == "train"), DEFAULT_SETTINGS, seed)
        save_direction_model(model, stats, path)
    model, stats = load_direction_model(spark, path)
    if not _exists(spark, os.path.join(path, "tested", "_SUCCESS")):
        tested = accuracy(score(model, data.filter(F.col("split") == "test")))
        spark.createDataFrame([(tested,)], "accuracy double").write.mode("overwrite").parquet(os.path.join(path, "tested"))
    return model, stats, data


# ---------------------------------------------------------------------------
# Serving: features of the latest session and the signal table.


def market_context() -> list[Column]:
    """Aggregates that put the snapshot rows of the model instruments into one row."""
    return [F.max(F.when(F.col("instrument") == i, F.col(c))).alias(a) for i, c, a in [
        ("nifty50", "pct_change", "nifty_pct"), ("nifty50", "rsi", "nifty_rsi"),
        ("nifty50", "trend", "nifty_trend"), ("usd_inr", "pct_change", "usd_change"),
        ("crude_oil", "pct_change", "oil_change"), ("sp500", "pct_change", "sp500_change")]]


def feature_array(rsi: str, rsi_slope: str, pct_change: str, sentiment: float = 0.0) -> Column:
    """The ten model inputs in the order of the training features; missing ones are 0."""
    vals = [F.col(rsi), F.col(rsi_slope), F.col(pct_change), F.lit(float(sentiment)),
            F.col("nifty_pct"), F.col("nifty_rsi"), F.col("nifty_trend"),
            F.col("usd_change"), F.col("oil_change"), F.col("sp500_change")]
    return F.array(*[missing_to_zero(v.cast("double")) for v in vals])


def live_features(watchlist: DataFrame, stitched: DataFrame, macro: DataFrame, sentiment: float = 0.0) -> DataFrame:
    """The ten unscaled features per watchlist symbol at its latest session.

    Symbols without enough history keep their status and get NULL features.
    Market context is the latest snapshot of each instrument, whatever its date.
    """
    suff = history_sufficiency(watchlist, stitched)
    t = ind.rsi(stitched.select("symbol", "date", "close"), "close", 14, "adjusted", "rsi")
    w = ind.series_window()
    t = (t.withColumn("rsi_slope", F.col("rsi") - F.lag("rsi").over(w))
         .withColumn("pct_change", safe_return("close", F.lag("close").over(w))))
    last = t.groupBy("symbol").agg(F.max_by(F.struct("rsi", "rsi_slope", "pct_change"), "date").alias("l"))
    ctx = macro_snapshot(macro).agg(*market_context())
    j = suff.join(last, "symbol", "left").crossJoin(F.broadcast(ctx))
    feats = feature_array("l.rsi", "l.rsi_slope", "l.pct_change", sentiment)
    return j.select("symbol", "status", F.when(F.col("status") == "ok", feats).alias("features"))


def standardise_array(rows: DataFrame, stats: DataFrame, col: str = "features") -> DataFrame:
    """Apply saved scaler statistics to a feature array column."""
    cols = schemas.FEATURE_COLUMNS
    j = rows.crossJoin(F.broadcast(stats))
    vals = [F.when(F.col(f"{c}__sd") > 0, (F.col(col)[i] - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
            .otherwise(F.lit(0.0)) for i, c in enumerate(cols)]
    return j.withColumn("scaled", F.when(F.col(col).isNotNull(), F.array(*vals))).select(*rows.columns, "scaled")


def live_signals(watchlist: DataFrame, stitched: DataFrame, macro: DataFrame,
                 model: boosting.BoostedTrees, stats: DataFrame) -> DataFrame:
    """One BUY or SELL row per watchlist symbol, with the quote and the day's statistics."""
    feats = live_features(watchlist, stitched, macro)
    scaled = standardise_array(feats, stats)
    ok = scaled.filter(F.col("scaled").isNotNull())
    scored = score(model, ok.select("symbol", F.col("scaled").alias("features"), F.lit(0).alias("label")))
    sig = scored.select("symbol", trade_signal("prediction", "p_up").alias("sig"))
    q = quote_snapshot(stitched)
    r2 = lambda c: F.bround(F.col(c), 2)
    return (feats.select(F.upper("symbol").alias("symbol"), "status", F.col("symbol").alias("__s"))
            .join(sig.withColumnRenamed("symbol", "__s"), "__s", "left")
            .join(q.withColumnRenamed("symbol", "__s"), "__s", "left")
            .select("symbol", "status", r2("price").alias("current_price"),
                    F.col("sig.prediction").alias("prediction"), F.col("sig.confidence").alias("confidence"),
                    F.when(F.col("price").isNotNull(), F.struct(
                        r2("open").alias("open"), r2("high").alias("high"), r2("low").alias("low"),
                        r2("prev_close").alias("prev_close"))).alias("stats")))


# ---------------------------------------------------------------------------
# Jobs over landed tables.


def tune_direction_model_job(spark: SparkSession, root: str) -> DataFrame:
    return search_and_save(spark, root)


def train_direction_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the test rows with the model fitted on the training rows; its accuracy is saved with it."""
    model, _, data = fitted_model(spark, root)
    test = data.filter(F.col("split") == "test")
    return score(model, test).select("symbol", "date", F.col("label").cast("int").alias("label"),
                                     "prediction", "p_up")


def _stitched(spark, root):
    return stitched_series(_bars(spark, root), _candles(spark, root))


def live_feature_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return live_features(read_landed(spark, root, "watchlist"), _stitched(spark, root),
                         read_landed(spark, root, "macro_closes"))


def live_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved model and scaler, score every watchlist symbol and write the signal table."""
    model, stats, _ = fitted_model(spark, root)
    signals = live_signals(read_landed(spark, root, "watchlist"), _stitched(spark, root),
                           read_landed(spark, root, "macro_closes"), model, stats)
    path = work_dir(spark, "signals")
    signals.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
