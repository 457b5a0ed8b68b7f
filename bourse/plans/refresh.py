"""Nightly batch: ingest, score, rebuild the training table, retrain and save the models."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import sentiment as sent
from ..session import work_dir
from ..sources import tables
from ..sources.landed import read_landed
from . import direction, forecaster, ingest, news, training


def run_end_of_day(spark: SparkSession, root: str, warehouse: str, trials: int = 0, rounds: int = 1) -> DataFrame:
    """Run the whole nightly chain over landed files under ``root``; outputs go under ``warehouse``.

    1. upsert landed daily bars into ``bars`` (bad rows quarantined, counts written);
    2. append new feed articles to ``news_articles`` as unscored;
    3. write returned classifications onto the stored articles;
    4. rebuild the training table and hand it over as CSV (read back with its schema);
    5. fit the direction model, after a search of its settings if ``trials`` are asked for, and save it
       with its scaler statistics;
    6. train the next-close forecaster and save it with its per-symbol scaler.

    Returns one row per step with the rows it produced and where they went.
    """
    steps = []
    ingest.run_daily_ingest(spark, root, warehouse)
    bars = tables.read_table(spark, warehouse, "bars", schemas.BARS)
    steps.append(("ingest_bars", bars.count(), tables.table_dir(warehouse, "bars")))

    added = news.run_news_ingest(spark, root, warehouse)
    steps.append(("ingest_news", added["added"], added["news_articles"]))

    stored = tables.read_table(spark, warehouse, "news_articles", schemas.NEWS_ARTICLES)
    scored = sent.apply_scores(stored, read_landed(spark, root, "scorer_output")).checkpoint(eager=True)
    path = news.write_scores(scored, warehouse)
    steps.append(("apply_scores", scored.filter(F.col("sentiment_score").isNotNull()).count(), path))

    articles = tables.read_table(spark, warehouse, "news_articles", schemas.NEWS_ARTICLES)
    csv_path = os.path.join(tables.table_dir(warehouse, "training_csv"), "own")
    training.write_training_csv(training.training_table(bars, read_landed(spark, root, "macro_closes"),
                                                        articles), csv_path)
    table = training.read_training_csv(spark, csv_path)
    steps.append(("training_table", table.count(), csv_path))

    data, stats = training.direction_training_set(table)
    data, stats = data.checkpoint(eager=True), stats.checkpoint(eager=True)
    train, test = (data.filter(F.col("split") == part) for part in ("train", "test"))
    model = (direction.tune(data, trials)[1] if trials
             else direction.fit(train, direction.DEFAULT_SETTINGS))
    accuracy = direction.accuracy(direction.score(model, test))
    model_path = os.path.join(warehouse, "models")
    direction.save_direction_model(model, stats, model_path)
    steps.append(("direction_model", train.count(), model_path))

    weights, losses = forecaster.train_forecaster(training.sequence_windows(forecaster.spread(table)), rounds=rounds)
    forecaster.save_forecaster(spark, weights, training.closes_minmax(table), model_path)
    steps.append(("forecaster", len(losses), model_path))

    rows = [(name, int(n), p) for name, n, p in steps]
    out = spark.createDataFrame(rows, "step string, rows long, location string")
    return out.withColumn("validation_accuracy", F.lit(accuracy))


def end_of_day_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return run_end_of_day(spark, root, work_dir(spark, "end-of-day"))
