"""Compare the features served to the direction model with those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from . import direction, training


def feature_drift(trained: DataFrame, served: DataFrame, names: list[str] = schemas.FEATURE_COLUMNS) -> DataFrame:
    """One row per feature: its mean and spread in training, and how far the served values lie from them.

    ``trained`` has one column per feature, ``served`` an array ``features`` in the
    order of ``names``. ``shift`` is in training standard deviations, NULL for a
    feature that never changed; ``outside`` is the share of served values beyond
    all trained ones. What rests on rows that are absent is NULL.
    """
    figures = [F.struct(F.lit(i).alias("at"), F.lit(c).alias("feature"), F.avg(x).alias("train_mean"),
                        F.stddev_pop(x).alias("train_sd"), F.min(x).alias("low"), F.max(x).alias("high"))
               for i, c in enumerate(names) for x in [F.col(c).cast("double")]]
    learned = trained.agg(F.array(*figures).alias("all")).select(F.inline("all"))
    # One row per feature on this side, whatever the number of served rows.
    values = served.select(F.posexplode("features").alias("at", "value"))
    beyond = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    met = values.join(F.broadcast(learned.select("at", "low", "high")), "at").groupBy("at").agg(
        F.avg("value").alias("served_mean"), F.avg(beyond.cast("int")).alias("outside"))
    shift = F.when(F.col("low") < F.col("high"), (F.col("served_mean") - F.col("train_mean")) / F.col("train_sd"))
    return learned.join(met, "at", "left").select("feature", "train_mean", "train_sd", "served_mean", shift.alias("shift"), "outside")


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    rows = training.ordered_split(training.labelled(training.training_table_handoff(spark, root)).checkpoint())
    served = direction.live_feature_rows_job(spark, root).filter("status = 'ok'")
    return feature_drift(rows.filter("split = 'train'"), served)
