"""How prices reacted to news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_missing
from ..functions.time import SESSION_END, local_date, local_time_of_day
from ..operators.indicators import pct_change
from ..sources.landed import read_landed
from .ingest import stored_bars_job


def news_impact(articles: DataFrame, bars: DataFrame, close_time: str = SESSION_END) -> DataFrame:
    """Per symbol and tone of headline, the return of the first session that could react.

    That is the first session whose close is not before the article, so evening
    and weekend news count for the next one. Articles are first counted per
    symbol, day and tone, so a symbol with very much news costs no more than its
    calendar. Articles without a time or score, a session or a return are left out.
    """
    score = F.col("sentiment_score")
    hours, minutes = map(int, close_time.split(":")[:2])
    late = local_time_of_day("published_date") > (hours * 60 + minutes) * 60_000_000
    day = local_date("published_date")
    news = (articles.filter(F.col("published_date").isNotNull() & ~is_missing(score))
            .select("symbol", F.when(late, F.date_add(day, 1)).otherwise(day).alias("date"),
                    F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("tone"))
            .groupBy("symbol", "date", "tone").agg(F.count(F.lit(1)).alias("n")))
    sessions = pct_change(bars.select("symbol", "date", "close"), "close", "ret").select(
        "symbol", "date", F.struct("ret").alias("session"))
    # Newest first, a session before the news of its day: the last session seen is the first that could react.
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"), F.col("n").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reacted = (sessions.unionByName(news, allowMissingColumns=True)
               .withColumn("ret", F.last("session", ignorenulls=True).over(newest_first)["ret"])
               .filter("n IS NOT NULL AND ret IS NOT NULL"))
    total = F.sum("n")
    return reacted.groupBy("symbol", "tone").agg(
        total.alias("articles"), (F.sum(F.col("ret") * F.col("n")) / total).alias("mean_return"),
        (F.sum(F.when(F.col("ret") > 0, F.col("n")).otherwise(0)) / total).alias("up_share"))


def news_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return news_impact(read_landed(spark, root, "news_articles"), stored_bars_job(spark, root))
