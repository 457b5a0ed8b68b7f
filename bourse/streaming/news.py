"""Streaming news ingest: feed documents in, never-seen articles appended and scored.

Articles are appended in buckets of their URL, and the URLs stored before the
stream began are indexed in the same buckets once. Each micro-batch parses its
documents, keeps one item per URL, drops those whose URL is known under any
symbol, reading only the buckets that its URLs fall in, and scores and appends
the rest. A replayed batch writes its own parts again and reads only earlier
ones, so restarts neither lose nor repeat articles.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans.headlines import score_headlines
from ..plans.news import dedupe_items, new_articles
from ..session import work_dir
from ..sources import feeds
from ..sources.landed import read_landed, read_stored, table_path
from ..sources.tables import bucket_of
from .runner import DEFAULT_FILES_PER_TRIGGER, read_stream, run_available

APPENDED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.NEWS_ARTICLES) + ", url_bucket int, batch long"


def known_urls(spark: SparkSession, out_dir: str, buckets: list[int], before_batch: int) -> DataFrame:
    """URLs in the given buckets: those stored before the stream began, and those of earlier batches."""
    indexed = spark.read.schema("url string, url_bucket int").parquet(os.path.join(out_dir, "stored_urls"))
    appended = read_stored(spark, os.path.join(out_dir, "appended"), APPENDED).filter(F.col("batch") < before_batch)
    return indexed.unionByName(appended.select("url", "url_bucket")).filter(F.col("url_bucket").isin(buckets)).select("url")


def index_stored(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the URLs of the landed article table in buckets, on the first run only."""
    index = os.path.join(out_dir, "stored_urls")
    if read_stored(spark, index, "url string, url_bucket int").isEmpty():
        urls = read_landed(spark, root, "news_articles").select("url", bucket_of("url").alias("url_bucket"))
        urls.hint("rebalance", F.col("url_bucket")).write.mode("overwrite").partitionBy("url_bucket").parquet(index)


def run_news_stream(spark: SparkSession, root: str, out_dir: str, make_scorer: Callable | None = None,
                    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER, source: str | None = None) -> str:
    """Ingest feed documents as a stream; returns the folder of appended articles.

    New articles are scored by the trained headline model unless ``make_scorer``
    builds another scorer.
    """
    docs = read_stream(spark, source or table_path(root, "feed_documents"), schemas.FEED_DOCUMENTS,
                       max_files_per_trigger)
    watchlist = read_landed(spark, root, "watchlist")
    folder = os.path.join(out_dir, "appended")
    index_stored(spark, root, out_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        items = dedupe_items(feeds.complete_items(feeds.feed_items(batch)), watchlist).checkpoint(eager=True)
        buckets = [r[0] for r in items.select(bucket_of("url")).distinct().collect()]
        added = new_articles(items, known_urls(spark, out_dir, buckets, batch_id))
        scored = score_headlines(spark, root, added.drop("sentiment_score"), make_scorer)
        (scored.select(*schemas.NEWS_ARTICLES.fieldNames(), bucket_of("url").alias("url_bucket"), F.lit(batch_id).alias("batch"))
         .hint("rebalance", F.col("url_bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("url_bucket", "batch").parquet(folder))

    run_available(docs.writeStream.foreachBatch(ingest), os.path.join(out_dir, "_checkpoint"))
    return folder


def stream_news_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Articles appended over the whole feed stream, each with the score given to it."""
    folder = run_news_stream(spark, root, work_dir(spark, "news-stream"))
    return read_stored(spark, folder, APPENDED).select(*schemas.NEWS_ARTICLES.fieldNames())
