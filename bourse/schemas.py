"""Explicit schemas of the landed and stored tables.

Landed files are always read with these schemas, never inferred, so a file with
an extra or re-typed column fails loudly instead of silently changing a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

LANDED_DAILY_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", D),
    T.StructField("fetched_at", T.TimestampType()),
])

OHLCV_STRUCT = T.StructType([
    T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D),
])

LANDED_MINUTE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", D),
])

PRICE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", D),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

MACRO_CLOSES = T.StructType([
    T.StructField("instrument", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", D),
])

# One download of market-wide instruments, all its rows in one record.
MACRO_DOWNLOADS = T.StructType([
    T.StructField("download", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("closes", T.ArrayType(T.StructType([
        T.StructField("instrument", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", D),
    ]))),
])

FEED_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_date", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("sentiment_score", D),
])

SCORER_OUTPUT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", D),
    T.StructField("scored_at", T.TimestampType()),
])

# Stored tables written by the jobs.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", T.LongType()),
])

INTRADAY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", D),
])

FEATURE_COLUMNS = [
    "RSI", "rsi_slope", "pct_change", "daily_sentiment", "nifty_pct",
    "nifty_rsi", "nifty_trend", "usd_change", "oil_change", "sp500_change",
]

MACRO_FEATURE_COLUMNS = [
    "nifty_pct", "nifty_rsi", "nifty_trend", "usd_change", "oil_change", "sp500_change",
]

TRAINING_TABLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", D),
    T.StructField("high", D),
    T.StructField("low", D),
    T.StructField("close", D),
    T.StructField("volume", T.LongType()),
    T.StructField("RSI", D),
    T.StructField("SMA_50", D),
    T.StructField("pct_change", D),
    T.StructField("rsi_slope", D),
    T.StructField("nifty_pct", D),
    T.StructField("nifty_rsi", D),
    T.StructField("nifty_trend", T.IntegerType()),
    T.StructField("usd_change", D),
    T.StructField("oil_change", D),
    T.StructField("sp500_change", D),
    T.StructField("daily_sentiment", D),
])

LANDED = {
    "watchlist": WATCHLIST,
    "daily_bars": LANDED_DAILY_BARS,
    "minute_bars": LANDED_MINUTE_BARS,
    "price_updates": PRICE_UPDATES,
    "macro_closes": MACRO_CLOSES,
    "feed_documents": FEED_DOCUMENTS,
    "news_articles": NEWS_ARTICLES,
    "scorer_output": SCORER_OUTPUT,
}
