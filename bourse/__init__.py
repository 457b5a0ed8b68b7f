"""Spark-native analytics for listed-equity price series and market news.

The package is a set of plain DataFrame functions:

* ``functions``  -- Column -> Column helpers (symbols, times, returns, signals).
* ``operators``  -- DataFrame -> DataFrame building blocks (indicators, candles,
  scaling, scenarios, the price guard).
* ``sources``    -- readers with explicit schemas, feed parsing and the sinks
  (upserts, CSV hand-off, JSON export, model store).
* ``plans``      -- whole jobs: ingestion, market context, quotes, news,
  training tables, the direction model and the forecaster.
* ``streaming``  -- Structured Streaming versions of the live jobs.

Every job that reads landed tables takes ``(spark, root)``, where ``root`` is the
folder holding one Parquet file per table.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
