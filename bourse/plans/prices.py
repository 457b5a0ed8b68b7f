"""Price-update reports that need no sequential state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.price_guard import jump_flags, price_guard_backfill
from ..sources.landed import read_landed


def price_jump_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct update with its previous update's price and the >20% jump flag."""
    return jump_flags(read_landed(spark, root, "price_updates"))


def price_guard_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Guard statuses of the whole price history, computed in parallel time chunks (exact)."""
    return price_guard_backfill(read_landed(spark, root, "price_updates"))


# Jump flags in SQL: previous distinct update of the symbol by (ts, seq).
PRICE_JUMP_FLAGS_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn
                          FROM price_updates) x WHERE rn = 1 AND price IS NOT NULL)
SELECT seq, symbol, ts, price, prev_price,
  CASE WHEN prev_price IS NULL THEN NULL
       WHEN prev_price > 0 AND abs(price - prev_price) / prev_price > 0.2 THEN true ELSE false END AS is_jump
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_price FROM u) y
"""
