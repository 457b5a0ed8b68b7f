"""Reproducible price scenarios and their percentile bands.

Each step's random draw comes from the MD5 of ``seed:symbol:path:step:k``, so a
scenario depends only on its coordinates, never on partitioning or executor
order. Two uniforms give one standard normal by Box-Muller. Paths are
compounded with a running product over a (symbol, path) window of ``days + 1``
rows, so every group is bounded by the simulation size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .quotes import QUOTE_ANALYTICS_SQL, quote_analytics, stitched_job


def hash_uniform(*parts) -> F.Column:
    """A uniform draw in (0, 1) from the first 32 bits of the MD5 of ``a:b:...``."""
    key = F.concat_ws(":", *[p.cast("string") if isinstance(p, F.Column) else F.lit(str(p)) for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def price_scenarios(start: DataFrame, paths: int = 50, days: int = 30, seed: int = 42) -> DataFrame:
    """Driftless paths ``price_k = price_(k-1) * (1 + s * z_k)`` from each symbol's start price.

    ``start`` holds ``symbol``, ``current_price`` and ``volatility`` (NULL counts as 0).
    """
    base = start.select("symbol", F.col("current_price").alias("p0"),
                        F.coalesce("volatility", F.lit(0.0)).alias("s"))
    grid = (base.withColumn("path", F.explode(F.sequence(F.lit(0), F.lit(paths - 1))))
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(days)))))
    u1 = hash_uniform(F.lit(seed), F.col("symbol"), F.col("path"), F.col("step"), F.lit(1))
    u2 = hash_uniform(F.lit(seed), F.col("symbol"), F.col("path"), F.col("step"), F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    factor = F.when(F.col("step") == 0, F.lit(1.0)).otherwise(F.lit(1.0) + F.col("s") * z)
    w = Window.partitionBy("symbol", "path").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("symbol", F.col("path").cast("int").alias("path"), F.col("step").cast("int").alias("step"),
                       (F.col("p0") * F.product(factor).over(w)).alias("price"))


def scenario_bands(scenarios: DataFrame) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles per (symbol, step), linearly interpolated."""
    q = F.percentile("price", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)))
    return scenarios.groupBy("symbol", "step").agg(q.alias("q")).select(
        "symbol", "step", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def scenario_bands_approx(scenarios: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentile bands from a bounded-memory sketch (rank error at most ``1/accuracy``).

    Each group keeps a quantile summary instead of all its prices, so bands of
    many paths and symbols need bounded memory per group.
    """
    q = F.percentile_approx("price", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return scenarios.groupBy("symbol", "step").agg(q.alias("q")).select(
        "symbol", "step", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def price_scenarios_job(spark: SparkSession, root: str) -> DataFrame:
    return price_scenarios(quote_analytics(stitched_job(spark, root)))


def scenario_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return scenario_bands(price_scenarios_job(spark, root))


def scenario_bands_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return scenario_bands_approx(price_scenarios_job(spark, root))


# Scenarios in SQL: the same hash-derived draws and running product.
PRICE_SCENARIOS_SQL = f"""
WITH a AS ({QUOTE_ANALYTICS_SQL}),
g AS (
  SELECT symbol, current_price AS p0, coalesce(volatility, 0.0) AS s, path, step
  FROM a, range(0, 50) p(path), range(0, 31) k(step)),
d AS (
  SELECT *,
    (CAST(CAST('0x' || substr(md5('42:' || symbol || ':' || path || ':' || step || ':1'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u1,
    (CAST(CAST('0x' || substr(md5('42:' || symbol || ':' || path || ':' || step || ':2'), 1, 8) AS BIGINT) AS DOUBLE) + 0.5) / 4294967296 AS u2
  FROM g),
f AS (SELECT *, CASE WHEN step = 0 THEN 1.0 ELSE 1.0 + s * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) END AS factor FROM d)
SELECT symbol, CAST(path AS INTEGER) AS path, CAST(step AS INTEGER) AS step,
  p0 * product(factor) OVER (PARTITION BY symbol, path ORDER BY step ROWS UNBOUNDED PRECEDING) AS price
FROM f
"""

SCENARIO_BANDS_SQL = f"""
SELECT symbol, step, quantile_cont(price, 0.05) AS p05, quantile_cont(price, 0.5) AS p50,
  quantile_cont(price, 0.95) AS p95
FROM ({PRICE_SCENARIOS_SQL}) s GROUP BY symbol, step
"""
