"""How strongly each stock moves with the market, the currency, oil and the foreign index, taken together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .training import training_table_handoff

FACTORS = {"nifty": "nifty_pct", "usd": "usd_change", "oil": "oil_change", "sp500": "sp500_change"}
RESULT = "symbol string, sessions long, intercept double, nifty double, usd double, oil double, sp500 double, r2 double"
SAME = 1e-11  # factors whose correlations have a smaller eigenvalue can't be told apart


def regression(spread: np.ndarray, means: np.ndarray, rows: int) -> list[float | None]:
    """Intercept, coefficients and r2 of the last variable on the others, from covariances and means.

    All are None where the coefficients aren't unique; r2 alone, where the last
    variable never changes.
    """
    factors, shared, own = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
    unknown = [None] * (len(means) + 1)
    scale = np.sqrt(np.diag(factors))
    if rows <= len(factors) or not (scale > 0).all():
        return unknown
    alike = factors / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < SAME:
        return unknown
    slopes = np.linalg.solve(alike, shared / scale) / scale
    r2 = float(slopes @ shared / own) if own > 0 else None
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist(), r2]


def macro_sensitivity(table: DataFrame) -> DataFrame:
    """Least squares of each symbol's daily return on the four market returns, from rows of the training table.

    Rows with a close of 0 are left out. Only covariances are needed, which Spark
    aggregates before the shuffle, so a symbol's rows never meet in one task.
    """
    ship_package(table.sparkSession)
    names = [*FACTORS.values(), "pct_change"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = table.filter("close != 0").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("sessions"), F.array(*[F.avg(c) for c in names]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("spread"))

    def solve(batches):
        for pdf in batches:
            found = []
            for symbol, rows, means, spread in pdf.itertuples(index=False):
                square = np.zeros((len(names), len(names)))
                square[np.triu_indices(len(names))] = spread
                square = np.triu(square) + np.triu(square, 1).T
                found.append([symbol, rows, *regression(square, np.asarray(means), rows)])
            yield pd.DataFrame(found, columns=["symbol", "sessions", "intercept", *FACTORS, "r2"])

    return sums.mapInPandas(solve, RESULT)


def macro_sensitivity_job(spark: SparkSession, root: str) -> DataFrame:
    return macro_sensitivity(training_table_handoff(spark, root))
