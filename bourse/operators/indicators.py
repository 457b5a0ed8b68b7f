"""Per-series technical indicators as window expressions.

Every function takes a DataFrame holding many series (``key`` names the series,
``order`` orders it) and adds columns. Windows count rows (sessions), never
calendar days. All windows share one partitioning on ``key``, so a chain of
indicators costs a single exchange; a series is bounded by its number of
sessions, so no key can grow a window partition without limit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_return


def series_window(key="symbol", order="date"):
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def pct_change(df: DataFrame, col: str = "close", out: str = "pct_change",
               key="symbol", order="date") -> DataFrame:
    """``x / previous x - 1``; NULL for the first row, a missing value or a zero previous value."""
    w = series_window(key, order)
    return df.withColumn(out, safe_return(F.col(col), F.lag(col).over(w)))


def forward_fill(df: DataFrame, cols, key="symbol", order="date", suffix: str = "") -> DataFrame:
    """Carry the last non-NULL value forward within each series, without limit."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    w = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(c + suffix, F.last(F.col(c), ignorenulls=True).over(w))
    return df


def pct_change_padded(df: DataFrame, col: str = "close", out: str = "pct_change",
                      key="symbol", order="date") -> DataFrame:
    """Return after forward-filling: a hole gives 0 and the next row spans it."""
    w = series_window(key, order)
    filled = F.last(F.col(col), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    tmp = f"__{out}_filled"
    df = df.withColumn(tmp, filled)
    return df.withColumn(out, safe_return(F.col(tmp), F.lag(tmp).over(w))).drop(tmp)


def sma(df: DataFrame, col: str = "close", n: int = 50, out: str = "SMA_50",
        key="symbol", order="date") -> DataFrame:
    """Mean of the current and previous ``n - 1`` rows; NULL unless all ``n`` are present."""
    w = series_window(key, order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(F.col(col)).over(w) == n, F.avg(F.col(col)).over(w)))


def trend_flag(df: DataFrame, col: str = "close", average: str = "SMA_50", out: str = "trend") -> DataFrame:
    """1 when the value is strictly above its average, else 0 (also while the average is NULL)."""
    return df.withColumn(out, F.when(F.col(col) > F.col(average), 1).otherwise(0).cast("int"))


def direction_label(df: DataFrame, col: str = "close", out: str = "label",
                    key="symbol", order="date") -> DataFrame:
    """1 if the next value of the same series is strictly higher, 0 if not, NULL for the last row."""
    w = series_window(key, order)
    nxt = F.lead(F.col(col)).over(w)
    return df.withColumn(out, F.when(nxt.isNotNull(), (nxt > F.col(col)).cast("int")))


def difference(df: DataFrame, col: str, out: str, key="symbol", order="date") -> DataFrame:
    """Value minus the previous row's value (NULL if either is NULL)."""
    w = series_window(key, order)
    return df.withColumn(out, F.col(col) - F.lag(col).over(w))


RSI_SMOOTHINGS = ("adjusted", "recursive", "wilder")


def _block_size(r: float) -> int:
    # Weights r**-k stay below e**600 inside a block, far from double overflow.
    return max(1, int(600.0 / -math.log(r)))


def rsi(df: DataFrame, col: str = "close", n: int = 14, smoothing: str = "adjusted",
        out: str = "RSI", key="symbol", order="date") -> DataFrame:
    """Relative strength index over exponential means of gains and losses.

    With ``d_j`` the change at 0-based row ``j`` and ``r = 1 - 1/n``, every
    variant is ``100 * sum(w_j * max(d_j, 0)) / sum(w_j * |d_j|)``, where the
    normalising terms of both means cancel:

    * ``adjusted``  -- ``w_j = r**-j``; NULL until ``n`` non-NULL changes exist.
    * ``recursive`` -- plain recursion from the first change: as adjusted, with
      the first change's weight multiplied by ``n``; defined from row 1.
    * ``wilder``    -- recursion seeded by the simple mean of the first ``n``
      changes: ``w_j = r**-max(j, n)``; defined from row ``n``.

    A NULL change adds nothing. A zero denominator (a flat stretch) gives NULL.

    ``r**-j`` overflows a double after a few thousand rows, so the sums are kept
    per block of ``B`` rows with weights relative to the block start; the
    running total of row ``i`` in block ``b`` is the in-block running sum plus
    the previous blocks' totals scaled by ``r**B`` and ``r**2B``. Older blocks
    weigh below ``e**-1200`` and vanish in double arithmetic, so the result is
    exact to rounding for series of any length, still with one exchange.
    """
    if smoothing not in RSI_SMOOTHINGS:
        raise ValueError(f"smoothing must be one of {RSI_SMOOTHINGS}")
    r = 1.0 - 1.0 / n
    big_b = _block_size(r)
    keys = [key] if isinstance(key, str) else list(key)
    w = series_window(key, order)
    i = F.col("__i")
    d = F.col("__d")
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))
    loss_abs = F.abs(d)
    exponent = F.greatest(i, F.lit(n)) if smoothing == "wilder" else i
    mult = F.when(i == 1, F.lit(float(n))).otherwise(F.lit(1.0)) if smoothing == "recursive" else F.lit(1.0)
    block = F.floor(i / F.lit(big_b))
    weight = F.pow(F.lit(1.0 / r), (exponent - F.col("__b") * F.lit(big_b)).cast("double")) * mult
    min_changes = 1 if smoothing == "recursive" else n

    staged = (df
              .withColumn("__i", F.row_number().over(w) - 1)
              .withColumn("__d", F.col(col) - F.lag(col).over(w))
              .withColumn("__b", block)
              .withColumn("__gp", gain * weight)
              .withColumn("__ga", loss_abs * weight))
    wb = Window.partitionBy(*keys, "__b").orderBy(*([order] if isinstance(order, str) else order))
    wb_run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wb_all = Window.partitionBy(*keys, "__b")
    staged = (staged
              .withColumn("__up", F.sum("__gp").over(wb_run))
              .withColumn("__ua", F.sum("__ga").over(wb_run))
              .withColumn("__tp", F.sum("__gp").over(wb_all))
              .withColumn("__ta", F.sum("__ga").over(wb_all)))
    rb, rb2 = r ** big_b, r ** (2 * big_b)

    def carry(total):
        return (F.coalesce(F.lag(total, big_b).over(w), F.lit(0.0)) * F.lit(rb)
                + F.coalesce(F.lag(total, 2 * big_b).over(w), F.lit(0.0)) * F.lit(rb2))

    s_plus = F.coalesce(F.col("__up"), F.lit(0.0)) + carry("__tp")
    s_abs = F.coalesce(F.col("__ua"), F.lit(0.0)) + carry("__ta")
    changes = F.count(d).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    value = F.when((changes >= min_changes) & (s_abs > 0), F.lit(100.0) * s_plus / s_abs)
    return staged.withColumn(out, value).drop("__i", "__d", "__b", "__gp", "__ga", "__up", "__ua", "__tp", "__ta")


def technicals(df: DataFrame, col: str = "close", key="symbol", order="date",
               rsi_n: int = 14, sma_n: int = 50, smoothing: str = "adjusted") -> DataFrame:
    """Add ``RSI``, ``SMA_50``, ``pct_change`` and ``rsi_slope`` to every row of every series."""
    out = rsi(df, col, rsi_n, smoothing, "RSI", key, order)
    out = sma(out, col, sma_n, "SMA_50", key, order)
    out = pct_change(out, col, "pct_change", key, order)
    return difference(out, "RSI", "rsi_slope", key, order)


def trailing_period(df: DataFrame, months: int | None = None, days: int | None = None, as_of=None,
                    col: str = "date") -> DataFrame:
    """Keep rows with ``as_of - period < col <= as_of``.

    ``as_of`` defaults to the newest value of ``col`` in ``df``, attached as a
    broadcast one-row aggregate so the bound stays a plain filter. It can also
    be a one-row DataFrame (first column taken), such as a cheap aggregate over
    the raw input, or a literal date that Spark pushes into the scan.
    """
    if (months is None) == (days is None):
        raise ValueError("give exactly one of months or days")
    if as_of is None or isinstance(as_of, DataFrame):
        bound = df.agg(F.max(col).alias("__as_of")) if as_of is None else \
            as_of.select(F.col(as_of.columns[0]).cast("date").alias("__as_of"))
        tagged = df.crossJoin(F.broadcast(bound))
    else:
        tagged = df.withColumn("__as_of", F.lit(as_of).cast("date"))
    start = F.add_months("__as_of", -months) if months is not None else F.date_sub("__as_of", days)
    return tagged.filter((F.col(col) > start) & (F.col(col) <= F.col("__as_of"))).drop("__as_of")
