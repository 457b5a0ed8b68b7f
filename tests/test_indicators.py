import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.operators import indicators as ind
from bourse.plans import training

CLOSES = [100, 102, 101, 104, 103, 103, 107, 106, 108, 105, 109, 111, 110, 112, 115, 113, 116, 114]
D0 = dt.date(2024, 1, 1)


def series(spark, values, symbol="AAA"):
    rows = [(symbol, D0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def col(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").collect()]


@pytest.mark.parametrize("smoothing,first,expected", [
    ("adjusted", 14, [77.274346, 69.564008, 73.788763, 67.101622]),
    ("recursive", 1, [84.955475, 79.147957, 81.221599, 75.809075]),
    ("wilder", 14, [75.862069, 70.617284, 73.569110, 68.619832]),
])
def test_rsi_hand_values(spark, smoothing, first, expected):
    out = col(ind.rsi(series(spark, CLOSES), smoothing=smoothing, out="r"), "r")
    assert all(v is None for v in out[:first])
    assert all(v is not None for v in out[first:])
    assert [round(v, 6) for v in out[14:18]] == pytest.approx(expected, abs=1e-6)


def test_rsi_rising_falling_flat(spark):
    up = col(ind.rsi(series(spark, range(100, 130)), out="r"), "r")
    down = col(ind.rsi(series(spark, range(130, 100, -1)), out="r"), "r")
    flat = col(ind.rsi(series(spark, [50] * 30), out="r"), "r")
    assert up[14:] == pytest.approx([100.0] * 16)
    assert down[14:] == pytest.approx([0.0] * 16)
    assert all(v is None for v in flat)


def _rsi_by_definition(values, n=14):
    """Adjusted RSI by the definition, with weights relative to the current row."""
    r = 1 - 1 / n
    out = [None] * len(values)
    gp = ga = 0.0
    for i in range(1, len(values)):
        d = values[i] - values[i - 1]
        gp = gp * r + max(d, 0.0)
        ga = ga * r + abs(d)
        if i >= n and ga > 0:
            out[i] = 100 * gp / ga
    return out


def test_rsi_long_series_matches_definition(spark):
    rng = np.random.default_rng(7)
    values = list(100 + np.cumsum(rng.normal(0, 1, 12_000)))
    got = col(ind.rsi(series(spark, values), out="r"), "r")
    want = _rsi_by_definition(values)
    assert got[:14] == want[:14]
    assert np.allclose(np.array(got[14:], dtype=float), np.array(want[14:], dtype=float), rtol=1e-9, atol=1e-9)


def test_returns_plain_and_padded(spark):
    s = series(spark, [10, 11, None, 12])
    plain = col(ind.pct_change(s, out="x"), "x")
    padded = col(ind.pct_change_padded(s, out="x"), "x")
    assert plain[0] is None and plain[1] == pytest.approx(0.1) and plain[2] is None and plain[3] is None
    assert padded[0] is None and padded[1] == pytest.approx(0.1)
    assert padded[2] == pytest.approx(0.0) and padded[3] == pytest.approx(0.090909, abs=1e-6)


def test_zero_previous_close_gives_null_return(spark):
    assert col(ind.pct_change(series(spark, [0, 5]), out="x"), "x") == [None, None]


def test_sma_needs_full_window_and_trend_flag(spark):
    s = ind.sma(series(spark, range(1, 51)), n=50, out="m")
    vals = col(s, "m")
    assert all(v is None for v in vals[:49]) and vals[49] == pytest.approx(25.5)
    t = col(ind.trend_flag(s, "close", "m", "t"), "t")
    assert t[:49] == [0] * 49 and t[49] == 1


def test_technicals_rows_for_49_and_50_bars(spark):
    bars = series(spark, [100 + (i % 7) for i in range(49)], "A49").unionByName(
        series(spark, [100 + (i % 7) for i in range(50)], "A50"))
    from bourse.plans.technicals import technicals_table
    got = technicals_table(bars).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in got} == {"A50": 1}


def test_direction_label(spark):
    assert col(ind.direction_label(series(spark, [10, 10, 11]), out="y"), "y") == [0, 1, None]


def test_sequence_windows_need_sixty_earlier_rows(spark):
    t = series(spark, range(60), "S60").unionByName(series(spark, range(61), "S61"))
    w = training.sequence_windows(t).collect()
    assert [r["symbol"] for r in w] == ["S61"]
    assert len(w[0]["history"]) == 60 and w[0]["target"] == pytest.approx(1.0)


def test_forward_fill_carries_monday_macro_to_wednesday(spark):
    mon, tue, wed = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    bars = spark.createDataFrame([("A", mon, 1.0), ("A", wed, 2.0)], "symbol string, date date, close double")
    macro = spark.createDataFrame([(mon, 0.5), (tue, 0.7)], "date date, m double")
    j = ind.forward_fill(bars.join(macro, "date", "left"), ["m"])
    assert col(j, "m") == [0.5, 0.5]


def test_rsi_ignores_partitioning_and_other_symbols(spark):
    a = series(spark, CLOSES, "A")
    b = series(spark, list(reversed(CLOSES)), "B")
    both = ind.rsi(a.unionByName(b).repartition(5), out="r").filter(F.col("symbol") == "A")
    alone = ind.rsi(a.coalesce(1), out="r")
    assert col(both, "r") == col(alone, "r")


def test_appending_later_bars_leaves_earlier_rows_unchanged(spark):
    rng = np.random.default_rng(11)
    values = list(100 + np.cumsum(rng.normal(0, 1, 140)))
    from bourse.plans.technicals import technicals_table
    short = {r.date: r for r in technicals_table(series(spark, values[:100])).collect()}
    longer = {r.date: r for r in technicals_table(series(spark, values)).collect()}
    assert short and all(longer[d] == row for d, row in short.items())
