"""The forecaster's backtest on hand-made closes."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.operators import lstm
from bourse.plans import forecaster, training


def closes(spark, change=None):
    """Closes made up for the test: A has 90 sessions, B the last 70 of them, C too few for a window."""
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(90)]
    rows = [(s, day, 100 + 10 * np.sin(n / 5) + (n if s == "A" else 0)) for s, skip in (("A", 0), ("B", 20), ("C", 40))
            for n, day in enumerate(days) if n >= skip]
    return spark.createDataFrame([(s, d, float(change[1] if change and d == change[0] else c)) for s, d, c in rows],
                                 "symbol string, date date, close double").repartition(3)


def test_windows_only_use_earlier_closes(spark):
    table = closes(spark)
    series = {}
    for r in table.orderBy("date").collect():
        series.setdefault(r.symbol, []).append((r.date, r.close))
    got = forecaster.earlier_windows(table).collect()
    assert len(got) == 30 + 10
    for r in got:
        before = [c for d, c in series[r.symbol] if d < r.date]
        low, high = min(before), max(before)
        assert (r.previous, r.low, r.high) == (before[-1], low, high)
        assert r.history == pytest.approx([(c - low) / (high - low) for c in before[-60:]])
        assert r.target == pytest.approx((r.close - low) / (high - low))


def test_later_closes_change_no_forecast(spark):
    # The cut-off is the session at position 72 of 90.
    first = dt.date(2026, 1, 1) + dt.timedelta(days=72)
    changed = first + dt.timedelta(days=6)
    forecast = lambda table: {(r.symbol, r.date): r.forecast for r in forecaster.past_forecasts(table).collect()}
    one, other = forecast(closes(spark)), forecast(closes(spark, (changed, 500.0)))
    assert min(d for _, d in one) == first and len(one) == 18 + 10
    for key, value in one.items():
        if key[1] <= changed:
            assert other[key] == pytest.approx(value, abs=1e-9)
    assert any(abs(other[k] - one[k]) > 1e-3 for k in one if k[1] > changed)


def test_errors_are_judged_against_an_unchanged_close(spark):
    day = dt.date(2026, 1, 1)
    rows = [("A", day, 10.0, 8.0, 9.0), ("A", day, 10.0, 12.0, 10.0), ("B", day, 5.0, 5.0, 6.0)]
    made = spark.createDataFrame(rows, "symbol string, date date, close double, previous double, forecast double")
    assert sorted(map(tuple, forecaster.forecast_errors(made).collect())) == [("A", 2, 0.5, 2.0, 0.75), ("B", 1, 1.0, 0.0, None)]


def test_memory_of_a_forecast_does_not_grow_with_the_batch():
    weights, windows = lstm.init(1), np.random.default_rng(0).random((4000, 60))
    tracemalloc.start()
    forecast = lstm.predict(weights, windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert forecast[-5:] == pytest.approx(lstm.predict(weights, windows[-5:]))


def test_training_is_spread_over_the_cores(spark):
    """Each row is worth a long training step, so even closes that fill no single task are dealt out."""
    rows = spark.range(4 * forecaster.ROWS_PER_TASK).selectExpr(
        "concat('S', id % 500) AS symbol", "date_add(DATE'2020-01-01', int(id / 500)) AS date", "double(id % 7) AS close")
    windows = training.sequence_windows(forecaster.spread(rows))
    got = windows.select(F.spark_partition_id().alias("task"), "symbol").distinct().collect()
    assert len({r.task for r in got}) == 4 and len(got) == 500
