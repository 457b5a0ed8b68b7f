"""Missing sessions, market sensitivity, feature drift and the monthly backtest on hand-made rows."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from bourse.plans import drift, gaps, sensitivity

DAYS = [date(2026, 1, d) for d in (1, 2, 5, 6, 7)]  # Thursday to Wednesday
WEIGHTS = {"nifty_pct": 2.0, "usd_change": -1.0, "oil_change": 0.5, "sp500_change": 0.0}


def landed(spark, bars):
    fetched = datetime(2026, 1, 8)
    return spark.createDataFrame([(t, d, c, c, c, c, 10.0, fetched) for t, d, c in bars],
                                 "ticker string, date date, open double, high double, low double, close double, volume double, fetched_at timestamp")


def found_gaps(spark, bars, watched="AB", sessions=DAYS):
    watchlist = spark.createDataFrame([(s,) for s in watched], "symbol string")
    macro = spark.createDataFrame([("nifty50", d) for d in sessions * 2] + [("sp500", date(2026, 1, 3))], "instrument string, date date")
    return sorted(tuple(r) for r in gaps.missing_sessions(landed(spark, bars), watchlist, macro).collect())


def test_a_gap_spans_the_weekend_and_counts_rejected_rows(spark):
    bars = [("A.NS", DAYS[0], 1.0), ("a", DAYS[1], None), ("a", DAYS[1], float("nan")), ("A", DAYS[3], 1.0), ("A", DAYS[4], 1.0)]
    assert found_gaps(spark, bars, "A") == [("A", DAYS[1], DAYS[2], 2, 1)]


def test_gaps_start_at_the_first_bar_and_end_at_the_last_session(spark):
    # A starts on a Saturday that is no session; its bad row before that doesn't count. B has no bar at all.
    bars = [("A", DAYS[0], None), ("A", date(2026, 1, 3), 1.0), ("A", DAYS[3], 1.0), ("B", DAYS[2], None), ("C", DAYS[0], 1.0)]
    assert found_gaps(spark, bars) == [("A", DAYS[2], DAYS[2], 1, 0), ("A", DAYS[4], DAYS[4], 1, 0), ("B", DAYS[2], DAYS[4], 3, 1)]
    assert found_gaps(spark, [("A", d, 1.0) for d in DAYS], "A") == []
    assert found_gaps(spark, [], "A") == []


def test_sensitivity_finds_the_weights_that_made_the_returns(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(40):
        x = rng.normal(0, 0.01, 4).tolist()
        exact = 0.001 + float(np.dot(x, list(WEIGHTS.values())))
        rows += [("exact", 1.0, exact, *x), ("noisy", 1.0, exact + rng.normal(0, 0.01), *x), ("flat", 1.0, 0.25, *x),
                 ("one_factor_still", 1.0, exact, 0.01, *x[1:]), ("two_alike", 1.0, exact, x[1], *x[1:])]
        if i < 4:
            rows += [("short", 1.0, exact, *x), ("short", 0.0, exact, *x)]  # a close of 0 doesn't count
    table = spark.createDataFrame(rows, "symbol string, close double, pct_change double, " + ", ".join(f"{c} double" for c in WEIGHTS))
    got = {r[0]: tuple(r)[1:] for r in sensitivity.macro_sensitivity(table).collect()}
    assert got["exact"] == pytest.approx((40, 0.001, *WEIGHTS.values(), 1.0), abs=1e-9)
    assert got["flat"][:6] == pytest.approx((40, 0.25, 0, 0, 0, 0), abs=1e-9) and got["flat"][6] is None
    assert got["short"] == (4, *[None] * 6)
    assert got["one_factor_still"] == got["two_alike"] == (40, *[None] * 6)
    noisy = np.array([r[2:] for r in rows if r[0] == "noisy"])
    x, y = np.c_[np.ones(40), noisy[:, 1:]], noisy[:, 0]
    best, (left,), *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["noisy"] == pytest.approx((40, *best, 1 - left / ((y - y.mean()) ** 2).sum()), rel=1e-8)


def test_drift_of_two_features(spark):
    trained = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, 5)], "a double, b int")
    served = spark.createDataFrame([([4.0, 5.0],), ([2.0, 5.0],)], "features array<double>")
    rows = lambda t, s: {r[0]: tuple(r)[1:] for r in drift.feature_drift(t, s, ["a", "b"]).collect()}
    got = rows(trained, served)
    assert got["a"] == pytest.approx((2.0, (2 / 3) ** 0.5, 3.0, 1.5 ** 0.5, 0.5))
    assert got["b"] == (5.0, 0.0, 5.0, None, 0.0)
    assert rows(trained, served.limit(0))["a"][2:] == (None, None, None)
    assert rows(trained.limit(0), served)["a"] == (None, None, 3.0, None, None)
