import datetime as dt

import pytest

from bourse import schemas
from bourse.operators.price_guard import quote_snapshot_from_guard
from bourse.plans import macro, quotes

D = dt.date(2026, 6, 26)


def bars(spark, rows):
    return spark.createDataFrame([(s, d, c, c, c, c, 1) for s, d, c in rows], schemas.BARS)


def candles(spark, rows):
    return spark.createDataFrame([(s, d, c, c, c, c, 1, 1) for s, d, c in rows],
                                 "symbol string, date date, open double, high double, low double, close double, "
                                 "volume long, minutes int")


def test_three_stitch_cases(spark):
    nxt = D + dt.timedelta(days=1)
    b = bars(spark, [("CUR", D, 10.0), ("BEHIND", D, 10.0), ("NONE", D, 10.0)])
    c = candles(spark, [("CUR", D, 11.0), ("BEHIND", nxt, 12.0)])
    s = {(r.symbol, r.date): (r.close, r.live) for r in quotes.stitched_series(b, c).collect()}
    assert s == {("CUR", D): (10.0, False), ("BEHIND", D): (10.0, False), ("BEHIND", nxt): (12.0, True),
                 ("NONE", D): (10.0, False)}
    cur = {r.symbol: (r.current_price, r.source) for r in quotes.current_prices(b, c).collect()}
    assert cur == {"CUR": (10.0, "daily"), "BEHIND": (12.0, "intraday"), "NONE": (10.0, "daily")}


def test_previous_close_comes_from_stitched_series(spark):
    b = bars(spark, [("A", D, 10.0), ("A", D + dt.timedelta(days=1), 11.0)])
    c = candles(spark, [("A", D + dt.timedelta(days=2), 12.0)])
    q = quotes.quote_snapshot(quotes.stitched_series(b, c)).collect()[0]
    assert (q.price, q.prev_close) == (12.0, 11.0)
    single = quotes.quote_snapshot(quotes.stitched_series(bars(spark, [("B", D, 5.0)]), c.limit(0))).collect()[0]
    assert single.prev_close == 5.0


def test_freshness_of_newest_accepted_price(spark):
    as_of = dt.datetime(2026, 6, 30, 10, 0, 0)
    rows = [(1, "FRESH", as_of, 10.0, 1, as_of - dt.timedelta(seconds=59)),
            (2, "STALE", as_of, 10.0, 1, as_of - dt.timedelta(seconds=60))]
    updates = spark.createDataFrame(rows, schemas.PRICE_UPDATES)
    guarded = updates.selectExpr("seq", "symbol", "ts", "price", "'accepted' AS status", "price AS good_price",
                                 "received_at")
    wl = spark.createDataFrame([("FRESH", None, 1), ("STALE", None, 2), ("NONE", None, 3)], schemas.WATCHLIST)
    got = {r.symbol: r.status for r in quote_snapshot_from_guard(guarded, updates, wl, as_of=as_of).collect()}
    assert got == {"FRESH": "fresh", "STALE": "stale", "NONE": "unavailable"}


def test_thin_instrument_gets_neutral_snapshot(spark):
    rows = [("nifty50", D - dt.timedelta(days=i), None, None, None, 100.0 + i, 0.0) for i in range(14)]
    rows += [("sp500", D - dt.timedelta(days=i), None, None, None, 100.0 + (i % 3), 0.0) for i in range(15)]
    m = spark.createDataFrame(rows, schemas.MACRO_CLOSES)
    got = {r.instrument: (r.pct_change, r.rsi, r.trend) for r in macro.macro_snapshot(m).collect()}
    assert got["nifty50"] == (0.0, 50.0, 0) and got["usd_inr"] == (0.0, 50.0, 0)
    assert got["sp500"][1] != 50.0 or got["sp500"][0] != 0.0
    assert len(got) == 4


def test_session_candle_keeps_completed_minute(spark):
    t = dt.datetime(2026, 6, 30, 4, 0)
    minutes = spark.createDataFrame([
        ("a.ns", t, 1.0, 2.0, 0.5, 1.5, 10.0), ("A.NS", t, 1.0, 2.0, 0.5, 1.6, 30.0),
        ("A.NS", t + dt.timedelta(minutes=1), 1.6, 1.7, 1.4, 1.45, float("nan")),
        ("A.NS", dt.datetime(2026, 6, 30, 3, 44), 9.0, 9.0, 9.0, 9.0, 5.0),
    ], schemas.LANDED_MINUTE_BARS)
    from bourse.plans.ingest import intraday_bars
    c = quotes.session_candles(intraday_bars(minutes)).collect()[0]
    assert (c.open, c.high, c.low, c.close, c.volume, c.minutes) == (1.0, 2.0, 0.5, 1.45, 30, 2)
