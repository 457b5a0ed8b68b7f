"""Reports checked by hand-made series; all prices and headlines are made up for the tests."""

import datetime as dt

import pytest

from bourse import schemas
from bourse.plans import impact, ingest, technicals

FIRST = dt.date(2026, 1, 1)


def bars(spark, rows):
    return spark.createDataFrame([(s, d, c, c, c, c, 1) for s, d, c in rows], schemas.BARS)


def test_macd_of_straight_and_curved_series(spark):
    series = {"LINE": lambda i: 100.0 + i, "CURVE": lambda i: float(i * i), "SHORT": float}
    rows = [(s, FIRST + dt.timedelta(days=i), close(i)) for s, close in series.items()
            for i in range(10 if s == "SHORT" else 41)]
    got = {(r.symbol, (r.date - FIRST).days): r for r in technicals.macd_table(bars(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert got["LINE", 24].macd is None and got["LINE", 32].signal is None and got["SHORT", 9].macd is None
    assert (got["LINE", 25].macd, got["LINE", 33].signal) == pytest.approx((7, 7))
    assert got["LINE", 40].histogram == pytest.approx(0, abs=1e-9)
    assert (got["CURVE", 40].macd, got["CURVE", 40].signal) == pytest.approx((336.277099, 295.600855))


def test_download_audit_counts_changes_in_fetch_order(spark):
    fetch = [dt.datetime(2026, 1, day, 12) for day in (5, 6, 7)]
    nan = float("nan")
    rows = [("AAAAAA.NS", FIRST, 1.0, fetch[0]), ("AAAAAA.NS", FIRST, 1.0, fetch[0]),
            ("aaaaaa", dt.date(2026, 1, 2), 2.0, fetch[0]),
            ("AAAAAA.NS", FIRST, nan, fetch[1]), ("OTHERS.NS", FIRST, 1.0, fetch[1]),
            ("AAAAAA.NS", FIRST, 1.0, fetch[2]), ("AAAAAA.NS", dt.date(2026, 1, 2), 2.5, fetch[2]),
            ("AAAAAA.NS", dt.date(2026, 1, 3), 3.0, fetch[2])]
    landed = spark.createDataFrame([(t, d, c, c, c, c, 5.0, f) for t, d, c, f in rows],
                                   "ticker string, date date, open double, high double, low double, close double, "
                                   "volume double, fetched_at timestamp")
    watchlist = spark.createDataFrame([("AAAAAA",)], "symbol string")
    got = sorted(tuple(r)[1:] for r in ingest.download_audit(landed, watchlist).collect())
    assert got == [("rejected", 0, 0, 0), ("stored", 1, 1, 1), ("stored", 2, 0, 0)]


def test_news_counts_for_the_first_session_that_could_react(spark):
    friday, monday = dt.date(2026, 1, 2), dt.date(2026, 1, 5)
    prices = bars(spark, [("AAAAAA", FIRST, 100.0), ("AAAAAA", friday, 110.0), ("AAAAAA", monday, 99.0)])
    news = [("2026-01-02 10:00:00", 0.5),  # 15:30 in the exchange's time, at the close
            ("2026-01-02 10:00:01", 0.4), ("2026-01-03 08:00:00", 0.3),  # for Monday
            ("2026-01-04 20:00:00", -0.2), ("2026-01-01 05:00:00", -0.9),  # the latter has no previous close
            ("2026-01-05 11:00:00", 0.0), (None, 0.1), ("2026-01-02 05:00:00", None)]  # no session, time or score
    articles = spark.createDataFrame([("AAAAAA", *n) for n in news], "symbol string, at string, sentiment_score double") \
        .selectExpr("symbol", "CAST(concat(at, 'Z') AS timestamp) AS published_date", "sentiment_score")
    got = {r.tone: (r.articles, r.mean_return, r.up_share) for r in impact.news_impact(articles, prices).collect()}
    assert got == {"positive": (3, pytest.approx((0.1 - 0.1 - 0.1) / 3), pytest.approx(1 / 3)),
                   "negative": (1, pytest.approx(-0.1), 0.0)}
