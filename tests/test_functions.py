import datetime as dt
import urllib.parse

import pytest

from bourse.functions import in_session, parse_feed_time, to_symbol


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_symbol_normalisation(spark):
    got = one(spark, to_symbol("t"), [(" abc.ns ",), ("ABC",), ("A.NSX.NS",), ("x.NS.NS",)], "t string")
    assert got == ["ABC", "ABC", "A.NSX", "X.NS"]


def test_session_bounds_inclusive(spark):
    # 09:14:59, 09:15:00, 15:30:00 and 15:30:01 at UTC+05:30, given in UTC
    utc = [dt.datetime(2026, 6, 30, 3, 44, 59), dt.datetime(2026, 6, 30, 3, 45, 0),
           dt.datetime(2026, 6, 30, 10, 0, 0), dt.datetime(2026, 6, 30, 10, 0, 1)]
    assert one(spark, in_session("ts"), [(t,) for t in utc], "ts timestamp") == [False, True, True, False]


def test_feed_time_zones(spark):
    rows = [("Tue, 23 Jun 2026 12:46:27 GMT",), ("Tue, 23 Jun 2026 18:16:27 +0530",), ("23 Jun 2026 12:46:27 Z",),
            ("Tue, 23 Jun 2026 12:46:27 EST",), ("garbage",)]
    got = one(spark, parse_feed_time("s"), rows, "s string")
    assert got[:3] == [dt.datetime(2026, 6, 23, 12, 46, 27)] * 3
    assert got[3:] == [None, None]


def test_landed_csv_reader(spark, scratch):
    import os
    from bourse.sources.landed import read_landed
    with open(os.path.join(scratch, "watchlist.csv"), "w") as f:
        f.write("symbol,company,priority\nAAA,Made Up Ltd,1\n")
    r = read_landed(spark, scratch, "watchlist", "csv").collect()
    assert [(x.symbol, x.company, x.priority) for x in r] == [("AAA", "Made Up Ltd", 1)]
