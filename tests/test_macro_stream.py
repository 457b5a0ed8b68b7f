"""The served macro panel over hand-made downloads, in one run and over restarts."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bourse.schemas import MACRO_DOWNLOADS
from bourse.streaming import macro, prices

START = dt.datetime(2026, 7, 1, 9)


def closes(dates, first=100.0):
    """Closes made up for the test: the index on every date, oil on the last one only."""
    days = [dt.date(2026, 6, 1) + dt.timedelta(days=d) for d in range(dates)]
    return [("nifty50", d, first + n) for n, d in enumerate(days)] + [("gold", d, 1.0) for d in days] + [("crude_oil", d, 7.0) for d in days[-1:]]


# Seconds after the start, and what came: short, whole, short, whole (NaN on one date makes it short), nothing, whole.
DOWNLOADS = [(0, closes(9)), (300, closes(10)), (600, closes(3)), (900, closes(10)[:-1] + [("nifty50", dt.date(2026, 6, 1), None)]),
             (1199, None), (1500, [])]
EXPECTED = [(0, False, "unavailable", None, None, None), (1, True, "fresh", 0, dt.date(2026, 6, 10), 109.0),
            (2, False, "fresh", 300, dt.date(2026, 6, 10), 109.0), (3, True, "fresh", 0, dt.date(2026, 6, 10), 109.0),
            (4, False, "fresh", 299, dt.date(2026, 6, 10), 109.0), (5, False, "stale", 600, dt.date(2026, 6, 10), 109.0)]


def land(spark, folder, numbers):
    rows = [(n, START + dt.timedelta(seconds=DOWNLOADS[n][0]), DOWNLOADS[n][1]) for n in numbers]
    spark.createDataFrame(rows, MACRO_DOWNLOADS).coalesce(1).write.mode("append").parquet(folder)


def statuses(spark, out):
    rows = macro.handled_downloads(spark, out).orderBy("download").collect()
    return [(r.download, r.accepted, r.status, r.age_seconds, r.served_date, r.nifty50) for r in rows]


@pytest.mark.parametrize("batches", [[range(6)], [[0], [1, 2], [2], [3, 4], [5]], [[0, 1, 2, 3, 4], [5]]])
def test_last_valid_panel_is_served(spark, scratch, batches):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for numbers in batches:  # a new run for each, from the checkpoint of the last
        land(spark, source, numbers)
        macro.run_macro_downloads(spark, source, out)
    assert statuses(spark, out) == EXPECTED
    now = F.lit(START + dt.timedelta(seconds=1700)).cast("timestamp")
    panel = macro.served_panel(spark, out, now).orderBy("date").collect()
    assert len(panel) == 10 and (panel[-1].nifty50, panel[-1].age_seconds, panel[-1].status) == (109.0, 800, "stale")


def test_a_lost_panel_is_an_error(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    land(spark, source, [1])
    macro.run_macro_downloads(spark, source, out)
    shutil.move(os.path.join(out, "served"), os.path.join(out, "elsewhere"))
    land(spark, source, [2])
    with pytest.raises(PySparkException):
        macro.run_macro_downloads(spark, source, out)


def test_a_lost_price_snapshot_is_an_error(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    columns = "seq long, symbol string, ts timestamp, price double, volume long, received_at timestamp"
    update = lambda seq, symbol: spark.createDataFrame([(seq, symbol, START, 5.0, 1, START)], columns).coalesce(1).write.mode("append").parquet(source)
    update(1, "A")
    snapshot = prices.run_quote_snapshot(spark, source, out)
    update(2, "B")
    prices.run_quote_snapshot(spark, source, out)
    assert {r.symbol for r in prices.latest_snapshot(spark, snapshot).collect()} == {"A", "B"}
    shutil.move(snapshot, os.path.join(out, "elsewhere"))
    update(3, "C")
    with pytest.raises(PySparkException):
        prices.run_quote_snapshot(spark, source, out)
