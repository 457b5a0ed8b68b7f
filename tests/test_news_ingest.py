import datetime as dt
import email.utils
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from bourse import schemas
from bourse.plans import ingest
from bourse.sources import tables


def parse_with_stdlib(path):
    t = pq.read_table(path).to_pandas()
    out = []
    for d, sym, x in zip(t.doc_id, t.symbol, t.xml):
        try:
            r = ET.fromstring(x.encode())
        except ET.ParseError:
            continue
        for pos, it in enumerate(r.findall("./channel/item")):
            def f(tag):
                e = it.find(tag)
                return (e.text or "").strip() or None if e is not None else None
            ts = None
            if f("pubDate"):
                try:
                    ts = email.utils.parsedate_to_datetime(f("pubDate")).astimezone(dt.timezone.utc).replace(tzinfo=None)
                except (TypeError, ValueError):
                    ts = None
            if f("title") and f("link") and f("source") and ts:
                out.append((int(d), pos, sym, f("title"), f("link"), ts, f("source")))
    return sorted(out)


def test_daily_ingest_rerun_changes_nothing(spark, root_small, scratch):
    ingest.run_daily_ingest(spark, root_small, scratch)
    once = sorted(tables.read_table(spark, scratch, "bars", schemas.BARS).collect())
    ingest.run_daily_ingest(spark, root_small, scratch)
    twice = sorted(tables.read_table(spark, scratch, "bars", schemas.BARS).collect())
    assert once == twice and len(once) > 0


def test_fetch_by_fetch_equals_all_at_once(spark, root_small):
    landed = spark.read.schema(schemas.LANDED_DAILY_BARS).parquet(os.path.join(root_small, "daily_bars.parquet"))
    wl = spark.read.schema(schemas.WATCHLIST).parquet(os.path.join(root_small, "watchlist.parquet"))
    fetches = sorted(r[0] for r in landed.select("fetched_at").distinct().collect())
    table = spark.createDataFrame([], schemas.BARS)
    for f in fetches:
        table = ingest.upsert(table, ingest.stored_bars(landed.filter(landed.fetched_at == f), wl)).checkpoint()
    assert sorted(table.collect()) == sorted(ingest.stored_bars(landed, wl).collect())


def test_upsert_incoming_wins(spark):
    old = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], schemas.BARS)
    new = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 2.0, 1)], schemas.BARS)
    assert [r.close for r in ingest.upsert(old, new).collect()] == [2.0]
