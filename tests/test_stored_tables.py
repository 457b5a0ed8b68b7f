"""Stored tables: an update touches only the parts that its rows belong to."""

import datetime as dt
import os

import pytest

from bourse import schemas
from bourse.plans import ingest
from bourse.sources import tables


def bars(spark, *rows):
    return spark.createDataFrame([(s, d, 1.0, 1.0, 1.0, c, 1) for s, d, c in rows], schemas.BARS)


def files(folder):
    return {f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_upsert_rewrites_only_the_months_it_touches(spark, scratch):
    may, june = dt.date(2026, 5, 4), dt.date(2026, 6, 4)
    ingest.upsert_stored(spark, bars(spark, ("A", may, 1.0), ("A", june, 1.0), ("B", june, 1.0)), scratch)
    before = files(os.path.join(scratch, "bars", "month=2026-05"))
    ingest.upsert_stored(spark, bars(spark, ("A", june, 2.0), ("C", june, 3.0)), scratch)
    stored = tables.read_table(spark, scratch, "bars", schemas.BARS)
    assert stored.columns == schemas.BARS.fieldNames()
    assert sorted((r.symbol, r.date, r.close) for r in stored.collect()) == [("A", may, 1.0), ("A", june, 2.0), ("B", june, 1.0), ("C", june, 3.0)]
    assert before and files(os.path.join(scratch, "bars", "month=2026-05")) == before
    beside = tables.rows_beside(spark, scratch, "bars", schemas.BARS, bars(spark, ("Z", may, 1.0)))
    assert [(r.symbol, r.date) for r in beside.collect()] == [("A", may)]


def test_new_urls_are_looked_up_in_their_own_buckets(spark, scratch):
    row = lambda url: (1, "A", "t", None, "s", url, None)
    stored = spark.createDataFrame([row(f"u{i}") for i in range(200)], schemas.NEWS_ARTICLES)
    tables.write_parts(stored, scratch, "news_articles")
    found = tables.rows_beside(spark, scratch, "news_articles", schemas.NEWS_ARTICLES, spark.createDataFrame([("u7",), ("new",)], "url string"))
    assert "u7" in {r.url for r in found.select("url").collect()} and found.count() < 30


@pytest.fixture()
def warehouse(spark, scratch):
    spark.conf.set("bourse.warehouse.dir", scratch)
    yield scratch
    spark.conf.unset("bourse.warehouse.dir")
