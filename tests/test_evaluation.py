"""Signals of past sessions and of unseen symbols."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.plans import direction, evaluation
from bourse.sources.landed import read_landed


def test_symbol_split_cuts_rows_in_symbol_order(spark):
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(5)]
    rows = spark.createDataFrame([(s, d) for s in "BAC" for d in days[:4 if s == "C" else 3]], "symbol string, date date")
    got = sorted(tuple(r) for r in evaluation.symbol_split(rows, 0.5).select("symbol", "date", "split", "seen").collect())
    assert [r[2] for r in got] == ["train"] * 5 + ["test"] * 5
    assert [r[3] for r in got] == [True] * 6 + [False] * 4


def test_newest_past_features_equal_the_live_ones(spark, root_small):
    """On the last day, the history and the live service see the same rows."""
    macro = read_landed(spark, root_small, "macro_closes")
    series = evaluation._whole_series(spark, root_small).checkpoint()
    newest = series.agg(F.max("date")).first()[0]
    past = evaluation.past_features(series, macro.filter(F.col("date") <= newest))
    got = {r.symbol: r.features for r in past.filter(F.col("as_of") == newest).collect()}
    live = direction.live_features(read_landed(spark, root_small, "watchlist"), series.filter(
        F.col("date") > F.add_months(F.lit(newest), -12)), macro.filter(F.col("date") <= newest))
    want = {r.symbol: r.features for r in live.filter("status = 'ok'").collect()}
    assert got
    for symbol, features in got.items():
        assert features == pytest.approx(want[symbol], abs=1e-9)


def test_past_features_ignore_later_and_older_rows(spark, root_small):
    rng = np.random.default_rng(1)
    days = [date(2024, 1, 1) + timedelta(days=7 * i) for i in range(80)]  # 52 or 53 rows a year
    closes = (100 + rng.normal(0, 1, 80).cumsum()).tolist()
    rows = [("A", d, c) for d, c in zip(days, closes)]
    macro = read_landed(spark, root_small, "macro_closes")
    features = lambda rows: {r.as_of: r.features for r in evaluation.past_features(
        spark.createDataFrame(rows, "symbol string, date date, close double"), macro).collect()}
    found = features(rows)
    assert min(found) == days[49]
    assert features(rows[:70])[days[69]] == found[days[69]]
    recent = [c for d, c in zip(days[:70], closes) if d > days[69].replace(year=days[69].year - 1)]
    change = np.diff(recent)
    weight = (1 - 1 / 14) ** np.arange(len(change))[::-1]
    assert found[days[69]][0] == pytest.approx(100 * (weight * change.clip(0)).sum() / (weight * abs(change)).sum())
    assert found[days[69]][2] == pytest.approx(closes[69] / closes[68] - 1)


def test_track_record_of_hand_made_signals(spark):
    days = [date(2026, 1, d) for d in (1, 2, 5, 6)]
    series = spark.createDataFrame([("A", d, c) for d, c in zip(days, (10.0, 11.0, 11.0, 0.0))] + [("B", days[0], 1.0)],
                                   "symbol string, date date, close double")
    history = spark.createDataFrame(
        [("A", days[0], 10.0, "BUY", 0.6, "train"), ("A", days[0], 10.0, "BUY", 0.6, "test"),
         ("A", days[1], 11.0, "BUY", 0.6, "test"), ("A", days[2], 11.0, "SELL", 0.6, "test"),
         ("A", days[3], 0.0, "SELL", 0.6, "test"), ("B", days[0], 1.0, "BUY", 0.6, "test")], evaluation.HISTORY)
    (row,) = evaluation.signal_track_record(history, series).collect()
    assert tuple(row)[:2] == ("A", 3)
    assert tuple(row)[2:] == pytest.approx((1 / 3, 2 / 3, (0.1 + 0 - 1) / 3, 0.05))


def test_fading_sums_step_over_all_sessions_at_once():
    rng = np.random.default_rng(2)
    moves, first = rng.normal(size=(2, 300)), np.maximum(np.arange(300) - 250, 0)
    sums, before = evaluation.fading_sums(moves, first, 0.9)
    for place in (0, 1, 249, 299):
        want = [np.zeros(2)]
        for at in range(first[place] + 1, place + 1):
            want.append(want[-1] * 0.9 + moves[:, at])
        assert sums[:, place].tolist() == want[-1].tolist()
        assert before[:, place].tolist() == want[-2 if place else -1].tolist()


def test_past_features_hold_no_year_of_closes_per_row(spark, root_small, capsys):
    series = evaluation._whole_series(spark, root_small).select("symbol", "date", "close").checkpoint()
    evaluation.past_features(series, read_landed(spark, root_small, "macro_closes")).select("symbol").explain()
    assert "collect_list" not in capsys.readouterr().out
