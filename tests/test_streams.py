"""Streams equal batch over several micro-batches and a restart from the checkpoint."""

import datetime as dt
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bourse.operators.price_guard import (guard_in_pieces, guard_steps, judge_prices, judge_runs, jump_flags, leave_piece,
                                          level_shifts, new_state, piece_summary, runs_of)
from bourse.plans import quotes
from bourse.streaming import candles, prices, trades
from oracle import assert_same


def split_file(src, out_dir, parts, name):
    """Write a landed table as ``parts`` files, in table order, one per micro-batch."""
    os.makedirs(out_dir, exist_ok=True)
    t = pq.read_table(src)
    bounds = np.linspace(0, t.num_rows, parts + 1).astype(int)
    for i in range(parts):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(out_dir, f"{name}-{i:03d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(out_dir, f"{name}-{i:03d}.parquet"), (mtime, mtime))
    return out_dir


def guard_replay(updates: pd.DataFrame, limit=0.2):
    u = updates.drop_duplicates("seq").sort_values(["received_at", "seq"], kind="mergesort")
    state, out = {}, {}
    for r in u.itertuples():
        last, key = state.get(r.symbol, (None, None))
        k = (r.ts, r.seq)
        if r.price is None or np.isnan(r.price):
            st = "null"
        elif key is not None and k <= key:
            st = "stale"
        else:
            key = k
            if last is not None and last > 0 and abs(r.price - last) / last > limit:
                st = "rejected"
            else:
                st, last = "accepted", r.price
        state[r.symbol] = (last, key)
        out[r.seq] = (st, last)
    return out


def test_guard_hand_sequence():
    pdf = pd.DataFrame({"price": [100.0, 120.0, 60.0, 61.0, 125.0], "__ts": [1, 2, 3, 4, 5], "seq": [1, 2, 3, 4, 5]})
    status, good, state = guard_steps(pdf, None, None, None, 0.2)
    assert list(status) == ["accepted", "accepted", "rejected", "rejected", "accepted"]
    assert list(good) == [100.0, 120.0, 120.0, 120.0, 125.0] and state == (125.0, 5, 5, 0)


def test_guard_shifts_after_too_many_rejections():
    pdf = pd.DataFrame({"price": [100.0, 50.0, 51.0, 50.0, 52.0], "__ts": [1, 2, 3, 4, 5], "seq": [1, 2, 3, 4, 5]})
    want = ["accepted", "rejected", "rejected", "shift", "accepted"]
    assert list(guard_steps(pdf, None, None, None, 0.2, max_rejections=2)[0]) == want
    for cut in range(1, 5):  # the same in two batches
        first, _, state = guard_steps(pdf[:cut], None, None, None, 0.2, 2)
        last, price, in_row = state[0], state[1:3], state[3]
        assert [*first, *guard_steps(pdf[cut:], last, *price, 0.2, 2, in_row)[0]] == want


def test_guard_equals_a_loop_over_random_updates():
    rng = np.random.default_rng(4)
    for turn in range(60):
        n = int(rng.integers(1, 300))
        price = np.round(100 * rng.choice([0.0, 0.1, 0.5, 1.0, 1.0, 1.0, 1.15, 1.3], n), 2)
        price[rng.random(n) < 0.05] = np.nan
        pdf = pd.DataFrame({"symbol": "A", "price": price, "ts": np.maximum(0, np.arange(n) - rng.integers(0, 4, n)),
                            "seq": rng.permutation(n), "received_at": np.arange(n)})
        pdf["__ts"] = pdf["ts"]
        want = guard_replay(pdf)
        cut = int(rng.integers(0, n))
        first, good, state = guard_steps(pdf[:cut], None, None, None, 0.2)
        rest, good_rest, _ = guard_steps(pdf[cut:], *state[:3], 0.2, None, state[3])
        assert [*first, *rest] == [want[s][0] for s in pdf["seq"]]
        assert [None if np.isnan(g) else g for g in [*good, *good_rest]] == [want[s][1] for s in pdf["seq"]]


@pytest.mark.parametrize("max_rejections", [None, 0, 3])
def test_pieces_say_what_they_make_of_any_price(max_rejections):
    rng = np.random.default_rng(6)
    for turn in range(150):
        levels = rng.choice([0.0, 1.0, 50.0, 61.0, 100.0, 120.0, 150.0], rng.integers(1, 5))
        held = rng.choice(levels, rng.integers(1, 60)) * rng.choice([1.0, 1.01, 0.9, 1.2], 1)
        summary = piece_summary(held, 0.2, max_rejections)
        for last in [None, 0.0, 50.0 / 1.2, 62.5, 125.0, *rng.uniform(30, 200, 5), *held[:3]]:
            for in_row in range((max_rejections or 0) + 1):
                _, good, after = judge_prices(held, np.nan if last is None else last, in_row, 0.2, max_rejections)
                assert leave_piece(summary, last, in_row, max_rejections) == (good[-1], after)


@pytest.mark.parametrize("max_rejections", [None, 2])
def test_guard_of_one_busy_symbol_in_many_pieces(spark, max_rejections):
    rng = np.random.default_rng(8)
    start = datetime(2026, 6, 30, 4)
    # Prices made up for the test: A has nine tenths of the updates, halves for good and comes back; some come late.
    rows = []
    for i in range(3000):
        symbol, level = ("A", 50.0 if 900 < i < 2200 else 100.0) if i % 10 else ("BC"[i % 20 // 10], 10.0)
        price = None if rng.random() < 0.01 else float(level * rng.choice([1, 1, 1, 1.1, 0.95, 100, 0.1], p=[0.3, 0.3, 0.3, 0.04, 0.04, 0.01, 0.01]))
        rows.append((i, symbol, start + dt.timedelta(seconds=i - int(rng.choice([0, 0, 0, 40]))), price, 1, start + dt.timedelta(seconds=i)))
    columns = "seq long, symbol string, ts timestamp, price double, volume long, received_at timestamp"
    updates, state, got = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")]), None, {}
    for part in (rows[:1200], rows[1200:1250], rows[1250:]):
        judged = guard_in_pieces(spark.createDataFrame(part, columns), state, 0.2, max_rejections, pieces=7).checkpoint()
        state = new_state(judged)
        got |= {r.seq: (r.status, r.good_price) for r in judged.filter("status IS NOT NULL").collect()}
    assert sorted(r.symbol for r in state.collect()) == ["A", "B", "C"]
    for _, one in updates.groupby("symbol"):
        one = one.assign(__ts=one["ts"].astype("datetime64[us]").astype("int64"))
        status, good, _ = guard_steps(one, None, None, None, 0.2, max_rejections)
        assert [got[s] for s in one["seq"]] == [(a, None if np.isnan(b) else b) for a, b in zip(status, good)]


def test_many_symbols_share_a_frame():
    n = 1000
    updates = pd.DataFrame({
        "symbol": np.repeat([f"S{i:03d}" for i in range(n)], 3), "seq": np.arange(3 * n), "price": np.tile([100.0, 50.0, 101.0], n),
        "volume": 1, "in_row": None, "__ts": np.arange(3 * n), "__rcv": np.arange(3 * n)})
    judged, left = judge_runs(runs_of(iter([updates])), None, False, 0.2, None)
    assert judged["status"].tolist() == ["accepted", "rejected", "accepted"] * n
    assert judged["seq"].tolist() == updates["seq"].tolist()
    assert left["symbol"].tolist() == updates["symbol"][::3].tolist() and set(left["price"]) == {101.0}
    assert left["seq"].tolist() == updates["seq"][2::3].tolist() and left["status"].isna().all()


def test_level_shifts_name_the_last_shift(spark, scratch):
    # Prices made up for the test: B halves for good, C has no price at all.
    made = [("B", 100.0), ("B", 50.0), ("C", None), ("B", 51.0), ("B", 50.0), ("B", 52.0), ("A", 7.0)]
    stamps = [datetime(2026, 6, 30, 5, 0, i) for i in range(len(made))]
    rows = [(i, s, t, p, 1, t) for i, ((s, p), t) in enumerate(zip(made, stamps))]
    source = os.path.join(scratch, "updates")
    spark.createDataFrame(rows, "seq long, symbol string, ts timestamp, price double, volume long, received_at timestamp") \
        .coalesce(1).write.parquet(source)
    sink = prices.run_price_guard(spark, source, os.path.join(scratch, "out"), max_rejections=2)
    got = sorted(tuple(r) for r in level_shifts(prices.guarded_updates(spark, sink)).collect())
    assert got == [("A", 7.0, 0, 0, None, None), ("B", 52.0, 2, 1, 4, 0.5), ("C", None, 0, 0, None, None)]


def test_price_guard_stream_with_restart_equals_replay(spark, root_small, scratch):
    src = split_file(os.path.join(root_small, "price_updates.parquet"), os.path.join(scratch, "in"), 4, "updates")
    out = os.path.join(scratch, "guard")
    # Two runs over the same checkpoint: the first sees two files, the second the rest.
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    for f in sorted(os.listdir(src))[:2]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    prices.run_price_guard(spark, first, out, max_files_per_trigger=1)
    for f in sorted(os.listdir(src))[2:]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    sink = prices.run_price_guard(spark, first, out, max_files_per_trigger=1)
    got = prices.guarded_updates(spark, sink).toPandas()
    want = guard_replay(pq.read_table(os.path.join(root_small, "price_updates.parquet")).to_pandas())
    assert len(got) == len(want) and got["seq"].is_unique
    for r in got.itertuples():
        st, last = want[r.seq]
        assert r.status == st
        assert (r.good_price is None or np.isnan(r.good_price)) if last is None else r.good_price == pytest.approx(last)


def test_trade_bars_with_late_repeated_and_false_prices(spark, scratch):
    # Trades made up for the test, in two files and two runs: (seq, second, price, volume).
    files = [[(1, 5, 100.0, 1), (2, 10, 101.0, 2), (3, 20, 1000.0, 4), (4, 61, 102.0, 8), (5, 62, None, 16), (6, 63, 0.0, 32)],
             [(2, 10, 101.0, 2), (3, 20, 1000.0, 4), (7, 3, 99.0, 64), (8, 4, 500.0, 128), (9, 3700, 103.0, 256)]]
    start, source, out = datetime(2026, 6, 30, 5), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    arrived = 0
    got = []
    for n, made in enumerate(files):
        rows = []
        for seq, second, price, volume in made:
            arrived += 1
            rows.append((seq, "A", start + dt.timedelta(seconds=second), price, volume, start + dt.timedelta(hours=2, seconds=arrived)))
        table = pa.table(dict(zip(("seq", "symbol", "ts", "price", "volume", "received_at"), map(list, zip(*rows)))))
        stamps = pa.timestamp("us", "UTC")
        for c in ("ts", "received_at"):
            table = table.set_column(table.schema.get_field_index(c), c, table[c].cast(stamps))
        pq.write_table(table, os.path.join(source, f"{n}.parquet"))
        bars = spark.read.parquet(trades.run_trade_bars(spark, source, out)).drop("hour")
        got.append(sorted(((r.ts - start).seconds // 60, r.open, r.high, r.low, r.close, r.volume, r.trades) for r in bars.collect()))
    assert got[0] == [(0, 100.0, 101.0, 100.0, 101.0, 3, 2), (1, 102.0, 102.0, 102.0, 102.0, 8, 1)]
    assert got[1] == [(0, 99.0, 101.0, 99.0, 101.0, 67, 3), (1, 102.0, 102.0, 102.0, 102.0, 8, 1), (61, 103.0, 103.0, 103.0, 103.0, 256, 1)]


def test_trade_bars_of_the_landed_updates_equal_a_loop(spark, root_small, scratch):
    src = split_file(os.path.join(root_small, "price_updates.parquet"), os.path.join(scratch, "in"), 3, "updates")
    got = spark.read.parquet(trades.run_trade_bars(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1)).toPandas()
    updates = pq.read_table(os.path.join(root_small, "price_updates.parquet")).to_pandas().drop_duplicates("seq")
    held = []
    for _, one in updates.sort_values(["received_at", "seq"]).groupby("symbol"):
        one = one.assign(__ts=one["ts"].astype("datetime64[us, UTC]").astype("int64"))
        status, good, _ = guard_steps(one, None, None, None, 0.2, 10)
        near = ~((good > 0) & (abs(one["price"] - good) / good > 0.2))
        held.append(one[(one["price"] > 0) & (np.isin(status, ["accepted", "shift"]) | ((status == "stale") & near))])
    want = pd.concat(held).sort_values(["ts", "seq"])
    want = want.groupby(["symbol", want["ts"].dt.floor("min").dt.tz_localize(None)]).agg(
        open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"), volume=("volume", "sum"), trades=("seq", "size"))
    got = got.drop(columns="hour").set_index(["symbol", "ts"]).sort_index()
    assert len(got) == len(want) and (got.to_numpy(float) == want[got.columns].sort_index().to_numpy(float)).all()


def test_jump_flags_cross_buckets(spark):
    t0 = dt.datetime(2026, 6, 30, 4, 0, 0)
    rows = [(i, "AAA", t0 + dt.timedelta(minutes=50 * i), p, 1, t0 + dt.timedelta(minutes=50 * i))
            for i, p in enumerate([100.0, 130.0, 131.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "seq long, symbol string, ts timestamp, price double, volume long, received_at timestamp")
    got = jump_flags(df, bucket_seconds=3600).orderBy("seq").collect()
    assert [r.prev_price for r in got] == [None, 100.0, 130.0, 131.0, 0.0]
    assert [r.is_jump for r in got] == [None, True, False, True, False]


def test_session_candle_stream_equals_batch(spark, root_small, scratch):
    src = split_file(os.path.join(root_small, "minute_bars.parquet"), os.path.join(scratch, "in"), 3, "minutes")
    sink = candles.run_session_candles(spark, src, os.path.join(scratch, "out"), max_files_per_trigger=1)
    got = candles.current_candles(spark, sink)
    assert_same(got, root_small, quotes.SESSION_CANDLES_SQL)


def test_live_signal_stream_equals_batch(spark, root_small, scratch):
    from bourse.plans import direction
    from bourse.streaming import signals
    src = split_file(os.path.join(root_small, "minute_bars.parquet"), os.path.join(scratch, "in"), 3, "minutes")
    folder = signals.run_signal_stream(spark, root_small, os.path.join(scratch, "out"), max_files_per_trigger=1,
                                       source=src)
    got = sorted(tuple(r) for r in signals.latest_signals(spark, folder).collect())
    want = sorted(tuple(r) for r in direction.live_signals_job(spark, root_small).collect())
    assert got == want


def test_quote_snapshot_stream_equals_batch(spark, root_small, scratch):
    from bourse.operators.price_guard import quote_snapshot_from_guard
    from bourse.sources.landed import read_landed
    src = split_file(os.path.join(root_small, "price_updates.parquet"), os.path.join(scratch, "in"), 3, "updates")
    snap = prices.run_quote_snapshot(spark, src, os.path.join(scratch, "snap"), max_files_per_trigger=1)
    updates = read_landed(spark, root_small, "price_updates")
    wl = read_landed(spark, root_small, "watchlist")
    got = sorted(tuple(r) for r in prices.snapshot_freshness(prices.latest_snapshot(spark, snap), updates, wl).collect())
    guarded = prices.stream_price_guard_job(spark, root_small)
    rcv = updates.dropDuplicates(["seq"]).select("seq", "received_at")
    want = sorted(tuple(r) for r in quote_snapshot_from_guard(guarded.join(rcv, "seq"), updates, wl).collect())
    assert got == want and len(got) > 0


def test_parallel_backfill_equals_sequential_replay(spark, root_small):
    from bourse.operators.price_guard import price_guard_backfill
    from bourse.sources.landed import read_landed
    got = price_guard_backfill(read_landed(spark, root_small, "price_updates"), pieces=23).toPandas()
    want = guard_replay(pq.read_table(os.path.join(root_small, "price_updates.parquet")).to_pandas())
    assert len(got) == len(want)
    for r in got.itertuples():
        st, last = want[r.seq]
        assert r.status == st
        assert (r.good_price is None or np.isnan(r.good_price)) if last is None else r.good_price == pytest.approx(last)


def test_backfill_crosses_long_rejection_runs(spark):
    from bourse.operators.price_guard import price_guard_backfill
    t0 = dt.datetime(2026, 6, 30, 4, 0, 0)
    # made-up prices: a real halving at step 3 is rejected for every later chunk
    prices_ = [100.0, 101.0, 102.0] + [51.0 + 0.1 * i for i in range(40)]
    rows = [(i, "AAA", t0 + dt.timedelta(minutes=10 * i), p, 1, t0 + dt.timedelta(minutes=10 * i))
            for i, p in enumerate(prices_)]
    df = spark.createDataFrame(rows, "seq long, symbol string, ts timestamp, price double, volume long, received_at timestamp")
    got = price_guard_backfill(df, pieces=9).orderBy("seq").collect()
    assert [r.status for r in got[:3]] == ["accepted"] * 3
    assert all(r.status == "rejected" and r.good_price == 102.0 for r in got[3:])


def test_bars_shuffle_updates_once_and_count_the_first_copy(spark):
    # Updates made up for the test; 2 and 3 are delivered again, and then judged otherwise.
    at = lambda second: dt.datetime(2026, 1, 5, 10, 0, second)
    rows = [(1, "A", at(1), 10.0, 5, True, 0), (2, "A", at(2), 99.0, 5, False, 0), (3, "A", at(3), 11.0, 7, True, 0),
            (2, "A", at(2), 99.0, 5, True, 1), (3, "A", at(3), 11.0, 7, True, 1)]
    bars = trades.minute_bars(spark.createDataFrame(rows, f"{trades.UPDATES}, batch int"))
    assert [tuple(r)[2:] for r in bars.collect()] == [(10.0, 11.0, 10.0, 11.0, 12, 2)]
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_piece_ends_find_the_latest_key_of_the_last_symbol(spark):
    from bourse.operators.price_guard import piece_ends
    rows = [("A", 1, 9.0, None, 50), ("B", 7, None, 0, 30), ("B", 2, 5.0, None, 20), ("B", 3, None, None, 90), ("B", 4, float("nan"), None, 95)]
    columns = "symbol string, seq long, price double, in_row int, __ts long"
    assert [tuple(r)[1:] for r in piece_ends(spark.createDataFrame(rows, columns).coalesce(1))] == [("A", "B", 30, 7)]
    assert [tuple(r)[1:] for r in piece_ends(spark.createDataFrame(rows[3:], columns).coalesce(1))] == [("B", "B", None, None)]
