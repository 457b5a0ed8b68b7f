"""Price updates: jump flags (parallel) and the sequential price guard (stateful).

``jump_flags`` compares each update with the symbol's previous update. It is a
lag, but a very active symbol can carry a large share of all updates, so the
series is cut into (symbol, time bucket) pieces: the lag runs inside each
piece, and the first row of a piece takes the last price of the symbol's
nearest earlier piece from a small per-piece summary. No task ever holds more
than one bucket of one symbol.

The guard accepts a price unless it moves more than the limit from the last
*accepted* price, which makes it sequential per symbol. All updates are put in
the order (symbol, arrival) and cut into pieces of about equal size, so a busy
symbol is spread over many tasks. A piece in the middle of a symbol doesn't know
the price it starts with, so it first says what it would make of any price; these
short answers are chained from piece to piece, and then every piece is judged
from its true start. Between micro-batches only four numbers per symbol are
kept: last accepted price, last key (two) and rejections in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..functions.numeric import is_missing
from ..functions.signals import is_price_jump

GUARD_ROWS = "seq long, symbol string, ts timestamp, price double, status string, good_price double"
GUARD_OUTPUT = f"{GUARD_ROWS}, received_at timestamp, previous_price double, volume long"


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per seq (redelivered copies are identical)."""
    return updates.dropDuplicates(["seq"])


def jump_flags(updates: DataFrame, limit: float = 0.20, bucket_seconds: int = 3600) -> DataFrame:
    """Per update: the previous update's price of the same symbol and whether the move is a jump."""
    u = (distinct_updates(updates).filter(F.col("price").isNotNull())
         .select("seq", "symbol", "ts", "price")
         .withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))))
    wb = Window.partitionBy("symbol", "bucket").orderBy("ts", "seq")
    u = (u.withColumn("prev_in", F.lag("price").over(wb))
         .withColumn("first_in", F.row_number().over(wb) == 1))
    last = u.groupBy("symbol", "bucket").agg(F.max_by("price", F.struct("ts", "seq")).alias("last_price"))
    carry = last.withColumn("carry", F.lag("last_price").over(Window.partitionBy("symbol").orderBy("bucket")))
    j = u.join(carry.select("symbol", "bucket", "carry"), ["symbol", "bucket"], "left")
    prev = F.when(F.col("first_in"), F.col("carry")).otherwise(F.col("prev_in"))
    out = j.withColumn("prev_price", prev)
    flag = F.when(F.col("prev_price").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(is_price_jump("price", "prev_price", limit), F.lit(False)))
    return out.select("seq", "symbol", "ts", "price", "prev_price", flag.alias("is_jump"))


def is_rejected(price, last: float, limit: float):
    """The rule of ``is_price_jump`` for arrays; nothing is rejected before a first accepted price (NaN)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (last > 0) & (np.abs(price - last) / last > limit)


def judge_prices(prices: np.ndarray, last: float, in_row: int, limit: float, max_rejections: int | None):
    """Status of each price and the price in force after it.

    Between two jumps from one price to the next all are accepted, and after a
    jump all are rejected until one is near the last accepted price. So the loop
    steps from stretch to stretch, not from price to price. After
    ``max_rejections`` in a row the next one is a ``shift`` to a new level.
    """
    status, good = np.full(len(prices), "accepted", object), np.empty(len(prices))
    jumps = np.flatnonzero(is_rejected(prices[1:], prices[:-1], limit)) + 1
    at = 0
    while at < len(prices):
        end, span = at, 64
        while end < len(prices):
            near = np.flatnonzero(~is_rejected(prices[end:end + span], last, limit))
            if len(near):
                end += near[0]
                break
            end, span = min(end + span, len(prices)), 2 * span
        shifts = max_rejections is not None and in_row + end - at > max_rejections
        if shifts:
            end = at + max_rejections - in_row
        status[at:end], good[at:end] = "rejected", last
        in_row += end - at
        at = end
        if at == len(prices):
            break
        if shifts:
            status[at] = "shift"
        calm = np.searchsorted(jumps, at, "right")
        end = jumps[calm] if calm < len(jumps) else len(prices)
        good[at:end] = prices[at:end]
        at, last, in_row = end, prices[end - 1], 0
    return status, good, in_row


def judged_rows(pdf: pd.DataFrame, key_ts, key_seq):
    """Places of the updates that aren't stale or without a price, places of all with a price, and the new latest key."""
    known = np.flatnonzero(~np.isnan(pdf["price"].to_numpy(dtype=float, na_value=np.nan)))
    # The latest key so far is a running maximum over all known prices, led by the state's key.
    ts, seq = pdf["__ts"].to_numpy(dtype=np.int64)[known], pdf["seq"].to_numpy(dtype=np.int64)[known]
    if key_ts is not None:
        ts, seq = np.append(int(key_ts), ts), np.append(int(key_seq), seq)
    if not len(ts):
        return known, known, (None, None)
    order = np.lexsort((seq, ts))
    rank = np.empty(len(ts), np.int64)
    rank[order] = np.cumsum((np.diff(ts[order], prepend=0) != 0) | (np.diff(seq[order], prepend=0) != 0))
    latest = np.maximum.accumulate(rank)
    newer = np.append(True, rank[1:] > latest[:-1])[len(ts) - len(known):][:len(known)]
    return known[newer], known, (int(ts[rank.argmax()]), int(seq[rank.argmax()]))


def guard_steps(pdf: pd.DataFrame, last_price, key_ts, key_seq, limit: float,
                max_rejections: int | None = None, in_row: int = 0):
    """Fold one symbol's updates (already in arrival order) into the guard state.

    Returns the per-update statuses, the price in force after each update and
    the new state: last accepted price, last key and rejections in a row.
    """
    prices = pdf["price"].to_numpy(dtype=float, na_value=np.nan)
    last = np.nan if last_price is None else float(last_price)
    status = np.full(len(pdf), "null", object)
    judged, known, key = judged_rows(pdf, key_ts, key_seq)
    status[known] = "stale"
    status[judged], good, in_row = judge_prices(prices[judged], last, in_row, limit, max_rejections)
    done = np.zeros(len(pdf), np.int64)
    done[judged] = 1
    in_force = np.append(last, good)[np.cumsum(done)]
    last = in_force[-1] if len(pdf) else last
    return status, in_force, (None if np.isnan(last) else float(last), *key, in_row)


def last_accepted(prices: np.ndarray, limit: float, max_rejections: int | None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each price, if it is accepted, which is the last one accepted after it; and the stretches without a jump."""
    jumps = np.flatnonzero(is_rejected(prices[1:], prices[:-1], limit)).tolist()
    ends = [*jumps, len(prices) - 1]
    stretches = list(zip([0, *(j + 1 for j in jumps)], ends))
    found = np.arange(len(prices))
    for start, end in reversed(stretches):
        at, span = end + 1, 64
        until = len(prices) if max_rejections is None else min(len(prices), at + max_rejections)
        while at < until:
            near = np.flatnonzero(~is_rejected(prices[at:min(at + span, until)], prices[end], limit))
            if len(near):
                at += near[0]
                break
            at, span = min(at + span, until), 2 * span
        found[start:end + 1] = found[at] if at < len(prices) else end
    return found, stretches


def entry_bounds(price: float, limit: float) -> tuple[float, float]:
    """The lowest and the highest last price from which ``price`` is accepted, to the last bit.

    Up to a limit of one half the differences near these bounds are exact, so
    rounding can't accept a price beyond them.
    """
    accepts = lambda last: not is_rejected(price, last, limit)
    bounds = []
    for bound, outside in ((price / (1 + limit), 0.0), (price / (1 - limit), np.inf)):
        while accepts(np.nextafter(bound, outside)):
            bound = np.nextafter(bound, outside)
        while not accepts(bound):
            bound = np.nextafter(bound, price)
        bounds.append(float(bound))
    return bounds[0], bounds[1]


def piece_summary(prices: np.ndarray, limit: float, max_rejections: int | None) -> dict:
    """What these prices make of any last accepted price they may start with.

    Each answer is a range of last prices and the state they end in; the first
    range that holds the last price counts. Outside all of them every price is
    rejected. With ``max_rejections`` there is one for each price that may be the
    first accepted, since it also depends on how many were rejected before.
    """
    low, high, place, end = [], [], [], []
    if len(prices):
        found, stretches = last_accepted(prices, limit, max_rejections)
        if max_rejections is not None:
            stretches = [(i, i) for i in range(min(len(prices), max_rejections + 1))]
        for start, stop in stretches:
            held = prices[start:stop + 1]
            held = held[held > 0]  # others are only accepted where there is no last price above 0
            a, b = (entry_bounds(held.min(), limit)[0], entry_bounds(held.max(), limit)[1]) if len(held) else (np.inf, -np.inf)
            if max_rejections is None and (not len(held) or any(x <= a and b <= y for x, y in zip(low, high))):
                continue
            low.append(a), high.append(b), place.append(start), end.append(found[start])
    at = np.array(end, int)
    return {"prices": len(prices), "low": low, "high": high, "place": place, "exit": prices[at].tolist(),
            "exit_in_row": (len(prices) - 1 - at).tolist(),
            "free_exit": float(prices[found[0]]) if len(prices) else None, "free_in_row": len(prices) - 1 - int(found[0]) if len(prices) else None}


def leave_piece(summary, last: float | None, in_row: int, max_rejections: int | None) -> tuple[float | None, int]:
    """Last accepted price and rejections in a row after a piece that starts with the given ones."""
    if summary["prices"] and (last is None or not last > 0):
        return summary["free_exit"], summary["free_in_row"]
    for low, high, place, price, rejected in zip(*(summary[c] for c in ("low", "high", "place", "exit", "exit_in_row"))):
        if low <= last <= high or (max_rejections is not None and place == max_rejections - in_row):
            return price, rejected
    return last, in_row + summary["prices"]


# Rows of a piece: updates, and before a symbol's first one the state it was left in, with ``in_row`` set.
STATE = "symbol string, price double, __ts long, seq long, in_row int"
JUDGED = f"{GUARD_OUTPUT}, __ts long, in_row int"
# Times pass through Python as plain numbers.
MARKED = ("seq long, symbol string, price double, status string, good_price double, previous_price double, volume long, "
          "__ts long, __rcv long, in_row int")
NO_STATE = (None, None, None, 0)
FRAME_ROWS = 10_000
JUDGED_PIECE = pa.schema([
    ("seq", pa.int64()), ("symbol", pa.string()), ("price", pa.float64()), ("status", pa.string()), ("good_price", pa.float64()),
    ("previous_price", pa.float64()), ("volume", pa.int64()), ("__ts", pa.int64()), ("__rcv", pa.int64()), ("in_row", pa.int32())])
SUMMARY = ("piece int, prices long, low array<double>, high array<double>, place array<int>, exit array<double>, "
           "exit_in_row array<int>, free_exit double, free_in_row int")


class Run(NamedTuple):
    """One symbol's distinct updates in a piece; ``state`` is None unless the piece holds the symbol's beginning."""

    symbol: str | None
    state: tuple | None
    updates: pd.DataFrame


def runs_of(batches: Iterator[pd.DataFrame]) -> list[Run]:
    held = [b for b in batches if len(b)]
    if not held:
        return []
    pdf = pd.concat(held, ignore_index=True)
    codes, _ = pd.factorize(pdf["symbol"], use_na_sentinel=False)
    # Copies of an update arrived at the same time, so they follow each other.
    seq, is_update = pdf["seq"].to_numpy(), pdf["in_row"].isna().to_numpy()
    first_copy = np.append(True, (np.diff(codes) != 0) | (seq[1:] != seq[:-1]) | ~is_update[:-1])
    pdf, codes = pdf[first_copy], codes[first_copy]
    cuts = (np.flatnonzero(np.diff(codes)) + 1).tolist()
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(pdf)]):
        run, state = pdf.iloc[start:end], None
        first = run.iloc[0]
        if not pd.isna(first["in_row"]):
            run = run.iloc[1:]
            key = (None, None) if pd.isna(first["__ts"]) else (int(first["__ts"]), int(first["seq"]))
            state = (None if pd.isna(first["price"]) else float(first["price"]), *key, int(first["in_row"]))
        found.append(Run(first["symbol"], state, run))
    return found


def judge_runs(runs: list[Run], start: tuple | None, goes_on: bool, limit: float,
               max_rejections: int | None) -> Iterator[pd.DataFrame]:
    """The updates of a piece with their statuses, and the state of each symbol that ends in it.

    ``start`` is the state of a first symbol that began in an earlier piece, and
    ``goes_on`` tells that the last one has more in the next. Symbols are handed
    on together, since a frame for each takes longer than judging its few updates.
    """
    held, rows, left = [], 0, []
    for n, (symbol, state, pdf) in enumerate(runs, 1):
        state = start if n == 1 and start else state or NO_STATE
        status, good, new_state = guard_steps(pdf, *state[:3], limit, max_rejections, state[3])
        before = np.append(np.nan if state[0] is None else state[0], good[:-1])
        held.append((pdf, status, good, np.where(status == "shift", before[:len(pdf)], np.nan)))
        rows += len(pdf)
        if n < len(runs) or not goes_on:
            left.append((symbol, *new_state))
        if rows >= FRAME_ROWS or n == len(runs):
            updates, *judged = zip(*held)
            pdf = pd.concat(updates)
            status, good, previous = map(np.concatenate, judged)
            yield pd.DataFrame({
                "seq": pdf["seq"], "symbol": pdf["symbol"], "price": pdf["price"], "status": status, "good_price": good,
                "previous_price": previous, "volume": pdf["volume"].astype("Int64"),
                "__ts": pdf["__ts"].astype("Int64"), "__rcv": pdf["__rcv"].astype("Int64"), "in_row": np.zeros(len(pdf), int)})
            held, rows = [], 0
    if left:
        symbol, price, key_ts, key_seq, in_row = map(list, zip(*left))
        none = pd.array([None] * len(left), "Int64")
        yield pd.DataFrame({
            "seq": pd.array(key_seq, "Int64"), "symbol": symbol, "price": pd.array(price, "Float64"), "status": [None] * len(left),
            "good_price": np.nan, "previous_price": np.nan, "volume": none, "__ts": pd.array(key_ts, "Int64"), "__rcv": none,
            "in_row": in_row})


def piece_ends(rows: DataFrame) -> list:
    """The first and last symbol of each sorted partition, and the latest key of the last one's known prices and state."""
    counts = F.when(F.col("in_row").isNull(), ~is_missing("price")).otherwise(F.col("__ts").isNotNull())
    key = F.when(counts, F.struct("__ts", "seq"))
    ends = rows.select(F.spark_partition_id().alias("piece"), "symbol", key.alias("key")).groupBy("piece").agg(
        F.min(F.struct("symbol")).alias("first"), F.max(F.struct("symbol", "key")).alias("last"))
    return ends.select("piece", "first.symbol", "last").select(
        "piece", F.col("symbol").alias("first"), F.col("last.symbol").alias("last"), F.col("last.key.__ts").alias("key_ts"),
        F.col("last.key.seq").alias("key_seq")).orderBy("piece").collect()


def guard_in_pieces(updates: DataFrame, state: DataFrame | None = None, limit: float = 0.20,
                    max_rejections: int | None = None, pieces: int | None = None) -> DataFrame:
    """Judge updates in arrival order, starting from each symbol's ``state``.

    Returns a row per update (distinct by ``seq``), and one with a null ``status``
    per symbol that holds its new state. A ``shift`` has the ``previous_price`` that
    was in force before it. ``pieces`` tasks, by default as many as a
    shuffle has, get about as many rows each, whatever their symbols. The driver
    only chains one short summary per piece.
    """
    if not 0 <= limit <= 0.5:
        raise ValueError("the limit must be between 0 and one half")
    spark = updates.sparkSession
    ship_package(spark)
    rows = updates.select(
        "symbol", "seq", "price", "volume", F.lit(None).cast("int").alias("in_row"),
        F.unix_micros("ts").alias("__ts"), F.unix_micros("received_at").alias("__rcv"))
    if state is not None:
        rows = rows.unionByName(state.withColumn("__rcv", F.lit(-(1 << 63))), allowMissingColumns=True)
    order = ("symbol", "__rcv", "seq")
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(pieces, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    prices = rows.select("symbol", "seq", "price", "in_row", "__ts")

    # For pieces that begin in the middle of a symbol: the latest key before them.
    begun, before, ordered = {}, None, piece_ends(prices)
    for piece in ordered:
        key = None if piece.key_ts is None else (piece.key_ts, piece.key_seq)
        if before and before.last == piece.first:
            begun[piece.piece] = latest
            if piece.first == piece.last:
                key = max((k for k in (key, latest) if k), default=None)
        before, latest = piece, key
    goes_on = {a.piece for a, b in zip(ordered, ordered[1:]) if b.piece in begun}
    within = {p.piece for p in ordered if p.piece in begun and p.first == p.last}

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = TaskContext.get().partitionId()
        if piece in goes_on:
            last = runs_of(batches)[-1]
            key = (begun[piece] or (None, None)) if piece in within else (last.state or NO_STATE)[1:3]
            judged, *_ = judged_rows(last.updates, *key)
            summary = piece_summary(last.updates["price"].to_numpy(dtype=float)[judged], limit, max_rejections)
            if piece not in within:  # its start is known, so one number says all
                price, in_row = leave_piece(summary, *(last.state or NO_STATE)[::3], max_rejections)
                summary |= {c: [] for c in ("low", "high", "place", "exit", "exit_in_row")} | {"free_exit": price, "free_in_row": in_row}
            yield pd.DataFrame({"piece": [piece], **{name: [value] for name, value in summary.items()}})

    # Python only gets the last symbol of each piece.
    ends = {p.piece: p.last for p in ordered}
    last = F.get(F.array(*[F.lit(ends.get(i)).cast("string") for i in range(max(ends, default=0) + 1)]), F.spark_partition_id())
    known = {s.piece: s for s in prices.filter(F.col("symbol").eqNullSafe(last)).mapInPandas(summaries, SUMMARY).collect()} if goes_on else {}
    starts, leaving = {}, (None, 0)
    for piece in (p.piece for p in ordered):
        if piece in begun:
            starts[piece] = (leaving[0], *(begun[piece] or (None, None)), leaving[1])
        if piece in within and piece in known:
            leaving = leave_piece(known[piece], *leaving, max_rejections)
        elif piece in known:
            leaving = known[piece].free_exit, known[piece].free_in_row

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, held = TaskContext.get().partitionId(), list(batches)
        if held:  # symbols pass as codes, which takes less time than a Python string for each row
            pdf = pa.Table.from_batches(held).to_pandas(strings_to_categorical=True)
            for judged in judge_runs(runs_of(iter([pdf])), starts.get(piece), piece in goes_on, limit, max_rejections):
                yield from pa.Table.from_pandas(judged, preserve_index=False).cast(JUDGED_PIECE).to_batches()

    is_update = F.col("status").isNotNull()
    return rows.mapInArrow(judge, MARKED).select(
        "seq", "symbol", F.when(is_update, F.timestamp_micros("__ts")).alias("ts"), "price", "status", "good_price",
        F.timestamp_micros("__rcv").alias("received_at"), "previous_price", "volume", F.when(~is_update, F.col("__ts")).alias("__ts"), "in_row")


def new_state(judged: DataFrame) -> DataFrame:
    """The state rows of ``guard_in_pieces``, as it takes them for the next updates."""
    return judged.filter(F.col("status").isNull()).select("symbol", "price", "__ts", "seq", "in_row")


def first_statuses(emitted: DataFrame) -> DataFrame:
    """One row per seq of guarded micro-batches (column ``batch``): the one emitted first."""
    rest = [c for c in emitted.columns if c not in ("seq", "batch")]
    return emitted.groupBy("seq").agg(F.min_by(F.struct(*rest), "batch").alias("first")).select("seq", "first.*")


def newest_accepted(guarded: DataFrame) -> DataFrame:
    """Per symbol, the last accepted update in arrival order: price, ts, received_at, seq."""
    acc = guarded.filter(F.col("status").isin("accepted", "shift"))
    return acc.groupBy("symbol").agg(
        F.max_by(F.struct("price", "ts", "received_at", "seq"), F.struct("received_at", "seq")).alias("l")
    ).select("symbol", "l.price", "l.ts", "l.received_at", "l.seq")


def level_shifts(guarded: DataFrame) -> DataFrame:
    """Per symbol: the price in force, rejected updates, and the last shift with its ratio to the price before."""
    arrival = F.struct("received_at", "seq")
    shift = F.struct("seq", F.try_divide("good_price", "previous_price").alias("ratio"))
    return guarded.groupBy("symbol").agg(
        F.max_by("good_price", arrival).alias("price"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "shift").alias("shifts"),
        F.max_by(shift, F.when(F.col("status") == "shift", arrival)).alias("last"),
    ).select("symbol", "price", "rejected", "shifts", F.when(F.col("shifts") > 0, F.col("last.seq")).alias("shift_seq"),
             F.when(F.col("shifts") > 0, F.col("last.ratio")).alias("shift_ratio"))


def snapshot_freshness(snapshot: DataFrame, updates: DataFrame, watchlist: DataFrame,
                       as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """Freshness of the newest accepted price per watchlist symbol.

    ``fresh`` when ``as_of - received_at`` is under the time-to-live, else
    ``stale`` (still served); ``unavailable`` when nothing was accepted.
    ``as_of`` defaults to the latest arrival in ``updates``.
    """
    last = snapshot.select("symbol", F.struct("price", "ts", "received_at").alias("l"))
    if as_of is None:
        bound = updates.agg(F.max("received_at").alias("__as_of"))
    else:
        bound = updates.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("__as_of"))
    j = watchlist.select("symbol").join(last, "symbol", "left").crossJoin(F.broadcast(bound))
    age = F.unix_micros("__as_of") - F.unix_micros("l.received_at")
    status = (F.when(F.col("l").isNull(), F.lit("unavailable"))
              .when(age < F.lit(ttl_seconds * 1_000_000), F.lit("fresh")).otherwise(F.lit("stale")))
    return j.select("symbol", F.col("l.price").alias("price"), F.col("l.ts").alias("ts"),
                    F.col("l.received_at").alias("received_at"), status.alias("status"))


def quote_snapshot_from_guard(guarded: DataFrame, updates: DataFrame, watchlist: DataFrame,
                              as_of=None, ttl_seconds: int = 60) -> DataFrame:
    """Newest accepted price per watchlist symbol with its freshness, from guarded updates."""
    return snapshot_freshness(newest_accepted(guarded), updates, watchlist, as_of, ttl_seconds)


def price_guard_backfill(updates: DataFrame, limit: float = 0.20, pieces: int | None = None) -> DataFrame:
    """Guard statuses of a whole history, equal to those of a stream that saw it in arrival order."""
    judged = guard_in_pieces(updates, None, limit, pieces=pieces).filter(F.col("status").isNotNull())
    return judged.select("seq", "symbol", "ts", "price", "status", "good_price")
