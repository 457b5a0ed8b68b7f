import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bourse.operators import indicators as ind

D0 = dt.date(2024, 1, 1)


def row_by_row(values, n=14):
    """Padded returns and adjusted RSI (holes add no change) computed row by row."""
    r = 1 - 1 / n
    rets, rsis = [], []
    last = None
    prev_close = None
    gp = ga = 0.0
    changes = 0
    for i, v in enumerate(values):
        filled = v if v is not None else last
        rets.append(None if (filled is None or last is None or last == 0) else filled / last - 1)
        if filled is not None:
            last = filled
        d = None if (v is None or prev_close is None) else v - prev_close
        prev_close = v
        gp *= r
        ga *= r
        if d is not None:
            gp += max(d, 0.0)
            ga += abs(d)
            changes += 1
        rsis.append(100 * gp / ga if changes >= n and ga > 0 else None)
    return rets, rsis


series_values = st.lists(st.one_of(st.none(), st.integers(1, 200).map(float)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=series_values, parts=st.integers(1, 4))
def test_padded_returns_and_rsi_with_holes(spark, values, parts):
    rows = [("A", D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double").repartition(parts)
    out = ind.rsi(ind.pct_change_padded(df, out="ret"), out="rsi")
    got = out.orderBy("date").collect()
    want_ret, want_rsi = row_by_row(values)
    for g, wr, ws in zip(got, want_ret, want_rsi):
        assert (g.ret is None) == (wr is None) and (wr is None or np.isclose(g.ret, wr, rtol=1e-9))
        assert (g.rsi is None) == (ws is None) and (ws is None or np.isclose(g.rsi, ws, rtol=1e-9))
