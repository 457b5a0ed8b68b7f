import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from bourse.plans import direction, scenarios


def test_direction_model_learns_planted_signal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        x = rng.normal(size=10)
        label = int(x[0] + 0.1 * rng.normal() > 0)
        split = "train" if i < 480 else "test"
        rows.append(("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), split, label, [float(v) for v in x]))
    data = spark.createDataFrame(rows, "symbol string, date date, split string, label int, features array<double>")
    trials, model = direction.tune(data, trials=2, seed=1, parallelism=2)
    got = trials.collect()
    assert len(got) == 2 and sum(r.is_best for r in got) == 1
    best = max(got, key=lambda r: (r.accuracy, -r.trial))
    assert best.is_best and best.accuracy > 0.8
    scored = direction.score(model, data.filter(F.col("split") == "test"))
    assert abs(direction.accuracy(scored) - best.accuracy) < 1e-12


def test_same_seed_same_trials():
    assert direction.draw_trials(5, 42) == direction.draw_trials(5, 42)
    for t in direction.draw_trials(20, 42):
        assert 100 <= t["n_trees"] <= 500 and 3 <= t["max_depth"] <= 7
        assert 0.01 <= t["learning_rate"] <= 0.1 and 0.6 <= t["subsample"] <= 1.0


def test_constant_prices_give_flat_paths(spark):
    start = spark.createDataFrame([("AAA", 100.0, 0.0), ("BBB", 50.0, None)],
                                  "symbol string, current_price double, volatility double")
    s = scenarios.price_scenarios(start)
    assert s.count() == 2 * 50 * 31
    assert {r.price for r in s.filter("symbol = 'AAA'").collect()} == {100.0}
    b = scenarios.scenario_bands(s).filter("step = 0").collect()
    assert all(r.p05 == r.p50 == r.p95 for r in b)


def test_scenarios_ignore_partitioning(spark):
    start = spark.createDataFrame([("AAA", 100.0, 0.02), ("BBB", 50.0, 0.01)],
                                  "symbol string, current_price double, volatility double")
    a = sorted(scenarios.price_scenarios(start.repartition(1)).collect())
    b = sorted(scenarios.price_scenarios(start.repartition(7)).collect())
    assert a == b


def test_approximate_bands_rank_error(spark):
    start = spark.createDataFrame([("AAA", 100.0, 0.03)], "symbol string, current_price double, volatility double")
    s = scenarios.price_scenarios(start, paths=2000, days=3)
    approx = {r.step: r for r in scenarios.scenario_bands_approx(s).collect()}
    prices = {}
    for r in s.collect():
        prices.setdefault(r.step, []).append(r.price)
    for step, vals in prices.items():
        vals = np.sort(vals)
        n = len(vals)
        for q, v in [(0.05, approx[step].p05), (0.5, approx[step].p50), (0.95, approx[step].p95)]:
            assert v in vals
            assert (vals < v).sum() <= np.ceil((q + 0.01) * n)
            assert (vals <= v).sum() >= np.floor((q - 0.01) * n)


def test_forecaster_gradient_matches_finite_differences():
    from bourse.operators import lstm
    w = lstm.init(1)
    assert w.shape == (31901,)
    rng = np.random.default_rng(0)
    x, y = rng.uniform(size=(3, 6)), rng.uniform(size=3)
    _, g = lstm.loss_and_grad(w, x, y)
    for k in rng.choice(len(w), 25, replace=False):
        wp, wm = w.copy(), w.copy()
        wp[k] += 1e-6
        wm[k] -= 1e-6
        num = (lstm.loss_and_grad(wp, x, y)[0] - lstm.loss_and_grad(wm, x, y)[0]) / 2e-6
        assert abs(num - g[k]) <= 1e-6 + 1e-3 * abs(num)


def test_forecaster_training_loss_falls(spark):
    from bourse.operators import lstm
    from bourse.plans import forecaster
    t = np.linspace(0, 20, 400)
    s = (np.sin(t) + 1) / 2
    rows = [([float(v) for v in s[i:i + 60]], float(s[i + 60])) for i in range(300)]
    windows = spark.createDataFrame(rows, "history array<double>, target double")
    w, losses = forecaster.train_forecaster(windows, rounds=3, lr=0.01, partitions=2)
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    before = np.mean((lstm.predict(lstm.init(42), x) - y) ** 2)
    after = np.mean((lstm.predict(w, x) - y) ** 2)
    assert after < before and losses[-1] < losses[0]
