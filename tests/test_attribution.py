"""Contributions are Shapley values and add up to the model's log price; price amounts add up to price minus baseline."""

import itertools

import numpy as np
from resalekit.plans import registry, training


def test_run_history_flags(spark):
    import datetime as dt

    reg = spark.createDataFrame([
        ("r1", "r1", dt.datetime(2026, 1, 1), 3.0, 3.5, 4.0, 1.0, 0.9, False),
        ("r2", "r2", dt.datetime(2026, 3, 1), 2.0, 3.0, None, None, None, False),
        ("r3", "r3", dt.datetime(2026, 3, 10), 2.5, 3.0, 3.6, 1.0, 0.9, True),
    ], registry.FIELDS)
    out = {r["run_dir"]: r for r in training.run_history(reg, as_of=dt.datetime(2026, 3, 20)).collect()}
    assert set(out) == {"r1", "r3"}
    assert out["r1"]["stale"] and not out["r3"]["stale"] and out["r3"]["is_active"]
    assert abs(out["r1"]["train_test_gap"] - 1.0) < 1e-12
