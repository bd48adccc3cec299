"""Isotonic calibration against the min-max formula, and the laws of recalibrated scores."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.operators.calibration import calibrate, fit_isotonic
from churnlake.plans import backtesting

ROW = "churn_probability double, churn int"


def brute_force(rows):
    """The fitted value at each probability: the greatest over starts of the least mean over ends."""
    xs = sorted({p for p, _ in rows})
    sums = [(sum(y for p, y in rows if p == x), sum(p == x for p, _ in rows)) for x in xs]
    mean = lambda a, b: sum(s for s, _ in sums[a : b + 1]) / sum(n for _, n in sums[a : b + 1])
    last = len(xs) - 1
    return xs, [max(min(mean(a, b) for b in range(i, last + 1)) for a in range(i + 1)) for i in range(last + 1)]


@pytest.mark.parametrize("range_size", [100_000, 7])
@pytest.mark.parametrize("slope", [1.0, 0.0, -1.0])
def test_fit_matches_brute_force(spark, range_size, slope):
    """Outcomes that rise, stay or fall with the probability, pooled in one range and in many."""
    rnd = random.Random(8)
    rows = [(p, int(rnd.random() < 0.5 + slope * (p - 0.5))) for p in (rnd.randrange(60) / 60 for _ in range(400))]
    xs, ys = brute_force(rows)
    fit = fit_isotonic(spark.createDataFrame(rows, ROW).repartition(3), range_size=range_size)
    asked = [(x,) for x in [*xs, *xs[:5], -0.5, 1.5, *(rnd.random() for _ in range(50))]]
    found = calibrate(spark.createDataFrame(asked, "churn_probability double"), fit).collect()
    assert len(found) == len(asked)
    for r in found:
        assert r.calibrated_probability == pytest.approx(np.interp(r.churn_probability, xs, ys), abs=1e-12)


def test_no_outcomes_is_an_error(spark):
    with pytest.raises(ValueError, match="empty"):
        fit_isotonic(spark.createDataFrame([], ROW))


def test_recalibrated_scores_keep_rows_and_order(spark, sf001):
    rows = backtesting.recalibrate_scores(spark, sf001).collect()
    newest = backtesting.latest_predictions(spark, sf001).select("run_tag", "user_id", "churn_probability").collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(map(tuple, newest))
    values = [r.calibrated_probability for r in sorted(rows, key=lambda r: r.churn_probability)]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1


def test_mean_of_fit_is_the_observed_rate(spark, sf001):
    observed = backtesting.backtest_labels(spark, sf001)
    fitted = calibrate(observed, fit_isotonic(observed))
    mean, rate = fitted.agg(F.avg("calibrated_probability"), F.avg("churn")).first()
    assert fitted.count() == observed.count() and mean == pytest.approx(rate, abs=1e-12)
