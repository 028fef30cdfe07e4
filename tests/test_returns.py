"""The model of returning buyers against Newton's method, and its cases without a model."""

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from emporia.plans.returns import FITTED_ON, TODAY, buyer_return_prediction_job, buyers_on, return_probabilities
from emporia.sources.tables import read_export

DDL = "user_id long, create_time timestamp_ntz"


def _standing(days_of, day):
    """Per buyer with an order before ``day``: the three counts and the outcome, counted one by one."""
    rows = {}
    for user, days in days_of.items():
        past = [d for d in days if d < day]
        if past:
            ahead = any(day <= d <= day + timedelta(89) for d in days)
            rows[user] = (len(past), (day - max(past)).days, (day - min(past)).days, ahead)
    return rows


def _newton(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty @ w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, slope)
    return w


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_probabilities_equal_those_of_newtons_method(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    days_of = {}
    for r in read_export(spark, folder, "fact_order_info").select("user_id", "create_time").collect():
        if r.user_id is not None and r.create_time is not None:
            days_of.setdefault(r.user_id, []).append(r.create_time.date())
    known, now = _standing(days_of, FITTED_ON), _standing(days_of, TODAY)
    x = np.log1p(np.array([r[:3] for r in known.values()], float))
    mean, deviation = x.mean(0), x.std(0, ddof=1)
    w = _newton((x - mean) / deviation, np.array([r[3] for r in known.values()], float))
    got = {r.user_id: r for r in buyer_return_prediction_job(spark, folder).collect()}
    assert got.keys() == now.keys()
    for user, r in got.items():
        assert (r.orders, r.days_since_last) == now[user][:2]
        score = w[0] + (np.log1p(np.array(now[user][:3], float)) - mean) / deviation @ w[1:]
        assert r.probability == pytest.approx(1 / (1 + np.exp(-score)), abs=1e-6)


@pytest.mark.parametrize("days, want", [([1], 0.0), ([1, 40], 1.0), ([], None)])
def test_one_outcome_is_everyones_probability(spark, days, want):
    start = datetime(2020, 1, 1, 12)
    orders = spark.createDataFrame([(u, start + timedelta(d)) for u in (1, 2) for d in days] + [(None, start), (3, None)], DDL)
    later = spark.createDataFrame([(7, start)], DDL)
    got = return_probabilities(buyers_on(orders, date(2020, 1, 31)), buyers_on(later, date(2020, 1, 31))).collect()
    assert [tuple(r) for r in got] == [(7, 1, 30, want)]


def test_the_outcome_covers_ninety_days(spark):
    day = date(2020, 1, 31)
    rows = [(u, datetime(2020, 1, 1)) for u in (1, 2, 3, 4)]
    rows += [(1, datetime(2020, 1, 31)), (2, datetime(2020, 1, 31, 23) + timedelta(89)), (3, datetime(2020, 1, 31) + timedelta(90))]
    got = {r.user_id: r.returned for r in buyers_on(spark.createDataFrame(rows, DDL), day).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 0.0, 4: 0.0}
