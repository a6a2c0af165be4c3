"""Least empty miles against every possible assignment, and the job's laws."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tripmart.operators.returns import empty_return_miles, least_miles
from tripmart.plans.study import Study


def test_least_miles_matches_all_assignments():
    chance = random.Random(2)
    for _ in range(200):
        m, n, cars = chance.randint(1, 4), chance.randint(1, 4), chance.randint(4, 6)
        cut = lambda k: np.bincount([*range(k), *(chance.randrange(k) for _ in range(cars - k))], minlength=k)
        spare, lacking = cut(m), cut(n)
        miles = np.array([[chance.random() * 9 for _ in range(n)] for _ in range(m)])
        rows, columns = np.repeat(range(m), spare), np.repeat(range(n), lacking)
        best = min(miles[rows, list(order)].sum() for order in set(itertools.permutations(columns)))
        assert least_miles(spare, lacking, miles) == pytest.approx(best)


def test_returns_are_no_longer_than_rides_and_the_same_backwards(spark, sf001):
    scoped = Study.load(spark, sf001).scoped
    swapped = {f"{a}{c}": f"{b}{c}" for a, b in (("PU", "DO"), ("DO", "PU")) for c in ("Zone", "Lat", "Lon")}
    back = scoped.select(*(scoped[swapped.get(c, c)].alias(c) for c in scoped.columns))
    there, back = ({(r.provider, r.trip_date): r for r in empty_return_miles(x).collect()} for x in (scoped, back))
    assert there.keys() == back.keys() and sum(r.trip_count for r in there.values()) == scoped.count()
    for key, r in there.items():
        assert r.empty_miles <= r.ridden_miles + 1e-6 and (r.cars_moved > 0) == (r.empty_miles > 0)
        assert (r.trip_count, r.cars_moved) == (back[key].trip_count, back[key].cars_moved)
        assert (r.ridden_miles, r.empty_miles) == pytest.approx((back[key].ridden_miles, back[key].empty_miles))
