"""Returned purchases, recommendations and customer segments."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.jobs import retail as jobs
from tests.sqlcheck import rows


def line(customer, invoice, product, quantity, price, hour):
    return (invoice, product, None, quantity, dt.datetime(2011, 1, 1) + dt.timedelta(hours=hour), price, customer, "France")


def cancelled_one_by_one(lines):
    """Go through the lines unit by unit with a stack for each customer and product."""
    bought, returned, kept = Counter(), Counter(), Counter()
    stacks = defaultdict(list)
    for invoice, product, _, quantity, _, price, customer, _ in sorted(
        lines, key=lambda x: (x[4], x[3] < 0, x[0], x[5])
    ):
        stack = stacks[customer, product]
        if quantity > 0 and price >= 0:
            bought[customer, invoice, product] += quantity
            kept[customer, invoice, product] += quantity * price
            stack += [(invoice, price)] * quantity
        elif quantity < 0 and customer is not None:
            for _ in range(min(-quantity, len(stack))):
                source, paid = stack.pop()
                returned[customer, source, product] += 1
                kept[customer, source, product] -= paid
    return sorted((*map(str, key), n, returned[key], round(kept[key], 6)) for key, n in bought.items())


def points(found):
    logs = np.array([(np.log1p(r.days), np.log(r.invoices), np.log1p(r.Sales_value)) for r in found])
    return (logs - logs.mean(0)) / logs.std(0)


def within(data, groups):
    """Mean points of the groups, and the sum of squared distances to them."""
    means = np.array([data[groups == g].mean(0) for g in np.unique(groups)])
    return means, sum(((data[groups == g] - m) ** 2).sum() for g, m in zip(np.unique(groups), means))


def test_segments_are_close_to_the_best_grouping(spark, sf001):
    found = jobs.segment_customers(spark, sf001).collect()
    data, groups = points(found), np.array([r.segment for r in found])
    means, cost = within(data, groups)
    nearest = ((data[:, None] - means) ** 2).sum(2).argmin(1) + 1
    assert set(groups) == {1, 2, 3, 4, 5} and (nearest != groups).mean() <= 0.001
    sales = [np.mean([r.Sales_value for r in found if r.segment == s]) for s in range(1, 6)]
    assert sales == sorted(sales, reverse=True)
    random_state, best = np.random.default_rng(0), np.inf
    for _ in range(30):
        centres = data[random_state.choice(len(data), 5, replace=False)]
        for _ in range(60):
            own = ((data[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([data[own == g].mean(0) if (own == g).any() else centres[g] for g in range(5)])
        best = min(best, within(data, own)[1])
    assert cost <= 1.05 * best
