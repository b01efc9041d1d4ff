"""Holding times and activity shifts against plain loops over whole tables and small made-up rows."""

import datetime as dt
import itertools
import math
from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest

from dualsite.operators import behaviour
from dualsite.plans import jobs


def plain_holding_times(clean):
    """Every deposit's amount, spent part and two times, by a queue of deposits per account."""
    accounts, found = defaultdict(list), {}
    for r in clean:
        accounts[r.account_number].append((r.transaction_timestamp, r.transaction_id, r.transaction_type, r.amount))
    for rows in accounts.values():
        queue = deque()
        for at, txn, kind, amount in sorted(rows):
            at, left = dt.datetime.fromisoformat(at), round(amount * 100)
            if kind == "DEPOSIT":
                found[txn] = [left, 0, None, None]
                queue.append(found[txn])
                continue
            while left and queue:
                deposit = queue[0]
                taken = min(left, deposit[0] - deposit[1])
                deposit[1] += taken
                deposit[2] = deposit[2] or at
                left -= taken
                if deposit[1] == deposit[0]:
                    deposit[3] = at
                    queue.popleft()
    return {txn: (Decimal(a) / 100, Decimal(s) / 100, first, last) for txn, (a, s, first, last) in found.items()}


@pytest.mark.parametrize("slice_seconds, money_slice", [(3600, 1 << 38), (300_000, 100_000_000)])
@pytest.mark.parametrize("tables_fixture", ["sf001", "odd"])
def test_holding_times(spark, request, tables_fixture, slice_seconds, money_slice):
    clean = jobs.clean_transactions(spark, request.getfixturevalue(tables_fixture))
    rows = behaviour.deposit_holding_times(clean, slice_seconds, money_slice).collect()
    got = {r.transaction_id: (r.amount, r.spent_amount, r.first_spent_at, r.emptied_at) for r in rows}
    assert len(rows) == len(got) and got == plain_holding_times(clean.collect())


def plain_cuts(counts, penalty):
    """The best of all ways to cut, tried in the order in which ties are decided."""
    ways = []
    for n in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), n):
            periods = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise((0, *cuts, len(counts)))]
            ways.append((sum(m * math.log(m / d) for m, d in periods if m) - penalty * n, list(cuts)))
    best = max(total for total, _ in ways)
    return next(cuts for total, cuts in ways if total > best - 1e-6)


def test_cuts():
    rng = np.random.default_rng(3)
    rows = np.array([[0] * 7, [4] * 7, [0, 0, 0, 9, 9, 9, 9], [5, 0, 5, 0, 5, 0, 5], [0, 30, 0, 0, 0, 30, 0],
                     *rng.poisson(rng.choice([0.3, 2, 12], (200, 7)))])
    for penalty in (0.0, 1.0, 6.0):
        assert behaviour.best_cuts(rows.astype(float), penalty) == [plain_cuts(r, penalty) for r in rows.tolist()]


def test_activity_shifts(spark, sf0001):
    clean = jobs.clean_transactions(spark, sf0001)
    counts = defaultdict(lambda: [0] * 13)
    for r in clean.collect():
        counts[r.account_number][int(r.transaction_timestamp[8:10]) - 1] += 1
    want = set()
    for account, days in list(counts.items()):
        cuts = plain_cuts(days, 2.0)
        for a, b, c in zip([0, *cuts], cuts, [*cuts[1:], 13]):
            want.add((account, dt.date(2025, 6, 1 + b), sum(days[a:b]) / (b - a), sum(days[b:c]) / (c - b)))
    got = behaviour.account_activity_shifts(clean, penalty=2.0).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
