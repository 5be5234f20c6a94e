"""Distributed running totals against brute force, with heavy ties and a hot value."""

import random

import pytest

from tessera.operators import ranks
from tessera.operators.ranks import exact_quantiles, rank_sum_auc


def _brute_quantile(values, q):
    values = sorted(values)
    n = len(values)
    return min(v for v in values if sum(x <= v for x in values) >= q * n)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_quantiles_with_a_hot_value(spark, seed):
    rnd = random.Random(seed)
    # Made-up values: a third of the rows share one value, the rest are spread with ties.
    values = [5.0] * 300 + [float(rnd.randint(-50, 50)) for _ in range(600)]
    groups = [("a", v) for v in values] + [("b", v * 2) for v in values[:200]]
    df = spark.createDataFrame(groups, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in groups if k == g]
        assert got[g] == tuple(_brute_quantile(vals, q) for q in (0.25, 0.5, 0.75))


@pytest.mark.parametrize("seed", [4, 5])
def test_rank_sum_auc_with_ties(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, 30)), int(rnd.random() < 0.3)) for _ in range(700)]
    rows += [(10.0, 1)] * 150 + [(10.0, 0)] * 150
    df = spark.createDataFrame(rows, "score double, label int")
    got = rank_sum_auc(df, "score", "label").collect()[0].auc_roc
    assert got == pytest.approx(_brute_auc(rows), rel=1e-12)


def test_quantiles_order_only_the_ranges_that_hold_them(spark):
    values = spark.range(10_000).selectExpr("double(id * 7 % 10007) AS v", "1L AS _c")
    ranged = ranks._ranged(values, "v", [], ranges=50)
    assert ranks.wanted_ranges(ranged, [0.0, 0.25, 0.5], []).count() == 3
    assert exact_quantiles(values, "v", [0.0, 1.0]).first()[0] == 0.0
