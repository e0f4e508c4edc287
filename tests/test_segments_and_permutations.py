"""Copy-number segments and the permutation test against all cuts and all relabellings."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from fraglens.operators.permutation import permutation_test
from fraglens.operators.segments import copy_number_segments, cut_points
from tests.rows import reads_df, record


def cheapest(ratios):
    """The cheapest cut of all, by trying every one."""
    n = len(ratios)
    v = np.mean(np.diff(ratios) ** 2) / 2 if n > 1 else 0.0
    cost = {}
    for k in range(n):
        for inner in combinations(range(1, n), k):
            starts = [0, *inner]
            parts = [ratios[a:b] for a, b in zip(starts, [*starts[1:], n])]
            cost[tuple(starts)] = sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * np.log(n) * len(parts)
    least = min(cost.values())
    return list(min((c for c in cost if cost[c] <= least + 1e-9), key=lambda c: (len(c), c)))


def test_cuts_are_the_cheapest_of_all():
    random = np.random.default_rng(4)
    rows = [random.normal(1, 0.1, n) + np.repeat([0, 1, 0], [n // 3, n // 4, n - n // 3 - n // 4]) for n in range(1, 11)]
    rows += [np.ones(7), np.array([0.0, 1, 0, 1, 0, 1]), np.array([1.0, 1, 3, 3, 3]), np.zeros(1)]
    for ratios in rows:
        assert cut_points(ratios) == cheapest(ratios), ratios


def test_segments_show_a_gain(spark):
    # made-up fragments: three samples with 10 in each of nine bins, one of them with three times as many in bins 3 to 5
    def sample(name, gain, bins=range(9)):
        return [record(sample=name, qname=f"q{b}-{k}", pos=b * 1_000_000 + 5, tlen=150) for b in bins for k in range(10 * (3 if gain and 3 <= b <= 5 else 1))]
    rows = sample("c1", False) + sample("c2", False) + sample("s", True) + sample("part", False, [0])
    reads = reads_df(spark, rows)
    cohorts = spark.createDataFrame([("c1", "ctrl"), ("c2", "ctrl"), ("s", "als"), ("part", None)], "sample_id string, cohort string")
    found = {s: [] for s in ("c1", "c2", "s", "part")}
    for r in copy_number_segments(reads, cohorts).orderBy("start_bin").collect():
        found[r.sample_id].append((r.start_bin, r.end_bin, r.n_bins, round(r.ratio, 6)))
    assert found["c1"] == found["c2"] == [(0, 8, 9, 1.0)]
    assert found["s"] == [(0, 2, 3, 0.6), (3, 5, 3, 1.8), (6, 8, 3, 0.6)]
    assert found["part"] == [(0, 0, 1, 9.0), (1, 8, 8, 0.0)]
    twice = copy_number_segments(reads.unionByName(reads), cohorts)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, copy_number_segments(reads, cohorts).collect()))
    assert copy_number_segments(reads, cohorts.where("false")).isEmpty()


@pytest.mark.parametrize("at_once", [4, 100])
def test_shares_are_those_of_all_relabellings(spark, at_once):
    random = np.random.default_rng(9)
    table = random.normal(size=(9, 4))
    table[:5, 0] += 2
    table[2, 1] = np.nan
    table[:, 3] = 7.0
    rows = [(f"s{k}", f"f{j}", "als" if k < 5 else "ctrl", None if np.isnan(table[k, j]) else float(table[k, j])) for k in range(9) for j in range(4)]

    def t(cases, x):
        a, b = x[sorted(cases)], x[[k for k in range(9) if k not in cases]]
        a, b = a[~np.isnan(a)], b[~np.isnan(b)]
        s2 = (((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)
        return 0.0 if s2 < 1e-20 else abs(a.mean() - b.mean()) / np.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    every = np.array([[t(set(c), table[:, j]) for j in range(4)] for c in combinations(range(9), 5)])
    real = np.array([t(set(range(5)), table[:, j]) for j in range(4)])
    values = spark.createDataFrame(rows, "sample_id string, feature string, cohort string, value double")
    found = {r.feature: r for r in permutation_test(values, samples_at_once=at_once).collect()}
    assert found["f3"].p is None and found["f3"].p_adjusted is None and len(found) == 4
    for j in range(3):
        for got, share in ((found[f"f{j}"].p, (every[:, j] >= real[j] - 1e-9).mean()), (found[f"f{j}"].p_adjusted, (every.max(1) >= real[j] - 1e-9).mean())):
            assert abs(got - share) <= 5 * np.sqrt(share * (1 - share) / 10000) + 0.0005
        assert found[f"f{j}"].p <= found[f"f{j}"].p_adjusted
