"""Mined hard negatives equal those of a search over all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from bagtrail.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_all_pairs(ids, labels, v, every):
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        others = order[labels[order] != labels[a]]
        for p in order[labels[order] == labels[a]][:5]:
            fits = others[(50 * score[p] <= 100 * score[others]) & (100 * score[others] <= 95 * score[p])][:3]
            out |= {(ids[a], ids[p], k + 1, ids[x], score[p], score[x]) for k, x in enumerate(fits)}
    return out


@pytest.mark.parametrize("copies", [1, 400])
def test_mining_equals_a_search_over_all_pairs(spark, copies):
    """Also with a third of all vectors alike, so that ties and one full leaf decide."""
    rng = np.random.default_rng(copies)
    v = np.floor(40 * rng.normal(size=(30, 6))[rng.integers(0, 30, 1200)] + 12 * rng.normal(size=(1200, 6)))
    v[:copies] = v[0]
    ids, labels = rng.permutation(1200), rng.integers(0, 4, 1200)
    rows = [(int(i), x.tolist(), int(y), "clash") for i, x, y in zip(ids, v, labels)]
    odd = [(5000, None, 1, ""), (5050, [float("nan")] * 6, 1, ""), (5100, [None] * 6, 1, ""), (5150, [1.0] * 6, None, ""),
           (5200, [1.0] * 3, 1, ""), (None, [1.0] * 6, 1, ""), (5250, [], 1, "")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    got = {tuple(r) for r in mine_negatives(table, table.where("vec_id % 50 = 0")).collect()}
    assert got == by_all_pairs(ids, labels, v, 50)


def test_empty_and_tiny_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [2.0, 2.0], 1, ""), (2, [1.0, 1.0], 2, ""), (2, [1.0, 1.0], 2, "")], SCHEMA)
    assert mine_negatives(table.limit(0), table).count() == 0
    assert mine_negatives(table, table.limit(0)).count() == 0
    # The positive scores 6 and the repeated negative 3: just inside, and counted twice.
    got = mine_negatives(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, 6.0, 3.0), (0, 1, 2, 2, 6.0, 3.0)]
