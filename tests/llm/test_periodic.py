"""Runs in texts against a comparison of all distances; the texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from bagtrail.llm.periodic import find_periods, find_runs


def by_all_periods(symbols):
    found = {}
    for period in range(1, len(symbols) // 3 + 1):
        same = np.concatenate([[0], symbols[:-period] == symbols[period:], [0]])
        for start, stop in zip(np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)):
            if stop + period - start >= 3 * period:
                found.setdefault((start, stop + period), period)
    return sorted((start, period, end) for (start, end), period in found.items())


def test_runs_equal_a_comparison_of_all_distances():
    rng = np.random.default_rng(5)
    for turn in range(600):
        symbols = rng.integers(0, 1000 if turn % 3 else rng.integers(1, 5), rng.integers(1, 400))
        for _ in range(turn % 4):  # repeats inside repeats
            part = symbols[rng.integers(0, len(symbols)):]
            part[:] = np.resize(part[:rng.integers(1, len(part) + 1)], len(part))
        assert [(s, p, e) for s, e, p in find_periods(symbols)] == by_all_periods(symbols)


def test_documents_of_one_batch_stay_apart(spark):
    abc, texts = "a b c " * 8, {}
    texts[0] = None
    texts[1] = " \n\t"
    texts[2] = abc                              # 24 words
    texts[3] = abc[:-2]                         # 23 words
    texts[4] = f"\n x {abc} x "
    texts[5] = "long " * 50_000
    texts[6] = " ".join(f"w{k}" for k in range(30)) + " "
    texts[7] = texts[6] * 2                     # two periods only
    texts[8] = texts[6] * 3 + "end"
    rows = [(k, t, "clash") for k, t in texts.items()]
    table = spark.createDataFrame([*rows, rows[2], (None, abc, "clash")], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_runs(table.coalesce(1)).collect()}
    plain = {k: ([], " ".join((texts[k] or "").split())) for k in (0, 1, 3, 6, 7)}
    assert got == plain | {
        None: ([(0, 24, 3)], "a b c"), 2: ([(0, 24, 3)], "a b c"), 4: ([(1, 24, 3)], "x a b c x"), 5: ([(0, 50_000, 1)], "long"),
        8: ([(0, 90, 30)], texts[6] + "end")}
    assert find_runs(table).count() == 11
    assert find_runs(table.limit(0)).count() == 0
