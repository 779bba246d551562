"""Detection of runs: stretches of a text that repeat a group of words three times or more.

Every batch of texts is searched at dyadic scales. At scale t a string synchronising set picks positions by
the hashes of the windows of t words around them, so that equal surroundings pick alike. Two picked
positions with equal contexts, 4 t to 8 t words apart, propose their distance as a period. Windows that
repeat a much shorter period pick nothing; the runs found at smaller scales tell where these lie, and the
shortest periods are found by comparing neighbours. Each proposal is extended to the full stretch that
keeps the period, by comparing hashes of halving lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagtrail.llm.common import limit_batches

# A run has at least so many words and periods.
MIN_WORDS = 24
MIN_PERIODS = 3
RUNS = "array<struct<start:long,length:long,period:long>>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash of 64-bit numbers: no order of the input shows in it."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def window_hashes(symbols: np.ndarray) -> list[np.ndarray]:
    """Element k holds the hashes of all windows of ``1 << k`` symbols."""
    levels, k = [mixed(symbols.astype(np.uint64) + MIX)], 0
    while len(levels[-1]) > 1 << k:
        last = levels[-1]
        levels.append(mixed(last[:-(1 << k)] * MIX + last[1 << k:]))
        k += 1
    return levels


def extend(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around each position that keeps its period."""
    n = len(levels[0])
    left, right = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        size, level = 1 << k, levels[k]
        ok = np.flatnonzero(right + period + size <= n)
        ok = ok[level[right[ok]] == level[right[ok] + period[ok]]]
        right[ok] += size
        ok = np.flatnonzero(left >= size)
        ok = ok[level[left[ok] - size] == level[left[ok] - size + period[ok]]]
        left[ok] -= size
    return left, right + period


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each window of ``size`` values."""
    reach = 1
    while 2 * reach <= size:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def synchronised(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window, or the one ``scale`` later, has the least hash of those in between.

    Windows inside a run whose period is a third of them or less take no part.
    """
    ids = hashes.copy()
    edge = np.zeros(len(ids) + 1, np.int64)
    inner = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    np.add.at(edge, inner[:, 0], 1)
    np.add.at(edge, inner[:, 1] - scale + 1, -1)
    none = np.uint64(2 ** 64 - 1)
    ids[np.cumsum(edge[:-1]) > 0] = none
    if len(ids) <= scale:
        return np.zeros(0, np.int64)
    least = sliding_min(ids, scale + 1)
    first, last = ids[:len(least)], ids[scale:]
    return np.flatnonzero((least != none) & ((least == first) | (least == last)))


def proposals(context: np.ndarray, at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of all pairs with equal contexts that lie ``low`` to ``high`` - 1 apart.

    A context that isn't highly periodic recurs a few times at most within such a distance.
    """
    order = np.lexsort((at, context))
    context, at = context[order], at[order]
    found, left, step = [], np.arange(len(at)), 1
    while len(left := left[left + step < len(at)]):
        apart = at[left + step] - at[left]
        near = (context[left] == context[left + step]) & (apart < high)
        left, apart = left[near], apart[near]
        found.append(np.stack([at[left], apart])[:, apart >= low])
        step += 1
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pairs[0], pairs[1]


def find_periods(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs with three periods or more, by start and period.

    The period is the smallest one of the stretch, which no neighbouring symbol extends.
    """
    levels = window_hashes(symbols)
    n, runs = len(symbols), np.zeros((0, 3), np.int64)

    def add(at: np.ndarray, period: np.ndarray) -> None:
        nonlocal runs
        start, end = extend(levels, at, period)
        own = np.stack([start, end, period], axis=1)[end - start >= MIN_PERIODS * period]
        own = np.concatenate([runs, own])
        own = own[np.lexsort((own[:, 2], own[:, 1], own[:, 0]))]
        # Multiples of a period span the same stretch.
        runs = own[np.concatenate([[True], (own[1:, :2] != own[:-1, :2]).any(axis=1)])[:len(own)]]

    for period in range(1, min(4, n)):
        same = np.concatenate([[False], symbols[:-period] == symbols[period:]])
        at = np.flatnonzero(same[1:] & ~same[:-1])
        add(at, np.full(len(at), period))
    k = 0
    while 12 << k <= n:  # three periods of 4 << k
        at = synchronised(levels[k], 1 << k, runs)
        at = at[at < len(levels[k + 1])]
        add(*proposals(levels[k + 1][at], at, 4 << k, 8 << k))
        k += 1
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` of every document: its runs by start and period, and the text without them.

    A run is a stretch of words with smallest period p (words p apart are equal) that no neighbouring word
    extends, of at least three periods and 24 words; its ``start`` is a word number from 0. The collapsed text
    has the words joined by spaces, each run cut down to its first period. Null and empty texts have no run and
    an empty text; repeated rows and null ids are kept. Texts of any length are searched whole; a batch of
    texts is one search, split by symbols that occur once.
    """
    limit_batches(documents.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            flat, edges = found.flatten(), found.offsets.to_numpy().astype(np.int64) - found.offsets[0].as_py()
            # White space at an end of a text gives an empty word.
            real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
            edges = np.concatenate([[0], np.cumsum(real)])[edges]
            flat = flat.filter(pa.array(real))
            coded = flat.dictionary_encode()
            symbols = coded.indices.to_numpy().astype(np.int64)
            breaks = np.arange(len(batch))
            runs = find_periods(np.insert(symbols, edges[1:], len(coded.dictionary) + breaks))
            runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
            text = np.searchsorted(edges[:-1] + breaks, runs[:, 0], "right") - 1
            start, until, period = runs[:, 0] - text, runs[:, 1] - text, runs[:, 2]  # without the breaks
            spans = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(until - start), pa.array(period)],
                                               ["start", "length", "period"])
            per_text = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
            change = np.zeros(len(flat) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, until, -1)
            kept = np.cumsum(change[:-1]) == 0
            left = pa.array(np.concatenate([[0], np.cumsum(kept)])[edges].astype(np.int32))
            collapsed = pc.binary_join(pa.ListArray.from_arrays(left, flat.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(per_text, spans), collapsed],
                                             ["id", "runs", "collapsed"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    # Of runs with as many periods the first counts, by start, then period.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(
        r["length"] / r["period"] > a["length"] / a["period"], r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(documents).select(
        "doc_id", "runs", best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
