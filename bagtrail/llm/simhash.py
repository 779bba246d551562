"""Near-duplicate documents by SimHash fingerprints, compared in vertical bit planes.

Two fingerprints within the radius agree on some of the blocks their bits are cut into, so equal
block values bring all candidates together. Inside such a group, one word of each bit plane holds
one bit of 64 fingerprints; adding the differing bits with carry-save counters measures 64 distances
at once, and a block of 64 is dropped as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import join_ids, number_rows, run_dir, stage
from bagtrail.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
BITS = 64
SEED = 42
# A group of more candidates is cut into tiles, and each pair of tiles is compared by its own task.
TILE = 4096
# Pairs of a fingerprint and a block of 64 that are compared at once.
STRIPE = 1 << 15


def fingerprint(data: bytes | None, width: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included; zero without words.

    A bit is set if it is set in over half the shingles' hashes. Letters A-Z count as lower case.
    """
    tokens = (data or b"").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for first in range(0, n, 1 << 16):
        part = tokens[first:first + (1 << 16) + width - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(width)))) if len(part) >= width else [b" ".join(part)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Per lane, whether the vertical counter is greater than the radius."""
    greater, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            greater |= equal & counters[k]
            equal &= ~counters[k]
    return greater


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of the same group within the radius, in stripes. ``groups`` is sorted."""
    n = len(prints)
    row = np.arange(n)
    new_group = np.r_[True, groups[1:] != groups[:-1]]
    group_start = np.maximum.accumulate(np.where(new_group, row, 0))
    lane = (row - group_start) % 64
    block = np.cumsum(lane == 0) - 1
    starts = np.flatnonzero(lane == 0)
    bit = np.left_shift(np.uint64(1), lane.astype(np.uint64))
    used = np.bitwise_or.reduceat(bit, starts)
    planes = np.stack([np.bitwise_or.reduceat(np.where(prints >> np.uint64(p) & np.uint64(1), bit, np.uint64(0)), starts)
                       for p in range(BITS)])
    last = block[np.r_[np.flatnonzero(new_group)[1:] - 1, n - 1]][np.cumsum(new_group) - 1]
    ends = np.cumsum(last - block + 1)
    depth = max(1, radius.bit_length())
    for low in range(0, int(ends[-1]), STRIPE):
        pair = np.arange(low, min(low + STRIPE, int(ends[-1])))
        i = np.searchsorted(ends, pair, side="right")
        k = last[i] - (ends[i] - 1 - pair)
        counters, over = [np.zeros(len(i), np.uint64) for _ in range(depth)], np.zeros(len(i), np.uint64)
        for p in range(BITS):
            carry = planes[p][k] ^ (np.uint64(0) - (prints[i] >> np.uint64(p) & np.uint64(1)))
            for c in counters:
                overflow = c & carry
                c ^= carry
                carry = overflow
            over |= carry
            if p % 8 == 7:
                near = ~exceeds(counters, over, radius) & used[k]
                alive = np.flatnonzero(near)
                if p < BITS - 1 and len(alive) < 0.7 * len(i):
                    i, k, over, counters = i[alive], k[alive], over[alive], [c[alive] for c in counters]
                if not len(i):
                    break
        if len(i):
            hit = np.flatnonzero(near)
            at, lanes = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a, b = i[hit][at], starts[k[hit][at]] + lanes
            yield a[b > a], b[b > a]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of either, and so all rows they are linked with."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def link_groups(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links that connect the near fingerprints of each group: fewer than the group has members."""
    keys = ["band", "value", "tile", "other"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*keys, "node"], kind="stable", ignore_index=True)
        groups = (rows[keys] != rows[keys].shift()).any(axis=1).cumsum().to_numpy()
        labels, nodes = np.arange(len(rows)), rows["node"].to_numpy()
        for a, b in near_pairs(rows["print"].to_numpy().view(np.uint64), groups, radius):
            merge(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(rows)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})

    rest = None
    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(rows):
            continue
        # Rows come sorted by group; the last group may go on in the next frame.
        open_ = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        rest = rows[open_]
        if not open_.all():
            yield links(rows[~open_])
    if rest is not None and len(rest):
        yield links(rest)


def band_masks(n: int, radius: int) -> list[int]:
    """Bit masks such that fingerprints within the radius agree under at least one.

    The bits are cut into more blocks than may differ; each mask joins the blocks that must then
    agree. More blocks give longer keys, which keep groups small among more fingerprints.
    """
    blocks = radius + 1
    while n / 2 ** (BITS * (blocks - radius) / blocks) > 2048 and blocks < radius + 4:
        blocks += 1
    edges = [round(BITS * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in itertools.pairwise(edges)]
    return [sum(c) for c in itertools.combinations(parts, blocks - radius)]


def near_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Per row: id, ``print`` (the fingerprint as a signed long) and ``component_id``.

    ``component_id`` is the smallest id that links within the radius lead to, the own one included.
    Null and empty texts have fingerprint zero and link like any other; repeated rows are repeated;
    a row without an id gets the component of its fingerprint.
    """
    folder = run_dir(documents.sparkSession, "simhash")

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, width) for t in frame["data"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": frame["id"], "print": prints})

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("data"))
    prints = stage(texts.mapInPandas(hashed, "id long, print long"), f"{folder}/prints")
    nodes = stage(prints.groupBy("print").agg(F.min("id").alias("node")), f"{folder}/nodes")

    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in band_masks(nodes.count(), radius)]
    bands = F.array(*[F.struct(F.lit(k).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("value"))
                      for k, m in enumerate(masks)])
    keyed = nodes.where("node IS NOT NULL").select("node", "print", F.explode(bands).alias("b")).select(
        "node", "print", "b.*")
    large = stage(keyed.groupBy("band", "value").count().where(F.col("count") > TILE), f"{folder}/large")
    tiled = join_ids(keyed, large, ["band", "value"], "left").withColumn(
        "tiles", F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("print"), "tiles").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("own")) | (F.col("tiles") == 1))
    tiled = tiled.withColumn("own", own).withColumn("to", F.explode(others)).select(
        "band", "value", F.least("own", "to").alias("tile"), F.greatest("own", "to").alias("other"), "node", "print")
    keys = ["band", "value", "tile", "other"]
    links = tiled.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        lambda frames: link_groups(frames, radius), "a long, b long")
    roots = connected_components(links, folder)
    known = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(known, "print").select(F.col("id").alias(id_col), "print", "component_id")


def keep_one_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: the first of each group stays."""
    folder = run_dir(documents.sparkSession, "simhash-filter")
    rows = number_rows(documents, folder)
    found = near_duplicates(rows, id_col="_row")
    repeats = stage(found.where("component_id <> _row").select("_row"), f"{folder}/repeats")
    return join_ids(rows, repeats, ["_row"], "left_anti").select(*documents.columns)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
