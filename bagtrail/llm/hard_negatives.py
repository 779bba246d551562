"""Hard negatives for contrastive training, found by a multiway tree over all vectors.

Scores are inner products. One more component, which gives all stored vectors the same length, turns a
window of scores into a ring of Euclidean distances around the anchor. The tree divides the vectors by their
nearest split point, level by level, and keeps for every split point the range of its distances to each
sibling subtree. A subtree is passed over when one of its ranges misses the ring; the leaves that remain are
searched exactly, so no row is lost. Scores in a bounded sample narrow each ring before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagtrail.llm.common import run_dir, stage

# Split points of a node, and levels of the tree at least and at most.
WAYS = 8
LEVELS = (2, 4)
# Vectors that a leaf has about; fuller ones are divided among tasks.
LEAF = 10_000
# Vectors that the split points are taken from and rings are narrowed by, about; all are indexed and searched.
SAMPLE = 10_000
# Scores that are held at once.
SCORES = 4_000_000
ROW = "id long, label string, v array<double>"
ASK = f"{ROW}, low array<double>, high array<double>"


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Rows with an id, a label and a vector of finite components."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").where(finite)


def matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["v"].to_numpy())


class Tree:
    """Split points per level, and the ranges of their distances to the subtrees beside them."""

    def __init__(self, sample: np.ndarray, length: float, levels: int):
        self.length, self.levels = length, levels  # length: squared, of all stored vectors with their last component
        stored = self.stored(sample)
        rng = np.random.default_rng(11)
        node, self.points = np.zeros(len(stored), np.int64), []
        for level in range(levels):
            points = np.zeros((WAYS ** level, WAYS, stored.shape[1]))
            for k in range(len(points)):
                own = stored[node == k] if (node == k).any() else stored
                points[k] = far_apart(own[rng.permutation(len(own))[:3 * WAYS]])
            self.points.append(points)
            node = node * WAYS + self.distances(stored, node, level).argmin(1)

    def stored(self, v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(self.length - (v * v).sum(1), 0))])

    def distances(self, x: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
        """Distances of vectors to the split points of a node each."""
        squares = (x * x).sum(1)[:, None] + self.length - 2 * np.einsum("nd,nwd->nw", x, self.points[level][node])
        return np.sqrt(np.maximum(squares, 0))

    def place(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of every vector, and its distances to all split points on the way."""
        x, node, passed = self.stored(v), np.zeros(len(v), np.int64), []
        for level in range(self.levels):
            passed.append(self.distances(x, node, level))
            node = node * WAYS + passed[-1].argmin(1)
        return node, np.concatenate(passed, axis=1)

    def set_ranges(self, leaf: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        """Take the extreme distances of every leaf's vectors; a subtree's are those of its leaves."""
        lows, highs = (np.full((WAYS ** self.levels, self.levels * WAYS), x) for x in (np.inf, -np.inf))
        lows[leaf], highs[leaf] = least, most
        self.ranges = []
        for level in range(self.levels):
            own = slice(level * WAYS, (level + 1) * WAYS)
            shape = (WAYS ** level, WAYS, -1, WAYS)  # node, subtree, leaf, split point
            self.ranges.append((lows[:, own].reshape(shape).min(2), highs[:, own].reshape(shape).max(2)))

    def leaves(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of asked vector and leaf that may hold scores between ``low`` and ``high``."""
        x = np.column_stack([asked, np.zeros(len(asked))])
        total = (asked * asked).sum(1) + self.length
        slack = 1e-7 * np.sqrt(total)  # for rounded distances
        inner = np.sqrt(np.maximum(total - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(total - 2 * low, 0)) + slack
        ask, node = np.arange(len(asked)), np.zeros(len(asked), np.int64)
        for level in range(self.levels):
            d, (least, most) = self.distances(x[ask], node, level)[:, None, :], self.ranges[level]
            near, far = inner[ask, None, None], outer[ask, None, None]
            meets = (least[node] <= d + far) & (most[node] >= np.maximum(d - far, near - d))
            pair, way = np.nonzero(meets.all(2))
            ask, node = ask[pair], node[pair] * WAYS + way
        return ask, node


def far_apart(candidates: np.ndarray) -> np.ndarray:
    """Split points chosen one by one, each farthest from those before; repeated if there are too few."""
    chosen = [0]
    nearest = ((candidates - candidates[0]) ** 2).sum(1)
    for _ in range(WAYS - 1):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((candidates - candidates[chosen[-1]]) ** 2).sum(1))
    return candidates[chosen]


def scores(asks: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, same: bool) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Blocks of asks with their scores; rows of the wrong label and the anchor itself get minus infinity."""
    size = max(1, SCORES // max(1, len(ids)))
    for begin in range(0, len(asks), size):
        block = asks.iloc[begin:begin + size]
        found = matrix(block) @ v.T
        fits = (block["label"].to_numpy()[:, None] == labels) == same
        found[~fits | (block["id"].to_numpy()[:, None] == ids)] = -np.inf
        yield block, found


def windows(block: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k-th window of scores of every ask; one without it gets an empty one."""
    for k in range(max(map(len, block["low"]), default=0)):
        yield k, *(np.array([x[k] if k < len(x) else gap for x in block[c]])[:, None] for c, gap in (("low", np.inf), ("high", -np.inf)))


def search(index: DataFrame, tree: Tree, parts: np.ndarray, sample: pd.DataFrame, asks: DataFrame, same: bool, k: int) -> DataFrame:
    """``(id, slot, rank, found, score)``: the ``k`` highest scores in each window of every ask.

    ``asks`` has the arrays low and high, an entry per window. Rows of the ask's own label count if ``same``,
    else those of other labels; ties go to the smaller id.
    """
    known = [sample[c].to_numpy() for c in ("id", "label")] + [matrix(sample)]

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, found in scores(frame, *known, same):
                lows = []
                for _, low, high in windows(block):
                    inside = np.where((found >= low) & (found <= high), found, -np.inf)
                    # The k-th best score of the sample: what is below can't be among the best k.
                    best = np.partition(inside, -k, axis=1)[:, -k] if inside.shape[1] >= k else np.full(len(block), -np.inf)
                    lows.append(np.maximum(best, low[:, 0]))
                if not lows:
                    continue
                block = block.assign(low=[list(x[:len(own)]) for x, own in zip(np.array(lows).T, block["low"])])
                ask, leaf = tree.leaves(matrix(block), np.min(lows, axis=0), np.array([max(x, default=-np.inf) for x in block["high"]]))
                ask, leaf = np.repeat(ask, parts[leaf]), np.repeat(leaf, parts[leaf])
                out = block.iloc[ask].assign(leaf=leaf, asks=True)
                first = np.concatenate([[True], (ask[1:] != ask[:-1]) | (leaf[1:] != leaf[:-1])])[:len(ask)]
                at = np.arange(len(ask))
                out["part"] = at - np.maximum.accumulate(np.where(first, at, 0))
                yield out

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, ready = None, [], None
        for frame in frames:
            for (leaf, part, asking), rows in frame.groupby(["leaf", "part", "asks"]):
                if key != (leaf, part):
                    key, held, ready = (leaf, part), [], None
                if not asking:
                    held.append(rows[["id", "label", "v"]])
                    continue
                if not held:
                    continue
                if ready is None:
                    every = pd.concat(held).sort_values("id")
                    ready = every["id"].to_numpy(), every["label"].to_numpy(), matrix(every)
                for block, found in scores(rows, *ready, same):
                    for slot, low, high in windows(block):
                        ask, row = np.nonzero((found >= low) & (found <= high) & (found > -np.inf))
                        score = found[ask, row]
                        order = np.lexsort((row, -score, ask))
                        ask, row, score = ask[order], row[order], score[order]
                        best = np.arange(len(ask)) - np.searchsorted(ask, ask) < k
                        yield pd.DataFrame({"id": block["id"].to_numpy()[ask[best]], "slot": slot, "found": ready[0][row[best]],
                                            "score": score[best]})

    place = "leaf int, part int, asks boolean"
    visits = asks.mapInPandas(visit, f"{ASK}, {place}")
    both = index.select("id", "label", "v", "leaf", "part", F.lit(False).alias("asks")).unionByName(visits, allowMissingColumns=True)
    # A leaf's vectors come first and are held; the asks for it stream past, however many there are.
    dealt = both.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
    found = dealt.mapInPandas(answer, "id long, slot int, found long, score double")
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 3, low_pct: int = 50,
                   high_pct: int = 95, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, scores as doubles.

    An anchor's positives are the rows of its label with the highest scores. For each, the negatives are the
    best rows of other labels whose score is between ``low_pct`` and ``high_pct`` percent of the positive's;
    ties go to the smaller id. Rows without id, label or vector, with a null or non-finite component, or with
    another length than most take no part. Repeated rows count each; of anchors with equal ids one counts.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    rows, asked = (usable(x, id_col, label_col, vector_col) for x in (vectors, anchors))
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    common = rows.groupBy(F.size("v").alias("dims")).agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("most"))
    common = common.where("dims > 0").orderBy(F.desc("n"), "dims").first()
    if common is None:
        return spark.createDataFrame([], schema)
    rows, asked = (x.where(F.size("v") == common["dims"]) for x in (rows, asked))
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")

    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / common["n"])
    sample = rows.where(share).limit(2 * SAMPLE).toPandas()
    if sample.empty:
        sample = rows.limit(SAMPLE).toPandas()
    levels = next((x for x in range(*LEVELS) if WAYS ** x * LEAF >= common["n"]), LEVELS[1])
    tree = Tree(matrix(sample), common["most"], levels)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                leaf, passed = tree.place(matrix(frame))
                yield frame.assign(leaf=leaf, passed=list(passed))

    index = stage(rows.mapInPandas(place, f"{ROW}, leaf int, passed array<double>"), f"{folder}/index")
    slots = range(levels * WAYS)
    extremes = index.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), *[
        f(F.col("passed")[s]).alias(f"{f.__name__}{s}") for f in (F.min, F.max) for s in slots]).toPandas()  # a row per leaf
    leaf = extremes["leaf"].to_numpy()
    tree.set_ranges(leaf, *(extremes[[f"{f}{s}" for s in slots]].to_numpy() for f in ("min", "max")))
    parts = np.zeros(WAYS ** levels, np.int64)
    parts[leaf] = -(-extremes["n"].to_numpy() // LEAF)
    split = F.get(F.lit([int(p) for p in parts]), F.col("leaf"))
    index = index.withColumn("part", F.pmod(F.xxhash64("id"), split).cast("int"))

    every = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    asked = stage(asked.select("*", every[0].alias("low"), every[1].alias("high")), f"{folder}/anchors")
    found = stage(search(index, tree, parts, sample, asked, True, positives), f"{folder}/positives")
    own = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "found", "score"))).alias("own"))  # a few each
    low, high = F.transform("own.score", lambda s: s * low_pct / 100), F.transform("own.score", lambda s: s * high_pct / 100)
    asked = asked.drop("low", "high").join(own, "id").select("id", "label", "v", low.alias("low"), high.alias("high"))
    best = search(index, tree, parts, sample, asked, False, negatives)
    pairs = found.select("id", (F.col("rank") - 1).alias("slot"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return best.join(pairs, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
