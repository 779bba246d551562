"""Approximate nearest neighbours by an inverted multi-index.

The two halves of every vector are quantised separately, so a pair of small codebooks divides the
space into very many cells. A query visits cells in the order of the summed distances of its halves to
the two centroids until they hold enough entries. How many are enough depends on how clustered the
vectors are, and is measured on a sample.

Neighbouring cells are stored together in blocks of bounded size, and a query goes once to each block
that holds a cell it visits. There it is compared with all entries by one matrix product, which costs less
than picking the visited cells out, and only its nearest ones leave the block, ranked by exact distance.
A task holds one block and a few queries at a time, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagtrail.llm.common import run_dir, stage

# Vectors that the codebooks and the reach are fitted on, about; all are indexed.
SAMPLE = 20_000
# Share of the true neighbours that the cells visited shall hold.
RECALL = 0.95
# Size of a block that one task holds, and the number of blocks that smaller tables are spread over.
BLOCK_BYTES = 64 << 20
BLOCKS = 32


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of the most common length that are neither null nor zero and have finite components only."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where("id IS NOT NULL AND v IS NOT NULL").where(finite).where(F.exists("v", lambda x: x != 0))


def codebook(rows: DataFrame, first: int, size: int, k: int) -> np.ndarray:
    """Centroids of the stretch of the vectors that starts at ``first`` (from 1)."""
    part = rows.select(array_to_vector(F.slice("v", first, size)).alias("features"))
    return np.array(KMeans(k=k, seed=7, maxIter=10, initSteps=1).fit(part).clusterCenters())


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def spread(ids: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for every id, evenly spread; it divides cells that fill more than a block."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(12)) / 2.0 ** 52


def closest(ids: np.ndarray, v: np.ndarray, asked: np.ndarray, q: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` entries nearest to each query, ties by id, without entries of the query's own id."""
    norms = (v * v).sum(1)
    step = max(1, 4_000_000 // len(ids))
    for at in range(0, len(asked), step):
        some, own = q[at:at + step], (q[at:at + step] ** 2).sum(1)
        near = some @ v.T
        near *= -2
        near += norms
        near += own[:, None]
        near[np.isnan(near)] = 0  # too large for the product: left to the exact distance
        near[asked[at:at + step, None] == ids] = np.inf
        limit = np.partition(near, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(some), np.inf)
        # The product is rounded; whatever may belong to the nearest is measured exactly.
        limit = limit + 1e-14 * v.shape[1] * (norms.max() + own)
        for query, x, row, most in zip(asked[at:at + step], some, near, limit):
            others = np.flatnonzero(row <= most)
            others = others[ids[others] != query]
            score = np.sqrt(((v[others] - x) ** 2).sum(1))
            best = np.lexsort((ids[others], score))[:k]
            yield pd.DataFrame({"query_id": query, "vec_id": ids[others[best]], "score": score[best]})


def measured_reach(v: np.ndarray, books: list[np.ndarray], k: int, recall: float) -> float:
    """The share of entries that queries must visit for the recall, by brute force over a sample."""
    half = books[0].shape[1]
    cells = [squared(v[:, :half], books[0]).argmin(1), squared(v[:, half:], books[1]).argmin(1)]
    asked = np.arange(0, len(v), max(1, len(v) // 200))
    before = []
    for q in asked:
        exact = squared(v[q:q + 1], v)[0]
        exact[q] = np.inf
        summed = squared(v[q:q + 1, :half], books[0])[0][cells[0]] + squared(v[q:q + 1, half:], books[1])[0][cells[1]]
        true = np.argsort(exact, kind="stable")[:k]
        before.append(np.searchsorted(np.sort(summed), summed[true], side="right") / len(v))
    return float(np.quantile(np.concatenate(before), recall))


def found_in_blocks(vectors: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str,
                    recall: float) -> DataFrame | None:
    """``(query_id, vec_id, score)``: the ``k`` nearest entries in each block that a query visits; None without entries."""
    folder = run_dir(vectors.sparkSession, "neighbours")
    entries, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    length = entries.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return None
    (dims, n), half = length, max(1, length[0] // 2)
    entries, asked = entries.where(F.size("v") == dims), asked.where(F.size("v") == dims)
    # Some fifty entries a cell; a codebook stays small enough to send along with a task.
    size = min(1024, max(2, round(math.sqrt(n / 50))))
    sample = stage(entries.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / n)),
                   f"{folder}/sample")
    if sample.isEmpty():
        sample = stage(entries.limit(SAMPLE), f"{folder}/first")
    books = [codebook(sample, 1, half, size), codebook(sample, half + 1, dims - half, size) if dims > half else np.zeros((1, 0))]

    def halves(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return squared(v[:, :half], books[0]), squared(v[:, half:], books[1])

    def places(ids: np.ndarray, v: np.ndarray) -> np.ndarray:
        left, right = halves(v)
        return left.argmin(1) * len(books[1]) + right.argmin(1) + spread(ids)

    # The sample tells where blocks of equal size begin, and stands for the entries of all cells.
    known = sample.toPandas()
    v = np.stack(known["v"].to_numpy())
    blocks = min(len(known), max(math.ceil(n * dims * 8 / BLOCK_BYTES), min(BLOCKS, math.ceil(n / 1000))))
    place = np.sort(places(known["id"].to_numpy(), v))
    bounds = place[np.arange(1, blocks) * len(place) // blocks]
    cells = place.astype(np.int64)
    filled, starts = np.unique(np.searchsorted(bounds, place, side="right"), return_index=True)
    share = max(measured_reach(v, books, k, recall), 50 * k / n)
    wanted = max(k + 1, math.ceil(share * len(known)))

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at = places(frame["id"].to_numpy(), np.stack(frame["v"].to_numpy()))
                yield frame.assign(block=np.searchsorted(bounds, at, side="right"), asked=False)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 100):
                some = frame.iloc[at:at + 100]
                left, right = halves(np.stack(some["v"].to_numpy()))
                summed = left[:, cells // len(books[1])] + right[:, cells % len(books[1])]
                reach = np.partition(summed, wanted - 1, axis=1)[:, wanted - 1:wanted] if wanted < len(cells) else np.inf
                query, block = np.nonzero(~(np.minimum.reduceat(summed, starts, axis=1) > reach))
                yield some.iloc[query].assign(block=filled[block], asked=True)

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come block by block, the entries of each before its queries.
        block, held = None, []
        for frame in frames:
            for (now, asks), rows in frame.groupby(["block", "asked"]):
                if now != block:
                    block, held = now, []
                part = rows["id"].to_numpy(), np.stack(rows["v"].to_numpy())
                if not asks:
                    held.append(part)
                elif held:
                    if len(held) > 1:
                        held = [tuple(np.concatenate(x) for x in zip(*held))]
                    yield pd.concat(closest(*held[0], *part, k))

    schema = "id long, v array<double>, block int, asked boolean"
    rows = entries.mapInPandas(store, schema).unionByName(asked.mapInPandas(visit, schema))
    return (rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asked")
            .mapInPandas(rank, "query_id long, vec_id long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``(query_id, rank, vec_id, score)``.

    The score is the Euclidean distance in double precision; ties go to the smaller id. A row with the
    query's own id is no result. Unusable vectors (see ``usable``) take no part, as queries or results.
    """
    found = found_in_blocks(vectors, queries, k, id_col, vector_col, recall)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
