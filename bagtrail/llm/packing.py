"""Packing texts into training sequences of fixed length by conflict-constrained best fit.

Open sequences are kept by the room they have left, and each carries bitmaps of its sources and
duplicate clusters. A piece goes to the fullest sequence with room for it whose bitmaps don't forbid
it; the search moves on to the next roomier one until a sequence fits or a new one is opened.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import cut_words, number_rows, run_dir, stage, words
from bagtrail.llm.simhash import near_duplicates

CAPACITY = 2048
# Pieces of one source that a sequence may hold, at most 15; of a duplicate cluster it holds one.
PER_SOURCE = 8
# Pieces packed together by one task.
SHARD = 20_000


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int = CAPACITY,
             per_source: int = PER_SOURCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, largest pieces first."""
    _, source = np.unique(sources, return_inverse=True)
    _, cluster, members = np.unique(clusters, return_inverse=True, return_counts=True)
    # Only clusters with two pieces here can conflict and need a bit.
    bit = np.where(members > 1, np.cumsum(members > 1), 0)[cluster]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room for r words
    seen_sources: list[int] = []  # four bits per source: how many pieces
    seen_clusters: list[int] = []
    at, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, shift, own = int(sizes[i]), 4 * int(source[i]), (1 << int(bit[i])) >> 1 << 1
        room, left, chosen = size, rooms >> size, -1
        while left and chosen < 0:
            step = (left & -left).bit_length() - 1
            room, left = room + step, left >> step
            for k, b in enumerate(by_room[room]):
                if not seen_clusters[b] & own and (seen_sources[b] >> shift & 15) < per_source:
                    chosen = by_room[room].pop(k)
                    if not by_room[room]:
                        rooms ^= 1 << room
                    break
            else:
                room, left = room + 1, left >> 1
        if chosen < 0:
            chosen, room = len(seen_sources), capacity
            seen_sources.append(0)
            seen_clusters.append(0)
        seen_sources[chosen] += 1 << shift
        seen_clusters[chosen] |= own
        at[i], offset[i] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return at, offset


def place_pieces(rows: DataFrame, clusters: DataFrame | None, folder: str) -> DataFrame:
    """Where each piece of each text goes: ``(_row, sequence_id, offset, start_word, n_words, size)``.

    ``clusters`` has the ``cluster`` of each ``_row``, unless ``rows`` have it themselves.
    """
    own = ["cluster"] if clusters is None else []
    sizes = rows.select("_row", "source", *own, F.size(words(F.col("text"))).alias("size"))
    if clusters is not None:
        sizes = sizes.join(clusters, "_row")
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(CAPACITY)))
    pieces = sizes.where("size > 0").withColumn("start_word", starts)
    pieces = stage(pieces.withColumn("n_words", F.least(F.col("size") - F.col("start_word"), F.lit(CAPACITY))),
                   f"{folder}/pieces")
    shards = 1 + pieces.count() // SHARD

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_row", "start_word"], ignore_index=True)
        sources = frame["source"].map(lambda s: "-" if s is None else f"+{s}").to_numpy(str)
        at, offset = best_fit(frame["n_words"].to_numpy(), sources, frame["cluster"].to_numpy())
        out = frame[["_row", "start_word", "n_words", "size"]]
        return out.assign(sequence_id=(frame["shard"].to_numpy(np.int64) << 32) + at, offset=offset)

    shard = F.pmod(F.xxhash64("_row", "start_word"), F.lit(shards)).cast("int")
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(
        pack, "_row long, start_word int, n_words int, size int, sequence_id long, offset int")


def pack_documents(documents: DataFrame, cluster: Column | None = None) -> DataFrame:
    """Training sequences as rows ``(sequence_id, offset, doc_id, source, start_word, n_words, text)``.

    ``cluster`` names what must not meet in one sequence, never null; without it, near-duplicates must not.
    Texts longer than a sequence are cut into pieces; null and empty texts hold nothing to pack and are left out; a null source counts as a
    source; repeated rows are packed each.
    """
    folder = run_dir(documents.sparkSession, "packing")
    own = [] if cluster is None else [cluster.alias("cluster")]
    rows = number_rows(documents.select("doc_id", "source", "text", *own), folder)
    clusters = None
    if cluster is None:
        # In lower case, texts equal but for the case of any letter get one fingerprint.
        found = near_duplicates(rows.select("_row", F.lower("text").alias("text")), id_col="_row")
        clusters = found.select("_row", F.col("component_id").alias("cluster"))
    places = stage(place_pieces(rows, clusters, folder), f"{folder}/places")
    packed = rows.join(places.hint("shuffle_hash"), "_row")
    text = cut_words(F.col("text"), F.col("start_word"), F.col("n_words"), F.col("size"))
    return packed.select("sequence_id", "offset", "doc_id", "source", "start_word", "n_words", text.alias("text"))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences; near-duplicates never share one."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
