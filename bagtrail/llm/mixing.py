"""Mixing text sources to target weights.

Each source's words form one stream, cut into blocks of fixed length. A source's target gives the
number of its slots; these are spread over the output shards by multinomial draws, mapped to blocks by
a pseudorandom permutation per source and pass, and joined with the blocks by index. No block repeats
before all of its source have been used, and reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagtrail.llm.common import cut_words, number_rows, run_dir, stage, words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK = 2048
SLOTS_PER_SHARD = 1024
SHARDS_PER_TASK = 256
# Texts whose word positions are summed up in one task.
CHUNK = 20_000
SEED = 20_240_501


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends the indexes: a Feistel network.

    Results beyond the range are sent on until they fall inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, 4, np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (mixed >> np.uint64(31) & mask)
        return left << half | right

    out = once(index.astype(np.uint64))
    while (beyond := np.flatnonzero(out >= n)).size:
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number ``sid``, its size and its target in words.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on; targets share 150 % of all words by
    weight. A target stops at twice its source's size, and the rest is shared among the others: all
    others then get the same number of words per weight, the level found here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    totals = totals.withColumn("sid", F.row_number().over(order) - 1).withColumn(
        "weight", F.get(weights, F.col("sid") % len(WEIGHTS))).withColumn("most", F.lit(float(MAX_PASSES)) * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "sid")
    every = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (SHARE * F.sum("source_size").over(every) - before) / weight_left)
    # The first source that keeps below its limit sets the level.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every)
    return totals.select("source", "sid", "source_size", F.least(level * F.col("weight"), "most").alias("target"))


def draw_slots(sources: DataFrame, shards: int) -> DataFrame:
    """Slots of the mix: ``(shard, sid, pass, block, limit)``; limit is the number of words taken."""
    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                slots = sum(-(-w // BLOCK) for w in (s.first_words, s.more_words))
                counts = np.random.default_rng([SEED, s.sid]).multinomial(slots, np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"sid": s.sid, "source_size": s.source_size, "first_words": s.first_words,
                                    "more_words": s.more_words, "shard": used,
                                    "low": (np.cumsum(counts) - counts)[used], "n": counts[used]})

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                first = -(-s.first_words // BLOCK)
                slot = np.arange(s.low, s.low + s.n)
                again = slot >= first
                k = np.where(again, slot - first, slot)
                limit = np.minimum(np.where(again, s.more_words, s.first_words) - k * BLOCK, BLOCK)
                full = s.source_size // BLOCK  # the shorter last block always comes last
                block = k.copy()
                for turn in (0, 1):
                    own = (again == turn) & (k < full)
                    block[own] = permute(k[own], full, SEED * 31 + s.sid * 2 + turn)
                yield pd.DataFrame({"shard": s.shard, "sid": s.sid, "pass": again.astype(int), "block": block,
                                    "limit": limit})

    words_wanted = F.round("target").cast("long")
    wanted = sources.select("sid", "source_size", F.least(words_wanted, "source_size").alias("first_words"),
                            F.greatest(words_wanted - F.col("source_size"), F.lit(0)).alias("more_words"))
    counts = wanted.mapInPandas(spread, "sid int, source_size long, first_words long, more_words long, shard long, "
                                        "low long, n long")
    return counts.repartition(1 + shards // SHARDS_PER_TASK, "shard").mapInPandas(place, "shard long, sid int, pass int, block long, limit long")


def draw_mix(documents: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Texts ``(_row, id, size, source_size, target)`` and the stretches of them that the mix takes.

    Stretches are ``(_row, pass, shard, first, n_words)``. ``documents`` has _row, id, source and size.
    """
    sources = stage(source_targets(documents), f"{folder}/sources")
    renamed = sources.withColumnRenamed("source", "_source")
    texts = documents.join(renamed, documents["source"].eqNullSafe(renamed["_source"])).drop("_source", "source")
    chunks = 1 + documents.count() // CHUNK
    # By id and size, not by row number, so that the mix doesn't depend on how the files are split into tasks.
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "size"), F.lit(chunks)))
    offsets = texts.groupBy("sid", "chunk").agg(F.sum("size").alias("n"))
    offsets = offsets.withColumn("offset", F.sum("n").over(Window.partitionBy("sid").orderBy("chunk")) - F.col("n"))
    running = F.sum("size").over(Window.partitionBy("sid", "chunk").orderBy("id", "size", "_row"))
    placed = texts.withColumn("until", running).join(offsets.drop("n"), ["sid", "chunk"])
    start = F.col("offset") + F.col("until") - F.col("size")
    placed = placed.where("size > 0").select("_row", "sid", "size", start.alias("start"))
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("size") - 1) / BLOCK))))

    slots = F.ceil(F.sum(F.ceil(F.col("target") / BLOCK)) / SLOTS_PER_SHARD)
    shards = max(1, sources.agg(slots).first()[0] or 1)
    # Written first, so that Spark knows their size when it joins them.
    taken = parts.join(stage(draw_slots(sources, int(shards)), f"{folder}/slots"), ["sid", "block"])
    low = F.greatest("start", F.col("block") * BLOCK)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK + F.col("limit"))
    taken = taken.where(high > low).select("_row", "pass", "shard", (low - F.col("start")).alias("first"),
                                           (high - low).alias("n_words"))
    return texts.drop("chunk", "sid"), taken


def sized(documents: DataFrame, id_col: str) -> DataFrame:
    return documents.select("_row", F.col(id_col).alias("id"), "source",
                            F.size(words(F.col("text"))).cast("long").alias("size"))


def mix_report(documents: DataFrame) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes from it.

    Null and empty texts have size zero and are never taken; null is a source of its own; repeated rows
    count each.
    """
    folder = run_dir(documents.sparkSession, "mixing")
    sizes = stage(sized(documents.withColumn("_row", F.monotonically_increasing_id()), "doc_id"), f"{folder}/sizes")
    texts, taken = draw_mix(sizes, folder)
    totals = taken.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    return texts.join(totals, "_row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``: one row per text and pass that takes words of it.

    A text that a pass takes in part is cut to the stretches taken. Null and empty texts are never taken; null is
    a source of its own; repeated rows count each; an empty table gives an empty mix.
    """
    folder = run_dir(documents.sparkSession, "mixing")
    rows = number_rows(documents, folder)
    sizes = stage(sized(rows, "_row"), f"{folder}/sizes")
    texts, taken = draw_mix(sizes, folder)
    # Neighbouring blocks join up again: a stretch starts where the one before does not end.
    by_text = Window.partitionBy("_row", "pass").orderBy("first")
    gap = F.coalesce((F.lag("first").over(by_text) + F.lag("n_words").over(by_text) != F.col("first")).cast("int"), F.lit(1))
    runs = taken.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_text)).groupBy("_row", "pass", "run").agg(
        F.min("first").alias("first"), F.sum("n_words").alias("n_words"))
    runs = runs.join(sizes.select("_row", "size"), "_row").select("_row", F.struct("first", "n_words", "size").alias("_cut"))
    out = rows.join(runs.hint("shuffle_hash"), "_row").withColumn(
        "text", cut_words(F.col("text"), F.col("_cut.first"), F.col("_cut.n_words"), F.col("_cut.size")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
