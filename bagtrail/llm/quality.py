"""Quality rules for texts: fixed limits, then robust multivariate outliers per language and source.

Each text gets a vector of transformed statistics. For each language and source, concentration steps
approach two minimum-covariance-determinant estimates: the centre and covariance of the half and of the
three quarters of texts that lie closest together. The latter knows clean texts better; but where the former
finds some of these three quarters far away, they hold junk, and the former counts. Texts far from their group's centre by
Mahalanobis distance are rejected; junk can't widen the estimate that judges it unless most texts are junk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import join_ids, let, number_rows, run_dir, stage, words

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
# The statistics, each with the least standard deviation it is given: harmless differences between
# clean texts, such as one repeated licence line, stay below it where a group hardly varies.
FLOORS = {"word_length": 0.06, "symbols": 0.5, "dup_lines": 0.15, "repeats": 0.12}
# Share of closest texts, and what makes their covariance of four normal variables that of all.
HALF, MOST = (0.5, 2.11), (0.75, 1.49)
# Squared distance that 1 in 100,000 texts exceeds under four normal variables.
CUTOFF = 28.5
# What counts as far away among the closest three quarters, as a multiple of that.
FAR = 1.5
STEPS = 3
# Smaller groups are judged together.
MIN_GROUP = 100


def count_repeats(rows: DataFrame, tokens: str, name: str) -> DataFrame:
    """Replace a column of words by the number of them inside three-word windows that occur twice or more.

    Windows with their positions are sorted inside the row, so equal ones become neighbours. Each
    step is a column of its own, which keeps it in generated code.
    """
    rest = [c for c in rows.columns if c != tokens]
    w = F.col(tokens)
    windows = F.arrays_zip(w.alias("a"), F.slice(w, 2, F.size(w)).alias("b"), F.slice(w, 3, F.size(w)).alias("c"),
                           F.sequence(F.lit(0), F.size(w)).alias("at"))
    rows = rows.select(*rest, F.sort_array(windows).alias("_sorted"))
    s = F.col("_sorted")
    rows = rows.select(*rest, F.arrays_zip(s.alias("x"), F.slice(s, 2, F.size(s)).alias("y")).alias("_pairs"))
    # The last two windows lack a word, so they equal nothing.
    rows = rows.select(*rest, F.filter("_pairs", lambda p: (p["x"]["c"] == p["y"]["c"]) & (p["x"]["b"] == p["y"]["b"])
                                       & (p["x"]["a"] == p["y"]["a"])).alias("_equal"))
    starts = F.sort_array(F.array_distinct(F.concat(F.col("_equal.x.at"), F.col("_equal.y.at"))))
    # Each window covers three words, or those up to the next window.
    covered = let(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, b: a + b))
    return rows.select(*rest, covered.cast("long").alias(name))


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The statistics of every text, the verdict of the fixed limits and the transformed vector."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = [*keep, "lang", "source"]
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols")
    stats = documents.select(*own, words(text).alias("_words"), symbols, lines.alias("_lines"))
    stats = stats.select(*own, "_words", F.size("_words").cast("long").alias("n_words"),
                         F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
                         F.size("_lines").alias("_n_lines"),
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    stats = count_repeats(stats, "_words", "n_repeat_words")
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    return stats.withColumns({
        "base_failed": (n < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PCT * n),
        "word_length": F.log(F.col("word_chars") / F.greatest(n, F.lit(1)) + 0.01),
        "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
        "repeats": repeats / F.greatest(n, F.lit(1)),
    }).drop("_n_lines")


def distance(dims: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns mean_* and cov_*, by a Cholesky factor and forward
    substitution per row."""
    low: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i, a in enumerate(dims):
        for j in range(i + 1):
            rest = reduce(lambda s, k, i=i, j=j: s - low[i, k] * low[j, k], range(j), F.col(f"cov_{dims[j]}_{a}"))
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(FLOORS[a] ** 2 / 100))) if i == j else rest / low[j, j]
        value = reduce(lambda s, k, i=i: s - low[i, k] * solved[k], range(i), F.col(a) - F.col(f"mean_{a}"))
        solved.append(value / low[i, i])
    return reduce(lambda s, x: s + x * x, solved, F.lit(0.0))


def concentrate(passing: DataFrame, model: DataFrame, share: float, consistency: float, folder: str) -> DataFrame:
    """Per group, centre and covariance of the closest texts, again and again by the distances of the last estimate."""
    dims = list(FLOORS)
    for step in range(1, STEPS + 1):
        near = passing.join(model, "group").select("group", *dims, distance(dims).alias("distance"))
        reach = stage(near.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("reach")),
                      f"{folder}/reach{step}")
        core = near.join(reach, "group").where("distance <= reach")
        moments = core.groupBy("group").agg(
            *[F.avg(d).alias(f"mean_{d}") for d in dims],
            *[(consistency * F.covar_pop(a, b)).alias(f"cov_{a}_{b}") for i, a in enumerate(dims) for b in dims[i:]])
        model = stage(moments.withColumns(
            {f"cov_{d}_{d}": F.greatest(f"cov_{d}_{d}", F.lit(FLOORS[d] ** 2)) for d in dims}), f"{folder}/model{step}")
    return model


def judge(stats: DataFrame, folder: str) -> DataFrame:
    """Add ``distance`` and ``kept`` to measured texts, by estimates over all that pass the limits."""
    dims = list(FLOORS)
    pairs = [(a, b) for i, a in enumerate(dims) for b in dims[i:]]
    own = F.struct("lang", "source")
    sizes = stage(stats.where("NOT base_failed").groupBy(own.alias("group")).count(), f"{folder}/sizes")
    together = F.struct(F.lit(None).cast("string").alias("lang"), F.lit("small groups").alias("source"))
    rows = (stats.withColumn("group", own).join(sizes, "group", "left")
            .withColumn("group", F.when(F.col("count") >= MIN_GROUP, F.col("group")).otherwise(together)))
    passing = rows.where("NOT base_failed")

    quartiles = passing.groupBy("group").agg(
        *[F.percentile_approx(d, [0.25, 0.5, 0.75], 1000).alias(d) for d in dims])
    spread = {d: F.greatest((F.col(d)[2] - F.col(d)[0]) / 1.349, F.lit(FLOORS[d])) for d in dims}
    model = stage(quartiles.select(
        "group", *[F.col(d)[1].alias(f"mean_{d}") for d in dims],
        *[(spread[a] * spread[a] if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}") for a, b in pairs]),
        f"{folder}/model0")
    half, most = (concentrate(passing, model, *share, f"{folder}/{name}") for name, share in (("half", HALF), ("most", MOST)))
    reach = passing.join(half, "group").groupBy("group").agg(F.percentile_approx(distance(dims), MOST[0], 1000).alias("reach"))
    junk = stage(reach.where(F.col("reach") > FAR * CUTOFF).select("group"), f"{folder}/junk")
    model = stage(half.join(junk, "group", "left_semi").unionByName(most.join(junk, "group", "left_anti")), f"{folder}/model")
    return (rows.join(model, "group", "left").withColumn("distance", distance(dims))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
            .drop("group", "count", *[c for c in model.columns if c != "group"]))


def quality_verdicts(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics and verdict of every row of ``documents`` (columns text, lang, source and ``keep``).

    Null texts have no words and fail; null languages and sources form groups like any other.
    Repeated rows are judged alike and all returned.
    """
    folder = run_dir(documents.sparkSession, "quality")
    return judge(stage(measure(documents, keep), f"{folder}/stats"), folder)


def keep_fit(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep.

    Null and empty texts are rejected; repeated rows share their verdict; an empty table stays empty.
    """
    folder = run_dir(documents.sparkSession, "quality-filter")
    rows = number_rows(documents, folder)
    rejected = stage(quality_verdicts(rows, ["_row"]).where("NOT kept").select("_row"), f"{folder}/rejected")
    return join_ids(rows, rejected, ["_row"], "left_anti").select(*documents.columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the statistics behind the verdict."""
    verdicts = quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "distance")
