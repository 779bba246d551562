"""Quality of texts by hierarchical empirical Bayes.

A linear classifier judges each text by its words and its shape. Its evidence is combined with what the
labels say about the site: a path's share of good texts is drawn to its host's, and the host's to that of
the whole corpus, the more so the fewer labels there are and the less such sites differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import BROADCAST_ROWS, run_dir, stage, words

# Labelled texts that the classifier is fitted on, about. Site statistics use all labels.
SAMPLE = 20_000
FEATURES = 1 << 17
# On absolute weights, so that few features count: words that tell good texts from bad in any source.
PENALTY = 0.0001
SHAPES = {"#symbols": r"[^\p{L}\p{N}\s]+", "#capitals": r"[\p{Lu}]+", "#digits": r"[0-9]+"}


def features(text: Column) -> Column:
    """The words of a text in lower case without punctuation, and tokens that tell its shape."""
    text = F.coalesce(text, F.lit(""))
    tokens = words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", ""))
    size = F.greatest(F.length(text), F.lit(1))

    def bucket(name: str, share: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.round(10 * F.sqrt(share)).cast("int").cast("string"))

    shapes = [bucket(name, 1 - F.length(F.regexp_replace(text, pattern, "")) / size) for name, pattern in SHAPES.items()]
    return F.transform(F.array(tokens), lambda t: F.concat(t, F.array(
        *shapes, bucket("#different", F.size(F.array_distinct(t)) / F.greatest(F.size(t), F.lit(1))))))[0]


def strength(groups: DataFrame, rate: Column, prior: Column) -> float:
    """How many labels the prior is worth, by the method of moments over groups with labels n and good k."""
    expected = prior * (1 - prior)
    between = (F.sum(F.col("n") * (rate - prior) ** 2) - F.sum(expected)) / F.sum("n")
    row = groups.where("n > 0").agg(between.alias("between"), (F.sum(F.col("n") * expected) / F.sum("n")).alias("within")).first()
    if not row["within"] or row["between"] is None:
        return 1000.0
    return min(1000.0, max(1.0, row["within"] / max(row["between"], 1e-9) - 1))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(labelled: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, float]:
    """Posterior share of good texts per path and per host, and the share overall."""
    paths = stage(labelled.groupBy("site").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("k")), f"{folder}/paths")
    n, k = paths.agg(F.sum("n"), F.sum("k")).first()
    overall = ((k or 0) + 1) / ((n or 0) + 2)
    hosts = paths.groupBy(F.struct("site.host").alias("host")).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    m = strength(hosts, F.col("k") / F.col("n"), F.lit(overall))
    hosts = stage(hosts.select("host", ((F.col("k") + m * overall) / (F.col("n") + m)).alias("host_rate")), f"{folder}/hosts")
    paths = paths.withColumn("host", F.struct("site.host")).join(hosts, "host")
    m = strength(paths, F.col("k") / F.col("n"), F.col("host_rate"))
    paths = stage(paths.select("site", ((F.col("k") + m * F.col("host_rate")) / (F.col("n") + m)).alias("path_rate")),
                  f"{folder}/rates")
    return paths, hosts, overall


def score_documents(documents: DataFrame, labels: DataFrame, *, host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """Per document: ``text_score``, ``site_score``, their combination ``quality`` and ``kept`` (0.5 or more).

    ``labels`` has doc_id and good (0 or 1); the last of repeated ones that is 0 counts. Null texts are judged
    by their site and as empty; null hosts and paths are sites like any other. If all labels agree, or there
    are none, only the sites count. Repeated rows are repeated.
    """
    folder = run_dir(documents.sparkSession, "classifier")
    labels = stage(labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(
        F.min("good").cast("int").alias("good")), f"{folder}/labels")
    site = F.struct(F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"))
    paths, hosts, overall = site_posteriors(
        documents.select("doc_id", site.alias("site")).join(labels, "doc_id").select("site", "good"), folder)

    share = min(1.0, SAMPLE / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="tokens", outputCol="features")
    known = documents.join(F.broadcast(chosen.limit(BROADCAST_ROWS)), "doc_id")
    known = stage(known.select(F.col("good").alias("label"), "text"), f"{folder}/sample")
    known = stage(known.select("label", features(F.col("text")).alias("tokens")), f"{folder}/known")
    # Few partitions: each of the many passes over the bounded sample then needs no shuffle.
    known = known.coalesce(4)
    rows = documents.select("doc_id", site.alias("site"), features(F.col("text")).alias("tokens"))
    if known.agg(F.count_distinct("label")).first()[0] == 2:
        regression = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False)
        regression.fit(hashing.transform(known).select("label", "features")).save(f"{folder}/model")
        # Read back, the model holds no reference to its training data, which tasks would have to carry.
        model = LogisticRegressionModel.load(f"{folder}/model")
        scored = model.transform(hashing.transform(rows)).withColumn("text_score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("text_score", F.lit(overall))
    scored = stage(scored.select("doc_id", "site", "text_score"), f"{folder}/scored")
    scored = scored.withColumn("host", F.struct("site.host")).join(hosts, "host", "left").join(paths, "site", "left")
    site_score = F.coalesce("path_rate", "host_rate", F.lit(overall))
    clipped = F.least(F.greatest("text_score", F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = log_odds(clipped) + log_odds(site_score) - log_odds(F.lit(overall))
    quality = 1 / (1 + F.exp(-odds))
    return scored.select("doc_id", "text_score", site_score.alias("site_score"), quality.alias("quality"),
                         (quality >= 0.5).alias("kept"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, learned from the labels: good ones are of quality and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.select("doc_id", good.alias("good")))
