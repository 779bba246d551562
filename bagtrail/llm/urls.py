"""URL filtering by rules and by a path-template tree learned from labelled URLs.

Per host, URL paths form a tree. Level by level, segments that hardly ever recur become a wildcard, and
branches whose labels look like those of their siblings are merged into it. What remains are templates
such as ``/news/*``; a template whose labelled URLs are nearly all blocked is blocked as a whole, unless
they are few among its URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import run_dir, stage

# (host and path start, verdict): fits the host and its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Path levels of the tree; deeper segments share one wildcard.
DEPTH = 4
# A segment is a branch of its own if it has this many URLs and this share of its parent's, or enough labels.
MIN_URLS = 20
MIN_SHARE = 0.01
# Labelled URLs that a branch and its siblings need before they are compared, and the deviation up to
# which they count as alike.
MIN_LABELS = 20
ALIKE = 3.0
# Purity: the share of blocked URLs, drawn to one half as if by this many labels more, and by this part of
# a label for each URL without one: what a few labels say doesn't hold for thousands of other URLs.
SMOOTHING = 10.0
UNLABELLED = 0.05
PURE = 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null or without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(F.regexp_replace(rest, r"(?s)[?#].*$", ""), F.lit(""))
    host = F.translate(F.regexp_replace(rest, r"(?s)/.*$", ""), UPPER, LOWER)
    return host, F.regexp_replace(rest, r"(?s)^[^/]*", "")


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null without one."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def template_verdicts(urls: DataFrame, folder: str) -> DataFrame:
    """Add ``template`` and ``purity`` to URLs with host, path and label (1 blocked, 0 allowed, else null)."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", -1)
    rows = urls.withColumn("_segments", segments).withColumn("template", F.lit(""))
    tally = [F.count(F.lit(1)).alias("n"), F.count("label").alias("labels"), F.sum("label").alias("blocked")]
    for level in range(DEPTH):
        rows = rows.withColumn("_segment", F.get("_segments", F.lit(level)))
        branches = stage(rows.where("_segment IS NOT NULL").groupBy("host", "template", "_segment").agg(*tally),
                         f"{folder}/branches{level}")
        parents = branches.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
        own, others = F.col("labels"), F.col("all_labels") - F.col("labels")
        blocked = F.coalesce("blocked", F.lit(0))
        other_blocked = F.coalesce("all_blocked", F.lit(0)) - blocked
        rate = F.col("all_blocked") / F.col("all_labels")
        # A variance floor of one label keeps unanimous branches comparable.
        error = F.sqrt((rate * (1 - rate) + 1 / F.col("all_labels")) * (1 / own + 1 / others))
        alike = (own >= MIN_LABELS) & (others >= MIN_LABELS) & (
            F.abs(F.try_divide(blocked, own) - F.try_divide(other_blocked, others)) <= ALIKE * error)
        frequent = (F.col("n") >= MIN_URLS) & (F.col("n") >= MIN_SHARE * F.col("all_n")) | (own >= MIN_LABELS)
        kept = stage(branches.join(parents, ["host", "template"]).where(frequent & ~F.coalesce(alike, F.lit(False)))
                     .select("host", "template", "_segment", F.lit(True).alias("_own")), f"{folder}/kept{level}")
        part = F.when(F.col("_segment").isNull(), "").when(F.col("_own"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        rows = rows.join(kept, ["host", "template", "_segment"], "left").withColumn(
            "template", F.concat("template", part)).drop("_own", "_segment")
    deeper = F.when(F.size("_segments") > DEPTH, "/**").otherwise("")
    rows = rows.withColumn("template", F.concat("template", deeper)).drop("_segments")
    smoothing = SMOOTHING + UNLABELLED * (F.count(F.lit(1)) - F.count("label"))
    purity = (F.coalesce(F.sum("label"), F.lit(0)) + smoothing / 2) / (F.count("label") + smoothing)
    templates = stage(rows.groupBy("host", "template").agg(purity.alias("purity")), f"{folder}/templates")
    return rows.join(templates, ["host", "template"])


def judge_urls(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str], ...] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """Verdict of every URL: ``(id, host, path, rule, verdict, template, purity)``.

    ``labels`` has the ids of URLs known from elsewhere and ``blocked`` (1 or 0); where rules fit they prevail. Of
    repeated labels the least counts.

    A URL that rules fit gets the longest one's verdict, which serves as a label, and a labelled URL that of its
    label. The others are blocked if their template's purity reaches ``PURE``, else allowed. Null URLs and those
    without a scheme have an empty host and path and are judged like any other; repeated rows are repeated.
    """
    folder = run_dir(pages.sparkSession, "url-filter")
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if labels is None:
        urls = urls.withColumn("_known", F.lit(None).cast("int"))
    else:
        urls = urls.join(labels.groupBy(id_col).agg(F.min("blocked").cast("int").alias("_known")), id_col, "left")
    urls = urls.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls = stage(urls.select(id_col, "host", "path", F.col("_rule.rule").alias("rule"),
                             F.when(F.col("_rule").isNotNull(), (F.col("_rule.verdict") == "block").cast("int"))
                             .otherwise(F.col("_known")).alias("label")), f"{folder}/urls")
    judged = template_verdicts(urls, folder)
    block = F.coalesce(F.col("label") == 1, F.col("purity") >= PURE)
    return judged.select(id_col, "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"),
                         "template", "purity")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
