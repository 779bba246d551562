"""Secret scanning over every historical version of a text, with a ledger of scanned contents.

Each version's content is addressed by its SHA-256. The ledger holds the findings of each pair of
content and rule version scanned so far, so a content is scanned once however many paths and
versions carry it, and again only when the rules change. Findings are joined back to all paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import join_ids, run_dir, stage


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int  # whose length counts
    least: int  # characters


# Rule order decides between spans that start together. The first three are the base rules.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)
BASE_KINDS = 3
SPANS = "array<struct<start:int,kind:int,until:int>>"


def rule_spans(text: Column, rule: Rule, kind: int) -> Column:
    """The spans of one rule's matches, leftmost first, without overlaps, in code points.

    Splitting at the pattern gives the gaps between matches; running lengths of gaps and matches
    give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), value.alias("value"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        until = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), until.alias("until"))
        spans = F.when(F.length(part["value"]) >= rule.least, F.concat(acc["spans"], F.array(span)))
        return F.struct(until.alias("at"), spans.otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of all rules by start, then rule order. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[rule_spans(text, r, k) for k, r in enumerate(rules)]))


def scan_versions(versions: DataFrame, ledger: str, *, path: str = "path", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents that the ledger does not know yet; return the findings of every version.

    ``ledger`` is a folder that all executors share; it is created on first use and extended by
    later calls. Returns one row ``(path, blob, spans)`` for each row of ``versions``: repeated rows
    are repeated, null paths are kept, null texts count as empty.
    """
    spark = versions.sparkSession
    run = run_dir(spark, "secret-scan")
    version = f"{abs(hash_rules(rules)):016x}"
    texts = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2(F.col("text"), 256)))
    refs = stage(texts.select("path", "blob"), f"{run}/refs")
    entries = f"blob binary, rules string, spans {SPANS}"
    spark.createDataFrame([], entries).write.mode("append").parquet(ledger)
    seen = spark.read.schema(entries).parquet(ledger).where(F.col("rules") == version)

    chosen = refs.groupBy("blob").agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("path"))
    todo = stage(chosen.join(seen, "blob", "left_anti").select("path", "blob"), f"{run}/todo")
    pairs = refs.select("path", "blob")
    skip = stage(pairs.join(todo, pairs["path"].eqNullSafe(todo["path"]) & (pairs["blob"] == todo["blob"]), "left_anti"),
                 f"{run}/skip")
    n_todo, n_skip = todo.count(), skip.count()
    # The shorter list goes to the texts: known contents on a first scan, new ones later.
    unseen = (join_ids(texts, skip, ["path", "blob"], "left_anti", n_skip) if n_skip < n_todo
              else join_ids(texts, todo, ["path", "blob"], "left_semi", n_todo))
    found = unseen.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans"))
    found.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    seen = spark.read.schema(entries).parquet(ledger).where(F.col("rules") == version)
    return refs.join(seen.drop("rules"), "blob", "left").select("path", "blob", "spans")


def hash_rules(rules: tuple[Rule, ...]) -> int:
    """The version of a rule set: changes with any rule."""
    import hashlib

    return int.from_bytes(hashlib.sha256(repr([tuple(r) for r in rules]).encode()).digest()[:8], "big")


def span_text(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["until"].cast("string"))), ",")


def number_of_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(documents: DataFrame, ledger: str) -> DataFrame:
    """Per document: spans by base kind, a digest of the base spans, and all spans."""
    found = scan_versions(documents, ledger, path="doc_id", text="text")
    kinds = [r.kind for r in RULES]
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    counts = [number_of_kind(F.col("spans"), k).alias(f"n_{kinds[k]}") for k in range(BASE_KINDS)]
    return found.select(F.col("path").alias("doc_id"), *counts,
                        F.sha2(span_text(base, kinds), 256).alias("base_sha256"),
                        span_text(F.col("spans"), kinds).alias("spans"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, through a new ledger."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return secret_report(documents, f"{run_dir(spark, 'secret-ledger')}/ledger")
