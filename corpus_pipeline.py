"""A raw document table turned into packed training sequences, stage by stage.

Every stage's result is written below ``spark.checkpoint.dir`` and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import stage
from bagtrail.llm.mixing import mix_documents
from bagtrail.llm.packing import pack_documents
from bagtrail.llm.pii import redact_documents
from bagtrail.llm.quality import keep_fit
from bagtrail.llm.simhash import keep_one_each
from bagtrail.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    return keep_fit(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group of near-duplicates."""
    return keep_one_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return redact_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences; repeats of one document never share a sequence."""
    return pack_documents(docs, F.coalesce(F.col("doc_id"), F.lit(-1)))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
