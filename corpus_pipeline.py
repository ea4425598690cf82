"""From raw documents to packed training sequences: filter, deduplicate, redact, mix, pack.

Each stage takes ``(spark, docs, root)``, works on all that the stage before it
kept, and returns a table; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drover.llm import near_duplicates, packing, quality_rules, secrets, source_mix
from drover.llm.common import set_apart, stored
from drover.llm.jobs import tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, which are learned from the labels of ``root``."""
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_rules.judge_quality(set_apart(docs, "text"), rules).where("kept").select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates by 5-word shingles, the one with the smallest id.

    Ids may be null or repeated, with the same text or another: rows are numbered
    and grouped by their numbers. A null id is kept only if its group has no other.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = near_duplicates.group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), words=5)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(rows.select("row", "doc.doc_id"), "row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row"))
    dropped = stored(members.join(kept, "row", "left_anti").select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and the length to match."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return source_mix.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the tokenised documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed corpus made from the ``documents`` table below ``root``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
