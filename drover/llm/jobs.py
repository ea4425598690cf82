"""The text operators applied with production parameters to a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drover.llm import (
    compression_quality,
    embedding_duplicates,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secrets,
    source_mix,
    url_filter,
)

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or through its aliases."""
    judged = url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "decided_by")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number of known secrets by kind, and the places of all secrets, in each document."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.span_list(F.col("known_spans")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def compression_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a third of the documents, by a checksum of the id, is never learned from."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = _table(spark, root, "labels").where(~held_out)
    scored = compression_quality.score_quality(docs, compression_quality.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of each document by 2-word shingles; the smallest id of a group is kept."""
    found = near_duplicates.group_near_duplicates(_table(spark, root, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    mixed = source_mix.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens, with a checksum of its tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; the smallest id of a group is kept."""
    found = embedding_duplicates.link_vectors(_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, _table(spark, root, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes because a document with a smaller id has it too, and a digest of what is left."""
    found = repeated_passages.remove_repeated(_table(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
