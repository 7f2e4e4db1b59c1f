"""The text jobs over stored tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopsense.llm import language_id, line_dedup, near_duplicates, nearest_neighbours, personal_data, piece_tokenizer, quality_rules, sharding, source_mix, token_alignment, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their ids, from which no model learns."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; the held-out fifth shows how well."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out())
    network = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), network).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours.neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, and when, in training order."""
    docs = table(spark, data_dir, "documents")
    plan = source_mix.mixed(docs, source_mix.ranked_weights(docs))
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken", "position").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out())))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measurements of every document and the verdict of the current policy."""
    rows = quality_rules.ledger(table(spark, data_dir, "documents"))
    base = quality_rules.passes("base")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~base).alias("base_failed"),
                       (base & quality_rules.passes("prose-1")).alias("kept"), "failed_rules")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=4)


def tokenizer(path: str | None = None) -> piece_tokenizer.PieceTokenizer:
    """The piece model at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return piece_tokenizer.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_tokenizer.encode(table(spark, data_dir, "documents"), tokenizer())


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the checked finds."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(listed("checked"), 256).alias("base_sha256"), listed(F.concat("checked", "selected")).alias("spans"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that others have already."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = token_alignment.align(table(spark, data_dir, "documents"), aligner).select("*", groups).drop("groups")
    return token_alignment.with_link_counts(found, aligner).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; all shards hold the sources in the same proportions."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "source", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.sharded(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
