"""Whole-table runs of each operator, as functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    bpe,
    fill_middle,
    hard_negatives,
    katz,
    licenses,
    line_dedup,
    main_text,
    mixing,
    near_dup,
    neighbours,
    packing,
    quality,
    sharding,
)

#: Share of each language among the mix's tokens in these languages.
LANGUAGE_WEIGHTS = {"lang": {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats as boilerplate."""
    return line_dedup.drop_boilerplate(documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language references and a verdict for each document."""
    measured = quality.measure(documents(spark, tables_dir).select("doc_id", "text", "lang")).drop("text", "lang")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(measured).select(*first, "char_distance", "word_distance")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document, by place and by label."""
    return licenses.scan_licenses(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16, its slot there, and its shard of 17."""
    placed = sharding.shard_documents(documents(spark, tables_dir), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mixed to the language weights, as many tokens as the table has; other languages keep their share."""
    return mixing.mix_sources(documents(spark, tables_dir), LANGUAGE_WEIGHTS, keep_unlisted=True)


def bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(documents(spark, tables_dir).select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of each document under a model of nine tenths of them."""
    return katz.score_held_out(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to four fifths."""
    return near_dup.near_duplicates(documents(spark, tables_dir), width=2)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(documents(spark, tables_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; the labels of every seventh are moved on by one first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged by lines, and of the text rebuilt from that."""
    made = fill_middle.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"), seed=7)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )
