"""From raw documents to token ids: quality rules, line and near-duplicate removal, mixing, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm import bpe, line_dedup, mixing, near_dup, quality
from claimlens.llm.queries import LANGUAGE_WEIGHTS, documents
from claimlens.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike their language."""
    return quality.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its documents."""
    return line_dedup.drop_boilerplate(docs, dropped=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dup.keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix languages to their weights with 95 % of the tokens; documents of scarce languages are repeated, 15 times at most."""
    return mixing.mix_sources(docs, LANGUAGE_WEIGHTS, budget_share=0.95, max_epochs=16, epoch=None, keep_unlisted=True)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document and the text they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_languages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir, each one's result written before the next starts."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
