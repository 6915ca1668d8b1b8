"""Rendezvous hashing of records over weighted shards, and gapless slots within each.

A record's shard is the one with the best score of hash(key, shard), scaled by
the shard's weight. Only the key and the shards decide, so adding a shard moves
records into the new shard and nowhere else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.storage import materialize


def rendezvous_shard(key: Column | str, shards: int | Mapping[int, float]) -> Column:
    """The shard of a key; shards is a count (ids from 0, equal weights) or id -> weight.

    A null key is a value of its own: all records without a key share a shard.
    Shards of weight 0 get nothing.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    usable = {s: float(w) for s, w in sorted(weights.items()) if w > 0}
    if not usable:
        raise ValueError("at least one shard needs a weight above 0")
    key = F.col(key) if isinstance(key, str) else key
    options = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(w).alias("weight")) for s, w in usable.items()])

    def scored(option: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), option["shard"]), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-option["weight"] / F.log(uniform)).alias("score"), option["shard"].alias("shard"))

    return F.array_max(F.transform(options, scored))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", order: str | None = None) -> DataFrame:
    """Add `slot`: a number from 0 without gaps within each shard.

    Rows are numbered within (shard, input split) and shifted by the counts of
    the splits before, so no task holds a whole shard. The rows are written once
    first: the counts and the numbering then see the same splits. Rows with
    equal `order` values get different slots.
    """
    split, row, before = "__split", "__row", "__before"
    kept = materialize(
        rows.withColumns({split: F.spark_partition_id(), row: F.monotonically_increasing_id()}), "shard-slots"
    )
    counts = kept.groupBy(shard, split).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(shard).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(shard).alias("__shard"),
        F.col(split).alias("__of"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before),
    )
    within = Window.partitionBy(shard, split).orderBy(*([order] if order else []), row)
    return (
        kept.withColumn("__at", F.row_number().over(within) - 1)
        .join(starts, (F.col(shard) == F.col("__shard")) & (F.col(split) == F.col("__of")))
        .withColumn("slot", (F.col(before) + F.col("__at")).cast("long"))
        .drop("__shard", "__of", "__at", before, split, row)
    )


def shard_documents(docs: DataFrame, shards: int | Mapping[int, float] = 16, key: str = "doc_id") -> DataFrame:
    """Every document's place: key, size, text_crc32, shard, slot and the shard after one more is added.

    `size` is the text's UTF-8 bytes plus 1 and `text_crc32` its checksum (a
    null text counts as empty); a writer can group by shard and order by slot.
    `grown_shard` is null when weights are given, since the next weight isn't known.
    Repeated rows each get a slot; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    grown = rendezvous_shard(key, shards + 1) if isinstance(shards, int) else F.lit(None)
    placed = docs.select(
        F.col(key),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, shards).cast("int").alias("shard"),
        grown.cast("int").alias("grown_shard"),
    )
    return with_slots(placed, order=key)
