"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Each tree gives a vector a string of hash symbols: for each symbol the vector is
rotated and the nearest axis taken. A tree is the sorted array of these strings. A
query finds its longest matching prefixes in all trees and climbs in all of them at
once, one symbol at a time, until it has met enough vectors; those are compared
exactly. Vectors are indexed in blocks, so a forest always fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.storage import materialize

TREES = 96
SYMBOLS = 3
BLOCK_ROWS = 10_000  # indexed vectors a forest
BLOCK_QUERIES = 20_000  # queries that meet a forest at a time


@lru_cache(maxsize=2)
def rotations(dim: int, seed: int) -> np.ndarray:
    """A random rotation for each tree and symbol."""
    random = np.random.default_rng([seed, dim])
    return np.linalg.qr(random.standard_normal((TREES * SYMBOLS, dim, dim)))[0]


def hash_strings(vectors: np.ndarray, seed: int) -> np.ndarray:
    """(trees, rows): the hash symbols of each vector as digits of one number."""
    dim = vectors.shape[1]
    strings = np.zeros((TREES, len(vectors)), np.int64)
    for i, turn in enumerate(rotations(dim, seed)):
        turned = vectors @ turn
        axis = np.abs(turned).argmax(axis=1)
        sign = turned[np.arange(len(vectors)), axis] < 0
        strings[i // SYMBOLS] = strings[i // SYMBOLS] * (2 * dim) + 2 * axis + sign
    return strings


def candidates(strings: np.ndarray, queries: np.ndarray, base: int, wanted: int) -> Iterator[np.ndarray]:
    """For each query the rows that share its longest prefixes, `wanted` or more of them.

    All rows that share a prefix as long as the last one taken are included. A query
    that shares too little with the block gets the whole block, which is the root.
    """
    order = np.argsort(strings, axis=1, kind="stable")
    ordered = np.take_along_axis(strings, order, axis=1)
    ranges = []
    for symbols in range(SYMBOLS):  # how many symbols at the end are left open
        span = base**symbols
        low = queries // span * span
        ranges.append(
            [(np.searchsorted(t, x), np.searchsorted(t, x + span)) for t, x in zip(ordered, low)]
        )
    for q in range(queries.shape[1]):
        met = np.zeros(strings.shape[1], bool)
        for level in ranges:
            for tree, (start, stop) in enumerate(level):
                met[order[tree, start[q] : stop[q]]] = True
            if met.sum() >= wanted:
                break
        else:
            met[:] = True
        yield np.flatnonzero(met)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    share: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """query_id, rank (from 1), the neighbour's key and score, nearest first, ties to the smaller key.

    Each forest compares a query exactly with at least `share` of its vectors, so
    recall doesn't fall as the table grows. Scores are cosines in double precision.
    A vector is no neighbour of the query with its own key. Vectors that are null,
    all zero, or hold a null or a non-finite component take no part, nor do rows
    without a key; of rows that repeat a key the smallest vector counts. Vectors of
    different lengths are never compared. Fewer than k candidates are all returned.
    """

    def usable(rows: DataFrame) -> DataFrame:
        parts = F.col(vector).cast("array<double>")
        good = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            rows.select(F.col(key).cast("long").alias("id"), parts.alias("v"))
            .filter(F.col("id").isNotNull() & good & F.exists("v", lambda x: x != 0))
            .groupBy("id")
            .agg(F.min("v").alias("v"))
            .withColumn("dim", F.size("v"))
        )

    def sizes(rows: DataFrame, per_block: int, name: str) -> DataFrame:
        return rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / per_block).cast("int").alias(name))

    indexed, asked = materialize(usable(vectors), "vectors"), materialize(usable(queries), "queries")
    blocks = materialize(
        sizes(indexed, BLOCK_ROWS, "blocks").join(sizes(asked, BLOCK_QUERIES, "parts"), "dim"), "vector-blocks"
    )

    def placed(rows: DataFrame, own: str, of: str, other: str, others: str) -> DataFrame:
        """Each row in one of its own blocks, against every block of the other side."""
        return rows.join(blocks, "dim").select(
            "id",
            "v",
            "dim",
            F.pmod(F.xxhash64("id"), F.col(of)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other),
        )

    left = placed(indexed, "block", "blocks", "part", "parts")
    right = placed(asked, "part", "parts", "block", "blocks")

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(data) and len(wanted):
            ids, rows = data["id"].to_numpy(), matrix(data["v"])
            asked_ids, asked_rows = wanted["id"].to_numpy(), matrix(wanted["v"])
            # scaled by the largest component first, so that no square overflows
            units, asked_units = unit(rows), unit(asked_rows)
            base = 2 * rows.shape[1]
            least = min(len(ids), max(20 * k, int(np.ceil(share * len(ids)))))
            near = candidates(hash_strings(units, seed), hash_strings(asked_units, seed), base, least)
            for q, met in enumerate(near):
                met = met[ids[met] != asked_ids[q]]
                scores = (units[met] * asked_units[q]).sum(axis=1)
                best = np.lexsort((ids[met], -scores))[:k]
                found["query_id"] += [asked_ids[q]] * len(best)
                found["id"] += ids[met][best].tolist()
                found["score"] += scores[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    keys = ["dim", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
