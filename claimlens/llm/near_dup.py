"""Near-duplicate documents through SetSketch registers.

A document's set of word shingles is sketched into registers: the minimum of one
exponential variable per element, on an exponential scale. Equal registers are about
as frequent as shared elements, so bands of registers propose links, a joint estimate
over all registers discards the unlikely ones, and the full sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from claimlens.llm.words import mix, word_keys
from claimlens.storage import discard, materialize

BANDS, ROWS = 50, 7  # at a similarity of 0.8 a link is missed by all bands once in 130,000
REGISTERS = BANDS * ROWS
SCALE = 1.001  # ratio of neighbouring register values
TOP = 2**16 - 1
#: Estimates spread by 0.022 around a similarity of 0.8; links estimated this far below the limit are no links.
ESTIMATE_MARGIN = 0.15


def sequence_key(keys: np.ndarray) -> np.ndarray:
    """One key for a whole sequence of word keys."""
    key = np.array([len(keys)], np.uint64)
    for word in keys:
        key = mix(key * np.uint64(31) ^ word)
    return key


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct keys of the shingles of each text.

    A text with fewer words than `width` has its whole sequence as one shingle; a
    text without words has none.
    """
    for _, keys, bounds in word_keys(texts):
        runs = keys.copy()
        with np.errstate(over="ignore"):
            for k in range(1, width):
                n = max(0, len(keys) - k)
                runs[:n] = mix(runs[:n] * np.uint64(0x9FB21C651E98DF25) + keys[k:])
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start >= width:
                yield np.unique(runs[start : stop - width + 1])
            elif stop > start:
                yield sequence_key(keys[start:stop])
            else:
                yield np.empty(0, np.uint64)


MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set: floor(1 - log_b of the smallest exponential), truncated.

    The smallest exponential of a register belongs to the smallest uniform hash, so
    only that one is transformed.
    """
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):  # blocks that stay in the processor's cache
        part = shingles[i : i + 512, None] * MULTIPLIERS
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) * 2.0**-64)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)) + 2000, 0, TOP).astype("<u2")


def sketch(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Each document's id, n_shingles, a 128-bit digest of its set, and its registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                sums = np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
                digests.append(sums.tobytes())
                sketches.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "digest", "sketch"],
            )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, digest binary, sketch binary")


def band_keys(sketch_column: Column) -> Column:
    """One key for each band of registers."""
    size = 2 * ROWS
    return F.array(*[F.xxhash64(F.lit(b), F.substring(sketch_column, b * size + 1, size)) for b in range(BANDS)])


@F.pandas_udf(DoubleType())
def estimated_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Most likely Jaccard similarity given both sketches (equal set sizes being near enough).

    Registers of sets with similarity J agree with probability J + (1 - J) * p0, where
    p0 is the chance that independent registers fall on the same step.
    """
    by_chance = np.log(SCALE) / 4
    left = np.frombuffer(b"".join(a), "<u2").reshape(-1, REGISTERS)
    right = np.frombuffer(b"".join(b), "<u2").reshape(-1, REGISTERS)
    agree = (left == right).mean(axis=1)
    return pd.Series((agree - by_chance) / (1 - by_chance))


def confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, key: str, text: str, width: int, limit: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the limit; estimates first spare most of the reading."""
    of = sketches.select("id", "sketch")
    likely = materialize(
        pairs.join(of.select(F.col("id").alias("a"), F.col("sketch").alias("sa")), "a")
        .join(of.select(F.col("id").alias("b"), F.col("sketch").alias("sb")), "b")
        .filter(estimated_similarity("sa", "sb") >= limit - ESTIMATE_MARGIN)
        .select("a", "b"),
        "likely-links",
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "members"])

    # a table of its own tells Spark its size, so that few ids don't make it shuffle all texts
    needed = materialize(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely-ids")
    members = materialize(
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
        .join(needed, "id")
        .mapInArrow(sets, "id long, members binary")
        .dropDuplicates(["id"]),
        "shingle-sets",
    )

    @F.pandas_udf(BooleanType())
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= round(100 * limit) * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    return (
        likely.join(members.select(F.col("id").alias("a"), F.col("members").alias("ma")), "a")
        .join(members.select(F.col("id").alias("b"), F.col("members").alias("mb")), "b")
        .filter(linked("ma", "mb"))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that links lead to, for every linked id.

    Each round points nodes at the smallest neighbour and then at that neighbour's
    own choice, so paths shorten by half or more a round. Every round is a table.
    """
    edges = materialize(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links"
    )
    trees = None  # (id, component) of all nodes merged so far
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("b"))
        jumps = materialize(lowest.select(F.col("a").alias("id"), F.least("a", "b").alias("parent")), "parents")
        while True:  # to the roots: parents only ever get smaller, so there are no cycles
            up = jumps.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
            moved = materialize(
                jumps.join(up, "parent", "left").select(
                    "id", F.coalesce("above", "parent").alias("parent"), (F.col("above") < F.col("parent")).alias("moved")
                ),
                "jumps",
            )
            jumps = moved.select("id", "parent")
            if moved.filter("moved").isEmpty():
                break
        if trees is None:
            trees = jumps.select("id", F.col("parent").alias("component"))
        else:
            up = jumps.select(F.col("id").alias("component"), "parent")
            trees = trees.join(up, "component", "left").select("id", F.coalesce("parent", "component").alias("component"))
        trees = materialize(trees, "trees")
        edges = materialize(
            edges.join(jumps.select(F.col("id").alias("a"), F.col("parent").alias("root_a")), "a")
            .join(jumps.select(F.col("id").alias("b"), F.col("parent").alias("root_b")), "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .filter("a < b")
            .distinct(),
            "links",
        )
    return trees if trees is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def members_apart(shared: DataFrame, trees: DataFrame) -> DataFrame:
    """Members of the bands that hold several components so far, with their component.

    `main` is the band's largest component and `some` one of its members, another one
    in each band. Bands of two are left out: their only pair has been compared.
    """
    at = shared.join(trees, "id", "left").select("band", "id", "size", F.coalesce("component", "id").alias("component"))
    parts = at.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("id", "band")).alias("some")
    )
    largest = parts.groupBy("band").agg(
        F.max(F.struct("n", "component", "some")).alias("main"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members")
    )
    split = largest.filter("parts > 1 and members > 2")
    return at.join(split.select("band", F.col("main.component").alias("main"), F.col("main.some").alias("some")), "band")


def pairs_with_main(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member outside a band's largest component with one member of that."""
    outside = apart.filter("component != main")
    return outside.select(F.least("id", "some").alias("a"), F.greatest("id", "some").alias("b")).distinct()


def rare_shingles(docs: DataFrame, ids: DataFrame, key: str, text: str, width: int, similarity: float) -> DataFrame:
    """(id, size, shingle, place): the shingles by which each document of `ids` can be found.

    A document's shingles are ranked from the rarest among `ids` to the commonest. Of
    two linked sets the first shared shingle in this order has a place among the
    1 - `similarity` rarest of both. Shingles that no other document has are left out
    after ranking.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
                for i in range(0, len(s), 100_000):
                    part = pa.array(s[i : i + 100_000].view(np.int64))
                    same = [pa.array(np.full(len(part), value, np.int64)) for value in (owner, len(s))]
                    yield pa.RecordBatch.from_arrays([*same, part], ["id", "size", "shingle"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    one_each = texts.join(ids, "id").groupBy("id").agg(F.min("text").alias("text"))
    found = materialize(one_each.mapInArrow(run, "id long, size long, shingle long"), "shingles-apart")
    shared = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = found.join(shared, "shingle", "left").withColumn(
        "place", F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(1)), "shingle"))
    )
    early = F.col("place") <= (1 - similarity) * F.col("size") + 1 + 1e-6
    return ranked.filter(early & F.col("n").isNotNull()).select("id", "size", "shingle", "place")


def possible_pairs(apart: DataFrame, rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different components that may reach the similarity.

    Two sets with a similarity of s share at least s / (1 + s) of their summed sizes.
    Nothing before their first shared shingle counts towards that, so it has to come
    early enough in both. Copies of one text that each differ from it in many places
    of their own, which are the bulk of the pairs in large groups, never meet.
    """
    parts = apart.groupBy("id").agg(F.first("component").alias("component"), F.max(F.expr("component != main")).alias("outside"))
    placed = rare.join(parts, "id").withColumn("rest", F.col("size") - F.col("place") + 1)
    others = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "rest")])
    enough = F.least("rest", "other_rest") * (1 + similarity) >= similarity * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = placed.filter("outside").join(others, "shingle").filter((F.col("component") != F.col("other_component")) & enough)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Per document: the key, n_shingles, component_id and kept.

    Documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of `similarity` or more; component_id is the smallest key that links
    lead to, and kept marks the document that has it. Documents without words, null
    texts among them, are linked with nothing. Rows without a key are linked with
    nothing and keep a null component; rows that repeat a key share its fate.

    Equal sets form one class first, whatever their number. Within a band, members
    are compared with the smallest one, and those that aren't joined by that with
    another member in each band. Members that are still apart then are compared with
    all others that share one of their rare shingles, which no link can do without.
    """
    rows = materialize(sketch(docs, key, text, width), "sketches")
    usable = rows.filter("n_shingles > 0 and id is not null")
    classes = materialize(
        usable.groupBy("n_shingles", "digest").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "classes"
    )
    bands = classes.select("id", F.col("n_shingles").alias("size"), F.explode(band_keys(F.col("sketch"))).alias("band"))
    groups = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(bands.join(groups.drop("n"), "band"), "shared-bands")
    compared = materialize(
        shared.filter("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "compared"
    )
    links = materialize(confirmed(compared, classes, docs, key, text, width, similarity), "found-links")
    trees = components(links)

    def confirm_more(pairs: DataFrame) -> None:
        nonlocal compared, links, trees
        pairs = materialize(pairs.join(compared, ["a", "b"], "left_anti"), "pairs-apart")
        more = materialize(confirmed(pairs, classes, docs, key, text, width, similarity), "more-links")
        compared = compared.union(pairs)
        if not more.isEmpty():
            links = links.union(more)
            trees = components(links)

    confirm_more(pairs_with_main(members_apart(shared, trees)))
    apart = materialize(members_apart(shared, trees), "members-apart")
    ids = materialize(apart.select("id").distinct(), "ids-apart")
    rare = rare_shingles(docs, ids, key, text, width, similarity)
    confirm_more(possible_pairs(apart, materialize(rare, "rare-shingles"), similarity))

    named = classes.join(trees, "id", "left").select("n_shingles", "digest", F.coalesce("component", "id").alias("component_id"))
    return (
        rows.join(named, ["n_shingles", "digest"], "left")
        .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")))
        .select(
            F.col("id").alias(key),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each linked group the one with the smallest key.

    Of rows that repeat both key and text one stays. Rows without a key stay.
    """
    fate = near_duplicates(docs.select(key, text), key, text, **options).filter(F.col(key).isNotNull())
    fate = fate.groupBy(F.col(key).alias("__id")).agg(F.min("kept").alias("__stays"), F.count(F.lit(1)).alias("__n"))
    fate = materialize(fate.filter("not __stays or __n > 1"), "near-copies")
    same = docs[key].cast("long") == F.col("__id")
    rest = docs.join(fate, same, "left_anti")
    repeated = docs.join(fate.filter("__stays"), same, "left_semi").dropDuplicates([key, text])
    return rest.unionByName(repeated)
