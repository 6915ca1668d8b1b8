"""Hard negatives: vectors of another label that score just under an anchor's positives.

An inverted multi-index cuts every vector in two halves and gives each half the
nearest entry of its own codebook; the two entries name the vector's cell. The inner
product with a query can't exceed the sum of what both halves reach at most: the
product with the entry, plus the query's length times the largest distance from the
entry. A heap visits cells from the highest such bound down and stops once no further
cell can change the answer, so the result is that of comparing everything.

Cells are kept in blocks of similar size. A sample shows how high a query's answers
score at least, and the query goes only to blocks whose bounds reach that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.neighbours import matrix
from claimlens.storage import materialize

SAMPLE = 5_000  # vectors that codebooks and first bounds are taken from
ENTRIES = 32  # of the codebook of each half, at most
BLOCK_ROWS = 10_000  # vectors that are searched in one task
VISIT = 512  # vectors compared between looks at the stopping rule
REQUEST = "anchor long, label long, v array<double>, dim int, tops array<double>, least array<double>"

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]


def codebook(rows: np.ndarray, seed: int = 0, rounds: int = 8) -> np.ndarray:
    """Centres of the rows by k-means."""
    random = np.random.default_rng(seed)
    size = max(1, min(ENTRIES, int((len(rows) / 16) ** 0.5)))
    centres = rows[random.choice(len(rows), size, replace=False)]
    for _ in range(rounds):
        own = nearest(rows, centres)[0]
        centres = np.array([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the distance to it."""
    own = ((centres * centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
    return own, np.sqrt(((rows - centres[own]) ** 2).sum(axis=1))


def halves(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, 2, axis=-1)


def reaches(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """(queries, entries): the most that a half can add to the inner product, rounding included."""
    length = np.sqrt((queries * queries).sum(axis=1))[:, None]
    farthest = np.sqrt((centres * centres).sum(axis=1)) + radii
    return queries @ centres.T + length * radii + 1e-9 * length * farthest


class Block:
    """Vectors of some cells, in order of their cells."""

    def __init__(self, table: pa.Table, books: tuple[np.ndarray, np.ndarray]):
        first, second = table["first"].to_numpy(), table["second"].to_numpy()
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        self.ids, self.labels = table["id"].to_numpy()[order], table["label"].to_numpy()[order]
        self.rows = matrix(table["v"])[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0)])
        stops = np.r_[starts[1:], len(order)]
        spans = zip(starts.tolist(), stops.tolist())
        self.cells = dict(zip(zip(first[starts].tolist(), second[starts].tolist()), spans))
        self.entries = []
        for book, codes, radii in zip(books, (first, second), ("first_radius", "second_radius")):
            used, at = np.unique(codes, return_inverse=True)
            widest = np.zeros(len(used))
            np.maximum.at(widest, at, table[radii].to_numpy()[order])
            self.entries.append((used, book[used], widest))

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[tuple[float, int, int]]]:
        """For each query, the cells from the highest bound down: (bound, first row, row after the last)."""
        tops = [reaches(q, centres, widest) for q, (_, centres, widest) in zip(halves(queries), self.entries)]
        for one, two in zip(*tops):
            yield self.descend(one, two)

    def descend(self, one: np.ndarray, two: np.ndarray) -> Iterator[tuple[float, int, int]]:
        rows, columns = np.argsort(-one), np.argsort(-two)
        a, b = one[rows].tolist(), two[columns].tolist()
        rows, columns = self.entries[0][0][rows].tolist(), self.entries[1][0][columns].tolist()
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):  # so that each pair is reached one way only
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            if found := self.cells.get((rows[i], columns[j])):
                yield -bound, *found


def best_in_windows(
    block: Block, visits: Iterator[tuple[float, int, int]], query: np.ndarray, allowed: np.ndarray, tops: list[float], least: list[float], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, from least to top, the k best allowed rows: (ids, scores), best first."""
    found = [(np.empty(0, np.int64), np.empty(0)) for _ in tops]
    needed, waiting, size = min(least), [], 0

    def compare() -> float:
        at = np.concatenate([np.arange(*span) for span in waiting])
        at = at[allowed[at]]
        scores = block.rows[at] @ query
        for w, (top, low) in enumerate(zip(tops, least)):
            inside = (scores <= top) & (scores >= low)
            if inside.any():
                ids, all_scores = np.r_[found[w][0], block.ids[at[inside]]], np.r_[found[w][1], scores[inside]]
                order = np.lexsort((ids, -all_scores))[:k]
                found[w] = ids[order], all_scores[order]
        return min(max(low, f[1][-1]) if len(f[1]) == k else low for low, f in zip(least, found))

    for bound, start, stop in visits:
        if bound < needed:
            break
        waiting.append((start, stop))
        size += stop - start
        if size >= VISIT:
            needed, waiting, size = compare(), [], 0
    if waiting:
        compare()
    return found


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components are multiplied by `scale` and rounded down, and scores are inner
    products of these whole numbers (exact below 2**53); higher scores come first, ties
    go to the smaller key. An anchor's positives are the best other vectors of its
    label. For each, the best vectors of other labels are returned whose score lies
    between `low` and `high` percent of the positive's; `rank` counts them from 1.

    Labels are whole numbers. Rows whose key, label or vector is null, or whose vector
    holds a null or a non-finite component, take no part; vectors of different lengths
    are never compared; of rows that repeat a key the smallest counts. An anchor without
    positives, and a positive without negatives, gives no rows, and so do empty tables.
    """
    most = max(positives + 1, negatives)
    indexed = usable(vectors, scale, key, label, vector)
    # of copies with one label only the first few can be in an answer: all score the same
    alike = Window.partitionBy("dim", "label", "v").orderBy("id")
    indexed = indexed.withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= most).drop("copy")
    indexed = materialize(indexed, "labelled-vectors")
    sample = indexed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    books: Codebooks = {}
    known: dict[int, tuple[np.ndarray, ...]] = {}
    for dim in set(sample["dim"].to_pylist()):
        own = sample.filter(pa.compute.equal(sample["dim"], dim))
        known[dim] = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["v"])
        books[dim] = tuple(codebook(half) for half in halves(known[dim][2]))
    placed, cells = blocks_of(indexed, books)

    def search(requests: DataFrame, same: bool, k: int) -> DataFrame:
        """The k best rows of each request's windows: anchor, window, id, score."""
        routed = requests.mapInArrow(router(known, books, cells, same, k), REQUEST + ", block int")
        found = (
            placed.groupBy("block")
            .cogroup(routed.groupBy("block"))
            .applyInArrow(searcher(books, same, k), "anchor long, window int, id long, score double")
        )
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    asked = usable(anchors, scale, key, label, vector).withColumnRenamed("id", "anchor")
    everything = asked.select(
        "anchor", "label", "v", "dim", F.array(F.lit(float("inf"))).alias("tops"), F.array(F.lit(float("-inf"))).alias("least")
    )
    chosen = materialize(search(everything, True, positives).select("anchor", "id", "score"), "positives")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))
    windows = chosen.groupBy("anchor").agg(ordered.alias("p"))
    score = F.transform("p", lambda p: -p["below"])
    between = asked.join(windows, "anchor").select(
        "anchor", "label", "v", "dim",
        F.transform(score, lambda s: F.floor(s * high / 100).cast("double")).alias("tops"),
        F.transform(score, lambda s: F.ceil(s * low / 100).cast("double")).alias("least"),
    )
    mined = search(between, False, negatives)
    return mined.join(windows, "anchor").select(
        F.col("anchor").alias("anchor_id"),
        F.col("p")[F.col("window")]["id"].alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        (-F.col("p")[F.col("window")]["below"]).cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


def usable(rows: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """id, label, v (whole numbers as doubles) and dim of the rows that take part."""
    parts = F.col(vector).cast("array<double>")
    good = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * scale).cast("double"))
    return (
        rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("v"), good.alias("good"))
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("good") & (F.size("v") > 0))
        .groupBy("id")
        .agg(F.min(F.struct("label", "v")).alias("r"))
        .select("id", "r.*", F.size("r.v").alias("dim"))
    )


def blocks_of(indexed: DataFrame, books: Codebooks) -> tuple[DataFrame, list[tuple]]:
    """The rows with their cell and block, and for each cell its entries, radii and blocks.

    The number of cells is bounded by the codebooks, so their list fits on the driver.
    """
    codes = "dim int, first int, second int, first_radius double, second_radius double"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in set(batch["dim"].to_pylist()):
                part = batch.filter(pa.compute.equal(batch["dim"], dim))
                rows = matrix(pa.chunked_array([part["v"]]))
                (first, one), (second, two) = (nearest(*x) for x in zip(halves(rows), entries(books, dim)))
                added = [pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(one), pa.array(two)]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("id", "label", "v", "dim")), *added],
                    names=["id", "label", "v", "dim", "first", "second", "first_radius", "second_radius"],
                )

    coded = materialize(indexed.mapInArrow(assign, f"id long, label long, v array<double>, {codes}"), "vector-cells")
    counted = coded.groupBy("dim", "first", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("first_radius").alias("one"), F.max("second_radius").alias("two")
    )
    cells, block, filled, of = [], 0, 0, None
    for dim, first, second, n, one, two in sorted(map(tuple, counted.collect())):
        if filled and (filled + n > BLOCK_ROWS or dim != of):
            block, filled = block + 1, 0
        parts = -(-n // BLOCK_ROWS)  # a large cell has several blocks of its own
        cells.append((dim, first, second, one, two, block, parts))
        block, filled, of = (block + parts, 0, dim) if parts > 1 else (block, filled + n, dim)
    schema = "dim int, first int, second int, one double, two double, start int, parts int"
    where = coded.sparkSession.createDataFrame(cells, schema).drop("one", "two")
    placed = coded.join(F.broadcast(where), ["dim", "first", "second"])
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return placed.withColumn("block", F.col("start") + part).drop("start", "parts"), cells


def entries(books: Codebooks, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks for vectors of this length; one entry at the origin if the sample had none."""
    return books.get(dim) or tuple(np.zeros((1, len(h))) for h in halves(np.zeros(dim)))


def router(known: dict, books: Codebooks, cells: list[tuple], same: bool, k: int) -> Callable:
    """Sends each request to the blocks that can hold an answer, with what the sample says of its score."""
    by_dim = {d: [np.array(x) for x in zip(*(c[1:] for c in cells if c[0] == d))] for d in {c[0] for c in cells}}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch[n].to_pylist() for n in ("anchor", "label", "dim", "tops", "least")}
            at, blocks, floors = [], [], []
            for i, (anchor, label, dim, tops, least) in enumerate(zip(*columns.values())):
                if dim not in by_dim:
                    continue
                first, second, one, two, start, parts = by_dim[dim]
                query = np.asarray(batch["v"][i].values)
                if dim in known:
                    ids, labels, rows = known[dim]
                    scores = (rows @ query)[((labels == label) == same) & (ids != anchor)]
                    for w, (top, low) in enumerate(zip(tops, least)):
                        inside = scores[(scores <= top) & (scores >= low)]
                        if len(inside) >= k:
                            least[w] = float(np.partition(inside, len(inside) - k)[len(inside) - k])
                least[:] = [low if low <= top else float("inf") for top, low in zip(tops, least)]
                own, other = halves(query[None])
                books_of = entries(books, dim)
                bound = sum(
                    (q @ book[code].T)[0] + np.linalg.norm(q) * (radius + 1e-9 * (np.linalg.norm(book[code], axis=1) + radius))
                    for q, book, code, radius in zip((own, other), books_of, (first, second), (one, two))
                )
                reached = bound >= min(least)
                for b in {s + p for s, n in zip(start[reached].tolist(), parts[reached].tolist()) for p in range(n)}:
                    at.append(i)
                    blocks.append(b)
                    floors.append(least)
            sent = batch.take(pa.array(at, pa.int64()))
            names = ["anchor", "label", "v", "dim", "tops"]
            arrays = [*(sent[n] for n in names), pa.array(floors, pa.list_(pa.float64())), pa.array(blocks, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, "least", "block"])

    return route


def searcher(books: Codebooks, same: bool, k: int) -> Callable:
    """Answers the requests that came to a block."""

    def search(data: pa.Table, requests: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor": [], "window": [], "id": [], "score": []}
        if len(data) and len(requests):
            block = Block(data, entries(books, data["dim"][0].as_py()))
            queries = matrix(requests["v"])
            asked = zip(*(requests[n].to_pylist() for n in ("anchor", "label", "tops", "least")))
            for query, visits, (anchor, label, tops, least) in zip(queries, block.visits(queries), asked):
                allowed = ((block.labels == label) == same) & (block.ids != anchor)
                for w, (ids, scores) in enumerate(best_in_windows(block, visits, query, allowed, tops, least, k)):
                    out["anchor"] += [anchor] * len(ids)
                    out["window"] += [w] * len(ids)
                    out["id"] += ids.tolist()
                    out["score"] += scores.tolist()
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        return pa.table(out, pa.schema(list(zip(out, types))))

    return search
