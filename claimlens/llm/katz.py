"""A Katz backoff language model counted, stored and applied with Spark.

n-grams that were seen keep a Good-Turing discounted probability; what the
discounts free goes to the shorter context by a backoff weight that makes every
context sum to one. Recursing from the longest context down, the log probability of
a text is a plain sum over the n-grams that occur in it: each stored n-gram adds
what it gains over backing off, and its backoff weight as the context of the next
word. That sum is what `score` computes, so no n-gram table has to fit in a task.

An n-gram is known by a 64-bit key made from the keys of its first and last n-1 words.
The longest n-grams, by far the most, are stored in blocks: a block lists the parts
its n-grams are made of once, with what is known of each, and names an n-gram by the
places of its two parts. Keys and values follow from these and are never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.words import mix, word_keys
from claimlens.storage import discard, materialize

PARTS = np.uint64(0xD6E8FEB86659FD93)  # tells the first part of an n-gram from the last
START, END = np.uint64(1), np.uint64(2)  # keys of the marks before and after a text
CHUNK_TOKENS = 1_500_000  # tokens sorted and packed at a time
BUCKET_BYTES = 48_000_000  # text whose n-grams share a bucket, roughly
DISCOUNTED = 5  # counts up to this one are discounted
FREQUENT = 1e-5  # n-grams above this share of all tokens, at most 100,000 a length, are known to every task


@dataclass(frozen=True)
class Model:
    """`shorter` holds level, gram, n and value of the n-grams below `order` words, `blocks` the longest.

    `frequent` has (keys, values, counts) by level; the rest are sums over all of training.
    """

    shorter: DataFrame
    blocks: DataFrame
    frequent: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    discounts: list[float]
    order: int
    tokens: int
    types: int
    log_unknown: float
    log_start: float
    bits: int


def padded(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one sequence with START and END around each, and the row of each token."""
    lengths = np.diff(bounds) + 2
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    firsts = np.cumsum(lengths) - lengths
    sequence = np.empty(len(rows), np.uint64)
    inside = np.ones(len(rows), bool)
    inside[firsts] = inside[firsts + lengths - 1] = False
    sequence[firsts], sequence[firsts + lengths - 1], sequence[inside] = START, END, keys
    return sequence, rows


def levels(sequence: np.ndarray, rows: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """(n, keys, [first n-1 words, last n-1 words], rows) of the n-grams for n = 1 to order.

    Who doesn't need the words may empty that list to make room.
    """
    yield 1, sequence, [], rows
    for n in range(2, order + 1):
        same = rows[1:] == rows[:-1]
        ends = [sequence[:-1][same], sequence[1:][same]]
        rows = rows[1:][same]
        sequence = mix(ends[0] * PARTS + ends[1])
        yield n, sequence, ends, rows


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, word keys, bounds) of some million tokens at a time, from batches of (id, text)."""
    ids, keys, sizes, held = [], [], [], 0
    for batch in batches:
        for first, found, bounds in word_keys(batch.column(1)):
            ids.append(batch.column(0).slice(first, len(bounds) - 1))
            keys.append(found)
            sizes.append(np.diff(bounds))
            held += len(found)
            if held >= CHUNK_TOKENS:
                parts, ids, keys, sizes, held = (ids, keys, sizes), [], [], [], 0
                del found
                yield chunk_of(*parts)
                pa.default_memory_pool().release_unused()
    if ids:
        yield chunk_of(ids, keys, sizes)


def chunk_of(ids: list[pa.Array], keys: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The parts of a chunk as one."""
    every = pa.concat_arrays(ids)
    ids.clear()
    return every, joined(keys), np.concatenate([[0], *sizes]).cumsum()


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """All parts as one array; the list is emptied, so that they aren't held twice."""
    whole = np.concatenate(parts)
    parts.clear()
    return whole


def starts_of(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)


def union(sets: Iterator[np.ndarray]) -> np.ndarray:
    """The sorted distinct keys of all sets, of which few are held at a time."""
    known, held, size = np.empty(0, np.uint64), [], 0

    def merged() -> np.ndarray:
        every = joined([known, *held])
        every.sort()
        return every[starts_of(every)]

    for keys in sets:
        held.append(keys)
        size += len(keys)
        if size > len(known):
            known, size = merged(), 0
            held.clear()
    return merged()


def pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind) if size else np.empty(0, kind)


def pack_small(values: np.ndarray) -> bytes:
    """As `pack`, with all first bytes before all second ones: those of small numbers are 0."""
    return pack(values.view(np.uint8).reshape(len(values), -1).T.ravel())


def unpack_small(data: bytes, kind: str) -> np.ndarray:
    planes = unpack(data, "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys, as their differences."""
    return pack_small(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return unpack_small(data, "<u8").cumsum(dtype=np.uint64)


def pack_repeated(values: np.ndarray) -> bytes:
    """Numbers of which many are equal: each once, in order, and the place of every one there."""
    distinct, at = np.unique(values, return_inverse=True)
    once = pack_small(distinct)
    return len(once).to_bytes(8, "little") + once + pack_small(at.astype("<u4"))


def unpack_repeated(data: bytes, kind: str) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return unpack_small(data[8:end], kind)[unpack_small(data[end:], "<u4")]


def by_bucket(sorted_keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, begin, end) for each bucket that occurs in sorted keys; a bucket is a range of keys."""
    buckets = (sorted_keys >> np.uint64(64 - bits)).astype(np.int64)
    begins = np.flatnonzero(np.diff(buckets, prepend=-1))
    return zip(buckets[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(buckets)])


def pack_block(parts: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, times: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """The parts in use, each n-gram's places of its first and last part there, and its count.

    `firsts` and `lasts` are places in `parts`, which are sorted and distinct.
    """
    used = np.zeros(len(parts), bool)
    used[firsts] = used[lasts] = True
    place = np.cumsum(used, dtype=np.uint32) - np.uint32(1)
    pairs = place[firsts].astype(np.uint64) << np.uint64(32)
    pairs |= place[lasts]
    order = np.argsort(pairs)
    pairs = pairs[order]
    counts = pack_small(times[order].astype("<i8"))
    del order
    lasts = pack_small(pairs.astype("<u4"))
    pairs >>= np.uint64(32)
    firsts = np.diff(pairs.astype("<u4"), prepend=np.uint32(0))
    return pack_sorted(parts[used]), pack_small(firsts), lasts, counts


def unpack_block(block: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    firsts = unpack_small(block["first"], "<u4").cumsum(dtype=np.uint32)
    return unpack_sorted(block["parts"]), firsts, unpack_small(block["last"], "<u4"), unpack_small(block["times"], "<i8")


def count_grams(docs: DataFrame, order: int, bits: int, min_count: int) -> DataFrame:
    """Counts of all words as rows (level, gram, n), and of longer n-grams as blocks, one for a bucket and level.

    Further rows without a gram or block say that `types` n-grams of a level were
    seen n times, which the discounts need; those under `min_count` are only there.
    """

    def packed(n: int, grams: np.ndarray, ends: list[np.ndarray]) -> list[tuple]:
        at = np.argsort(grams)
        found = grams[at]
        starts = starts_of(found)
        found, at, times = found[starts], at[starts], np.diff(starts, append=len(grams))
        del starts
        out = []
        for b, i, j in by_bucket(found, bits):
            if n == 1:
                block = pack_sorted(found[i:j]), None, None, pack_small(times[i:j].astype("<i8"))
            else:
                parts, places = np.unique(np.concatenate([words[at[i:j]] for words in ends]), return_inverse=True)
                block = pack_block(parts, places[: j - i], places[j - i :], times[i:j])
            out.append((b, n, *block))
        return out

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, bounds in chunks(batches):
            found = levels(*padded(keys, bounds), order)
            del keys, bounds
            for n, grams, ends, _ in found:
                if out := packed(n, grams, ends):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), COUNTED)], schema=COUNTED)
            del found, grams, ends, out, _  # before the next chunk is read

    def total(messages: pa.Table) -> pa.Table:
        bucket, level = messages["bucket"][0].as_py(), messages["level"][0].as_py()
        if level == 1:
            grams = np.concatenate([unpack_sorted(x.as_py()) for x in messages["parts"]])
            times = np.concatenate([unpack_small(x.as_py(), "<i8") for x in messages["times"]])
        else:
            every = union(unpack_sorted(x.as_py()) for x in messages["parts"])
            found = [], [], [], []
            for i in range(len(messages)):
                parts, firsts, lasts, times = unpack_block(messages.slice(i, 1).to_pylist()[0])
                place = np.searchsorted(every, parts).astype(np.uint32)  # half as large as the parts themselves
                grams = mix(parts[firsts] * PARTS + parts[lasts])
                for column, values in zip(found, (place[firsts], place[lasts], times.astype(np.uint32), grams)):
                    column.append(values)
            firsts, lasts, times, grams = map(joined, found)
        by_key = np.argsort(grams)
        grams = grams[by_key]
        starts = starts_of(grams)
        grams = grams[starts] if level == 1 else None  # those of longer n-grams follow from their parts
        n = np.add.reduceat(times[by_key], starts, dtype=np.int64)
        if level == 1:
            rows = {"gram": grams.view(np.int64), "n": n, "types": np.ones(len(n), np.int64)}
            return table_of(TOTALS, len(n), level=np.full(len(n), 1, np.int32), **rows)
        counts, types = np.unique(n[n <= DISCOUNTED + 1], return_counts=True)
        spread = table_of(TOTALS, len(counts), level=np.full(len(counts), level, np.int32), n=counts, types=types)
        at, n = by_key[starts][n >= min_count], n[n >= min_count]
        if not len(n):
            return spread
        firsts, lasts = firsts[at], lasts[at]
        del by_key, times, starts, at  # packing needs the room
        block = dict(zip(("parts", "first", "last", "times"), ([x] for x in pack_block(every, firsts, lasts, n))))
        return pa.concat_tables([spread, table_of(TOTALS, 1, level=[level], bucket=[bucket], size=[len(n)], **block)])

    sent = "bucket int, level int, parts binary, first binary, last binary, times binary"
    out = "level int, gram long, n long, types long, bucket int, size long, parts binary, first binary, last binary, times binary"
    return docs.mapInArrow(partial, sent).groupBy("bucket", "level").applyInArrow(total, out)


def table_of(schema: pa.Schema, size: int, /, **columns) -> pa.Table:
    """A table of `size` rows in which the columns not given are null."""
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def less(times: np.ndarray, discount: list[float]) -> np.ndarray:
    """Counts less their discounts."""
    return times * np.append(discount, 1.0)[np.minimum(times, DISCOUNTED + 1) - 1]


def with_facts(blocks: DataFrame, facts: DataFrame, work: Callable[[dict, pa.Table], pa.Table], out: str) -> DataFrame:
    """`work` on each block and the rows of `facts` (gram, n, log_p, log_backoff) about its parts, in their order."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = unpack_sorted(packed).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), bucket, np.int32)), pa.array(grams)], ["bucket", "gram"])

    def meet(block: pa.Table, about: pa.Table) -> pa.Table:
        by_key = np.argsort(about["gram"].to_numpy().view(np.uint64))
        return work(block.to_pylist()[0], about.take(by_key))

    asked = blocks.select("bucket", "parts").mapInArrow(parts, "bucket int, gram long").join(facts, "gram")
    return blocks.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(meet, out)


def discounts(seen: dict[int, int]) -> list[float]:
    """Katz's discount for each count up to DISCOUNTED, from how many n-grams have each count.

    Where these numbers are too few for the Good-Turing estimate, half an
    observation is taken off instead.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
        d = (ratio - common) / (1 - common) if common < 1 else 0.0
        found.append(d if 0 < d < 1 else (r - 0.5) / r)
    return found


def train(
    docs: DataFrame, order: int = 2, min_count: int = 1, key: str = "doc_id", text: str = "text", frequent: float = FREQUENT
) -> Model:
    """Learn from all of `docs`; null texts count as empty. `order` is 2 or more.

    Every n-gram seen is stored. With a higher `min_count`, n-grams of two words or
    more seen less often are counted but not stored: their probability goes to the
    shorter context, as in any backoff model with cut-offs. All words that were never
    seen share one probability. `frequent` only decides how values reach the texts.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(max(1.0, size / BUCKET_BYTES)))))
    counts = materialize(count_grams(texts, order, bits, min_count), "ngram-counts")
    seen = counts.filter((F.col("n") <= DISCOUNTED + 1) & F.coalesce(F.col("gram") != int(START), F.lit(True)))
    spread: dict[int, dict[int, int]] = {}
    for r in seen.groupBy("level", "n").agg(F.sum("types").alias("types")).collect():
        spread.setdefault(r["level"], {})[r["n"]] = r["types"]
    discount = {level: discounts(spread.get(level, {})) for level in range(1, order + 1)}

    words = counts.filter(F.col("level") == 1).select("gram", "n")
    table = F.array(*map(F.lit, discount[1]))
    left = F.col("n") * F.when(F.col("n") <= DISCOUNTED, F.get(table, F.col("n").cast("int") - 1)).otherwise(1.0)
    real = words.filter(F.col("gram") != int(START))
    tokens, types, mass = real.agg(F.sum("n"), F.count(F.lit(1)), F.sum(left)).first()
    tokens, types, mass = tokens or 0, types or 0, mass or 0.0
    log_unknown = float(np.log10((tokens + 1 - mass) / (tokens + 1)))
    # one observation more than there were, so that something is always left for unseen words
    log_p = F.when(F.col("gram") != int(START), F.log10(left / (tokens + 1)))
    known = words.select("gram", "n", log_p.alias("log_p"), F.coalesce(log_p, F.lit(0.0)).alias("gain"))

    shorter, used = [], [counts]
    for level in range(2, order + 1):
        blocks = counts.filter((F.col("level") == level) & F.col("parts").isNotNull()).drop("level", "gram", "n", "types")
        least = tokens * frequent if level == order else 0

        def weigh(block: dict, about: pa.Table, discount: list[float] = discount[level]) -> pa.Table:
            """What the stored n-grams after each context take, by their own and by the shorter probabilities."""
            parts, firsts, lasts, times = unpack_block(block)
            n, log_p = about["n"].to_numpy(), about["log_p"].to_numpy()
            contexts = np.unique(firsts)
            taken = np.bincount(firsts, less(times, discount) / (n[firsts] + 1))[contexts]
            free = np.bincount(firsts, 10.0 ** log_p[lasts])[contexts]
            return pa.table({"gram": parts[contexts].view(np.int64), "taken": taken, "free": free})

        def fill(block: dict, about: pa.Table, discount: list[float] = discount[level], least: float = least) -> pa.Table:
            """The block with what each part adds as the first and as the last one, and n-grams above `least` as rows."""
            parts, firsts, lasts, times = unpack_block(block)
            before = -np.log10(about["n"].to_numpy() + 1)
            backoff, after = about["log_backoff"].to_numpy(), -np.nan_to_num(about["log_p"].to_numpy())
            at = np.flatnonzero(times > least)
            log_p = np.log10(less(times[at], discount)) + before[firsts[at]]
            rows = {
                "gram": mix(parts[firsts[at]] * PARTS + parts[lasts[at]]).view(np.int64),
                "n": times[at],
                "log_p": log_p,
                "gain": log_p - backoff[firsts[at]] + after[lasts[at]],
            }
            block |= {"before": pack_repeated(before - backoff), "after": pack_repeated(after)}
            return pa.concat_tables([table_of(FILLED, len(at), **rows), table_of(FILLED, 1, **{k: [v] for k, v in block.items()})])

        sums = with_facts(blocks, known.withColumn("log_backoff", F.lit(0.0)), weigh, "gram long, taken double, free double")
        backoff = sums.groupBy("gram").agg(F.log10((1 - F.sum("taken")) / (1 - F.sum("free"))).alias("log_backoff"))
        facts = materialize(known.join(backoff, "gram", "left").fillna(0.0, ["log_backoff"]), "ngram-backoff")
        shorter.append(facts.select(F.lit(level - 1).alias("level"), "gram", "n", (F.col("gain") + F.col("log_backoff")).alias("value")))
        filled = materialize(
            with_facts(
                blocks,
                facts.drop("gain"),
                fill,
                "gram long, n long, log_p double, gain double, bucket int, size long, "
                "parts binary, first binary, last binary, times binary, before binary, after binary",
            ),
            "ngram-blocks",
        )
        known = filled.filter(F.col("gram").isNotNull()).select("gram", "n", "log_p", "gain")
        if level < order:
            used.append(filled)
    if order > 2:  # the tables of each length were made from those of the length before
        shorter = [materialize(reduce(DataFrame.unionByName, shorter), "ngram-values")]
    discard(*used)

    everywhere = {}
    best = shorter[0].filter(F.col("n") > tokens * frequent).unionByName(
        known.select(F.lit(order).alias("level"), "gram", "n", F.col("gain").alias("value"))
    )
    rows = best.toPandas()
    for level in range(1, order + 1):
        own = rows[rows["level"] == level]
        keys = own["gram"].to_numpy(np.int64).view(np.uint64)
        by_key = np.argsort(keys)
        everywhere[level] = keys[by_key], own["value"].to_numpy(float)[by_key], own["n"].to_numpy(np.int64)[by_key]
    first = shorter[0].filter((F.col("level") == 1) & (F.col("gram") == int(START))).first()
    blocks = filled.filter(F.col("parts").isNotNull()).drop("gram", "n", "log_p", "gain")
    log_start = first["value"] if first else 0.0
    return Model(shorter[0], blocks, everywhere, discount[order], order, tokens, types, log_unknown, log_start, bits)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_tokens, n_known, base_score and score for every row.

    A text's tokens are its words and one end. `score` is the model's log10
    probability; `base_score` that of single words with a tenth added to each count.
    Null texts count as empty; rows may repeat a key or lack one.

    Frequent n-grams are looked up where the text is. Each chunk of documents sends
    the others to the buckets that hold their values, and gets back one sum for each
    document and bucket.
    """
    bits, order, frequent, discount = model.bits, model.order, model.frequent, model.discounts
    scale = model.tokens + 0.1 * (model.types + 1)
    log_unknown, log_start = model.log_unknown, model.log_start

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (ids, keys, bounds) in enumerate(chunks(batches)):
            chunk, size = task + number, len(ids)
            sums = {"id": ids, "every": np.diff(bounds) + 1}
            found = levels(*padded(keys, bounds), order)
            del keys, bounds
            for n, grams, ends, rows in found:
                if n == order:
                    ends.clear()
                if n == 1:
                    grams, rows = grams[grams != START], rows[grams != START]
                known, value, count = frequent[n]
                at = np.minimum(np.searchsorted(known, grams), max(0, len(known) - 1))
                hit = known[at] == grams if len(known) else np.zeros(len(grams), bool)
                at, near = at[hit], rows[hit]
                if n == 1:
                    sums["seen"] = np.bincount(near, minlength=size)
                    sums["base"] = np.bincount(near, np.log10((count[at] + 0.1) / scale), size)
                    sums["sums"] = np.full(size, log_start)
                sums["sums"] += np.bincount(near, value[at], size)
                grams, rows = grams[~hit], rows[~hit]
                del at, hit, near
                by_key = np.argsort(grams)
                grams, rows = grams[by_key], rows[by_key].astype("<u4")
                del by_key
                out = []
                for b, i, j in by_bucket(grams, bits):
                    starts = starts_of(grams[i:j])
                    runs = np.diff(np.append(starts, j - i)).astype("<u4")
                    out.append((chunk, b, n, size, pack_sorted(grams[i:j][starts]), pack_small(runs), pack_small(rows[i:j]), None))
                if n == order:  # what is known here travels with a bucket that only carries it
                    own = pa.record_batch(sums)
                    packed = pa.ipc.new_stream(sink := pa.BufferOutputStream(), own.schema)
                    packed.write_batch(own)
                    packed.close()
                    out.append((chunk, 2**bits + number % 2**bits, 0, size, None, None, None, sink.getvalue().to_pybytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), ASKED)], schema=ASKED)
            del ids, found, grams, rows, out  # before the next chunk is read

    def pack_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level = batch.column(0).to_numpy()
            keys = batch.column(1).to_numpy().view(np.uint64)
            n, value = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            out = []
            for at_level in np.unique(level):
                by_key = np.flatnonzero(level == at_level)
                by_key = by_key[np.argsort(keys[by_key])]
                for b, i, j in by_bucket(keys[by_key], bits):
                    at = by_key[i:j]
                    out.append((b, at_level, pack_sorted(keys[at]), pack_small(n[at]), pack_small(value[at])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), VALUES)], schema=VALUES)

    def open_values(stored: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, values and counts of a packed row or a block; only the counts of words are asked for."""
        if stored["grams"]:
            return unpack_sorted(stored["grams"]), unpack_small(stored["value"], "<f8"), unpack_small(stored["n"], "<i8")
        parts, firsts, lasts, times = unpack_block(stored)
        before, after = unpack_repeated(stored["before"], "<f8"), unpack_repeated(stored["after"], "<f8")
        value = np.log10(less(times, discount)) + before[firsts] + after[lasts]
        del before, after, times
        return mix(parts[firsts] * PARTS + parts[lasts]), value, np.empty(0, np.int64)

    def answer(messages: pa.Table, values: pa.Table) -> pa.Table:
        tables = {}
        for n in set(values["level"].to_pylist()):
            found = [open_values(x) for x in values.filter(pc.equal(values["level"], n)).to_pylist()]
            grams, value, count = (joined(list(column)) for column in zip(*found))
            del found
            by_key = np.argsort(grams)
            tables[n] = grams[by_key], value[by_key], count[by_key] if n == 1 else count
            del grams, value, count, by_key
        none = np.empty(0, np.uint64), np.empty(0), np.empty(0, np.int64)
        out = []
        chunk_at, level_at = messages["chunk"].to_pylist(), messages["level"].to_pylist()
        in_order = sorted(range(len(messages)), key=lambda i: (chunk_at[i], level_at[i]))
        for chunk, places in groupby(in_order, chunk_at.__getitem__):  # one answer, whatever the lengths asked for
            sums = None
            for i in places:
                size, keys, runs, rows, names = (messages[c][i].as_py() for c in ("size", "grams", "runs", "rows", "names"))
                if names is not None:
                    out.append((chunk, size, None, None, None, None, names))
                    continue
                if sums is None:
                    sums, base, seen, touched = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size, bool)
                known, value, n = tables.get(level_at[i], none)
                wanted, runs, rows = unpack_sorted(keys), unpack_small(runs, "<u4"), unpack_small(rows, "<u4")
                at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
                found = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
                gain = np.where(found, value[at] if len(known) else 0.0, log_unknown if level_at[i] == 1 else 0.0)
                sums += np.bincount(rows, np.repeat(gain, runs), size)
                touched[rows] = True
                if level_at[i] == 1:
                    count = np.where(found, n[at] if len(known) else 0, 0)
                    base += np.bincount(rows, np.repeat(np.log10((count + 0.1) / scale), runs), size)
                    seen += np.bincount(rows, np.repeat(found, runs), size)
            if sums is not None:  # only the documents that sent something get an answer
                parts = np.flatnonzero(touched).astype("<u4"), sums[touched], base[touched], seen[touched].astype("<i8")
                out.append((chunk, size, *map(pack_small, parts), None))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), ANSWERED)] if out else [[]] * len(ANSWERED), schema=ANSWERED)

    def add_up(answers: pa.Table) -> pa.Table:
        own = pa.ipc.open_stream(next(x for x in answers["names"].to_pylist() if x)).read_all()
        kinds = {"sums": "<f8", "base": "<f8", "seen": "<i8"}
        sums = {column: own[column].to_numpy().astype(kind) for column, kind in kinds.items()}
        # sorted, so that sums are added in one order whatever arrived first
        for part in sorted((x for x in answers.to_pylist() if x["rows"]), key=lambda x: (x["rows"], x["sums"])):
            rows = unpack_small(part["rows"], "<u4")
            for column, kind in kinds.items():
                if part[column]:
                    sums[column][rows] += unpack_small(part[column], kind)
        return pa.table(
            {"id": own["id"], "n_tokens": own["every"], "n_known": sums["seen"], "base_score": sums["base"], "score": sums["sums"]}
        )

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = texts.mapInArrow(ask, "chunk long, bucket int, level int, size int, grams binary, runs binary, rows binary, names binary")
    values = model.shorter.select("level", "gram", "n", "value").mapInArrow(
        pack_values, "bucket int, level int, grams binary, n binary, value binary"
    )
    values = values.unionByName(model.blocks.withColumn("level", F.lit(order)), allowMissingColumns=True)
    answers = (
        asked.groupBy("bucket")
        .cogroup(values.groupBy("bucket"))
        .applyInArrow(answer, "chunk long, size int, rows binary, sums binary, base binary, seen binary, names binary")
    )
    return (
        answers.groupBy("chunk")
        .applyInArrow(add_up, "id long, n_tokens long, n_known long, base_score double, score double")
        .withColumnRenamed("id", key)
    )


BLOCK = [(c, pa.binary()) for c in ("parts", "first", "last", "times")]
COUNTED = pa.schema([("bucket", pa.int32()), ("level", pa.int32()), *BLOCK])
TOTALS = pa.schema(
    [("level", pa.int32()), ("gram", pa.int64()), ("n", pa.int64()), ("types", pa.int64()), ("bucket", pa.int32()), ("size", pa.int64()), *BLOCK]
)
FILLED = pa.schema(
    [("gram", pa.int64()), ("n", pa.int64()), ("log_p", pa.float64()), ("gain", pa.float64()), ("bucket", pa.int32()), ("size", pa.int64())]
    + [*BLOCK, ("before", pa.binary()), ("after", pa.binary())]
)
ASKED = pa.schema(
    [("chunk", pa.int64()), ("bucket", pa.int32()), ("level", pa.int32()), ("size", pa.int32())]
    + [(c, pa.binary()) for c in ("grams", "runs", "rows", "names")]
)
VALUES = pa.schema([("bucket", pa.int32()), ("level", pa.int32())] + [(c, pa.binary()) for c in ("grams", "n", "value")])
ANSWERED = pa.schema([("chunk", pa.int64()), ("size", pa.int32())] + [(c, pa.binary()) for c in ("rows", "sums", "base", "seen", "names")])


def score_held_out(docs: DataFrame, order: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on nine tenths of the documents, by checksum of the key, and score all of them.

    held_out marks the tenth that the model hasn't seen; train_tokens is the number of
    tokens it learned from. Rows without a key are held out.
    """
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    model = train(docs.filter(~held_out), order, key=key, text=text)
    return score(docs, model, key, text).select(
        key,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
