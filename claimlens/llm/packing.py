"""Packing tokenized documents into training sequences of a fixed length.

Documents are shuffled at random and packed in groups of some megabytes of text. A
document longer than a sequence is cut into full sequences and a rest. Within a group
the longest piece comes first, and each goes into the first sequence that has room for
it; a tournament tree over the free room of all sequences finds that one in a few steps.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from claimlens.llm import bpe

TASK_BYTES = 64_000_000  # text that one task packs at most, but for chance and very long documents
GROUP_CHARS = 4_000_000  # text encoded and packed at a time
CACHED_CHUNKS = 600_000  # encoded chunks that a Python worker remembers
BETWEEN = b"\xff" * 4  # stands between the ids of two chunks; never an id, nor part of two


class Encoder:
    """Ids by the tokenizers library; where white space doesn't matter, each distinct word is encoded once."""

    def __init__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        spec = json.loads(source)
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.by_word = bool(spec["model"].get("end_of_word_suffix"))
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {" ": BETWEEN}
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closes[[i for t, i in vocabulary.items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
            self.pattern = regex.compile(f"{bpe.Codec.split_pattern(spec)}| ")
            self.newer = frozenset(map(chr, bpe.newer_letters()))

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks. Their new pieces go through the library as one text; word ends tell them apart."""
        text = " ".join(chunks)
        find = self.pattern.findall if self.newer.isdisjoint(text) else partial(bpe.split_pieces, self.pattern)
        split = find(text)  # with the spaces between chunks
        new = list(set(filterfalse(self.pieces.__contains__, split)))
        if new:
            ids = np.frombuffer(self.whole(" ".join(new)), np.uint32)
            stops = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.pieces.update(zip(new, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=True))
        self.chunks.update(zip(chunks, b"".join(map(self.pieces.__getitem__, split)).split(BETWEEN), strict=True))
        for long in [p for p in new if len(p) > bpe.LONGEST_CACHED]:  # these would fill the memory
            del self.pieces[long]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        if not self.by_word:
            return list(map(self.whole, texts))
        split = [None if any(s in t for s in self.special) else bpe.plain_chunks(t) for t in texts]
        every = list(chain.from_iterable(filter(None, split)))
        found = list(map(self.chunks.get, every))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        new = list({every[i] for i in unknown})
        if new:
            self.learn(new)
        for i in unknown:
            found[i] = self.chunks[every[i]]
        if len(self.chunks) > CACHED_CHUNKS:  # frequent chunks are among the last ones
            self.chunks = dict(zip(every, found))
            self.pieces = {" ": BETWEEN}
        for long in [c for c in new if len(c) > bpe.LONGEST_CACHED]:
            del self.chunks[long]
        rest = iter(found)
        return [self.whole(t) if c is None else b"".join(islice(rest, len(c))) for t, c in zip(texts, split)]


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """One encoder a Python worker, kept between tasks."""
    return Encoder(source)


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size: the first that has room for it.

    Each node of the tree holds the most room of any bin below it, so the first
    fitting bin is found from the root by going left wherever the size fits.
    """
    bins = 2 * sum(sizes) // capacity + 2  # at most one bin stays half empty
    leaves = 1 << (bins - 1).bit_length()
    room, placed = [capacity] * (2 * leaves), []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        placed.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 4096,
    end: int = 2,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """One row per piece: the key, start, length, doc_tokens, ids, sequence_id and offset.

    A document's tokens are the ids that the tokenizers library gives its whole
    text without added special tokens, then `end`. Every token lies in exactly one
    piece, every piece in one sequence of at most `length` tokens; `start` counts the
    document's tokens before it, `offset` those of its sequence. `ids` holds unsigned
    little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    `tokenizer` is the path of a tokenizers JSON file, by default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names. Null and empty texts are documents of one
    token. Rows that repeat a key or a text are packed as documents of their own, an
    empty table gives an empty result, and other columns are left out.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    given = docs.select(
        F.col(key),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("chance"),
    )
    size = int(given.agg(F.sum(F.octet_length("text"))).head()[0] or 0)
    tasks = max(size // TASK_BYTES, min(size // GROUP_CHARS, docs.sparkSession.sparkContext.defaultParallelism)) + 1
    # the order within a task is fixed too, so that a task that runs again gives the same sequences
    shuffled = given.repartition(tasks, "chance").sortWithinPartitions("chance").drop("chance")
    numbers = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    out = T.StructType([given.schema.fields[0], *T.StructType.fromDDL(numbers)])
    stop = array("I", [end]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sequence = encoder(source.value), TaskContext.get().partitionId() << 32
        gc.freeze()  # the encoder's tables hold no cycles, so the collector needn't walk them
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                pieces = []  # document, start, ids, tokens of the document
                for at, ids in enumerate(own.encode(texts), first):
                    ids += stop
                    pieces += [(at, i // 4, ids[i : i + 4 * length], len(ids) // 4) for i in range(0, len(ids), 4 * length)]
                pieces.sort(key=lambda p: -len(p[2]))
                of, starts, ids, whole = zip(*pieces)
                lengths = [len(i) // 4 for i in ids]
                bins, filled, offsets = first_fit(lengths, length), Counter(), []
                for own_bin, added in zip(bins, lengths):
                    offsets.append(filled[own_bin])
                    filled[own_bin] += added
                sequences = np.array(bins, np.int64) + sequence
                sequence += max(bins) + 1
                columns = [starts, lengths, whole, pa.array(ids, pa.binary()), sequences, offsets]
                columns = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *columns], names=out.names)

    return shuffled.mapInArrow(pack, out)


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of about GROUP_CHARS together, with the number of the first one."""
    first, found, size = 0, [], 0
    for i, text in enumerate(texts):
        found.append(text.as_py())
        size += len(found[-1])
        if size >= GROUP_CHARS or i + 1 == len(texts):
            yield first, found
            first, found, size = i + 1, [], 0
