"""Exact byte-pair encoding by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a word one last token. It is the token
that ends there and is compatible with the last token of the prefix before it: two
tokens are compatible when merging their joined text would leave exactly those two.
Storing that token for each prefix and following it back gives the word's ids,
without replaying the merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_END = "\n"  # stands for the suffix of tokens that end a word; never a byte's letter
CACHED_WORDS = 700_000  # encoded words a Python worker remembers before it starts again
LONGEST_CACHED = 200  # characters of a chunk whose ids are remembered
CONTROLS = regex.compile(r"[\x1c-\x1f]")
ENTIRE_BATCH = 16_000_000  # bytes of text turned into output at a time


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [chr(moved.get(b, b)) for b in range(256)]


def plain_chunks(text: str) -> list[str]:
    """The runs of a text between white space, normalised and in lower case."""
    plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma
    # str.split also splits at four control characters that aren't white space here
    return list(filter(None, regex.split(r"\s+", plain))) if CONTROLS.search(plain) else plain.split()


@lru_cache(maxsize=1)
def newer_letters() -> dict[int, str]:
    """Letters and digits of newer Unicode versions, which the tokenizers library takes for symbols."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return {ord(c): "\ufdd0" for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}


def split_pieces(pattern: regex.Pattern, chunk: str) -> list[str]:
    """The pieces of a chunk that are encoded on their own."""
    shown = chunk if chunk.isascii() else chunk.translate(newer_letters())
    if shown == chunk:
        return pattern.findall(chunk)
    return [chunk[m.start() : m.end()] for m in pattern.finditer(shown)]


class Chunks(dict):
    """Encoded chunks of text without white space, made when first asked for; long ones aren't kept."""

    def __init__(self, encode: Callable[[str], tuple[bytes, bytes]]):
        self.encode = encode

    def __missing__(self, chunk: str) -> tuple[bytes, bytes]:
        found = self.encode(chunk)
        if len(chunk) <= LONGEST_CACHED:
            self[chunk] = found
        return found


class Codec:
    """Encoder and decoder for a `tokenizers` JSON file with byte-level BPE and a word-end suffix."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in reversed(pairs)}
        self.made = {t: self.rank[p] for t, p in self.parts.items()}
        self.letters = byte_letters()
        self.compatible: dict[tuple[int, int], bool] = {}
        # tokens that merging never leaves whole can't be the last token of anything
        reached = {t for t in self.ids.values() if t not in self.parts}
        for token in sorted(self.parts, key=self.made.__getitem__):
            a, b = self.parts[token]
            if a in reached and b in reached and self.stay_apart(a, b, self.made[token]):
                reached.add(token)
        self.matches = ahocorasick.Automaton()
        for name, token in self.ids.items():
            if token in reached:
                inside = name.removesuffix(self.end) if self.end else name
                shown = inside + WORD_END if inside != name else inside
                self.matches.add_word(shown, (token, len(shown)))
        self.matches.make_automaton()
        self.length = {i: len(t.removesuffix(self.end)) + t.endswith(self.end) if self.end else len(t) for t, i in self.ids.items()}
        self.pattern = regex.compile(self.split_pattern(spec))
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.chunks = Chunks(self.encode_chunk)

    @staticmethod
    def split_pattern(spec: dict) -> str:
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")

    def stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether merges ranked under `before` leave left and right as they are, side by side.

        Both tokens are taken apart, latest merge first. At each step the two
        pieces that touch may have a merge of their own; it would have come first
        if it ranks under the merges that built the pieces up again.
        """
        limit = before
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            of_left, of_right = self.made.get(left, -1), self.made.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            # equal ranks can only be the same token twice; the left one merges first
            if of_left > of_right:
                limit, left = of_left, self.parts[left][1]
            else:
                limit, right = of_right + (of_left != of_right or 1), self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece of text that has no split inside."""
        plain = word.isascii() and word.isprintable()  # these stand for themselves
        text = word if plain else "".join([self.letters[b] for b in word.encode()])
        if self.end:
            text += WORD_END
        n, apart, merges = len(text), self.compatible, len(self.rank)
        last = [-1] * (n + 1)
        for stop, (token, length) in self.matches.iter(text):  # longest first at each place
            stop += 1
            if last[stop] >= 0:
                continue
            before = last[stop - length]
            if length < stop:
                fits = apart.get((before, token))
                if fits is None:
                    fits = apart[before, token] = self.stay_apart(before, token, merges)
                if not fits:
                    continue
            last[stop] = token
        ids, at = [], n
        while at:
            ids.append(last[at])
            at -= self.length[last[at]]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> tuple[bytes, bytes]:
        """Packed ids and joined token texts of a chunk without white space."""
        ids = [i for piece in split_pieces(self.pattern, chunk) for i in self.encode_word(piece)]
        return array("I", ids).tobytes(), " ".join([self.names[i] for i in ids]).encode()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The text's ids as little-endian 32-bit integers, and the text they decode to."""
        pieces = [text]
        if any(name in text for name in self.special):
            pieces = self.special_pattern.split(text)
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
            self.compatible.clear()
        found: list[tuple[bytes, bytes]] = []
        for piece in pieces:
            if len(pieces) > 1 and piece in self.special:
                found.append((array("I", [self.special[piece]]).tobytes(), piece.encode()))
                continue
            found += map(self.chunks.__getitem__, plain_chunks(piece))
        return b"".join([x[0] for x in found]), b" ".join([x[1] for x in found])


@lru_cache(maxsize=2)
def codec(source: str) -> Codec:
    """One codec a Python worker, kept between tasks."""
    return Codec(source)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """The rows of `docs` with `ids` (binary, little-endian unsigned 32-bit) and `decoded` (string).

    `tokenizer` is the path of a `tokenizers` JSON file with byte-level BPE; the
    default is word_bpe_49k.json in the folder that TOKENIZER_DIR names. Ids and
    decoded text equal those of that library without added special tokens. The
    file is read on the driver and sent with the tasks (its size doesn't depend on
    the data). Null and empty texts give no ids; columns named `ids` or `decoded`
    are replaced; texts are encoded whole, one at a time.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    given = docs.drop("ids", "decoded").withColumn("__text", F.col(text).cast("string"))
    out = T.StructType([*given.drop("__text").schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(source.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            kept = batch.select(range(batch.num_columns - 1))
            start, ids, decoded, size = 0, [], [], 0
            for i, value in enumerate(texts):
                a, b = own.encode(value.as_py() or "")
                ids.append(a)
                decoded.append(b)
                size += len(a) + len(b)
                if size >= ENTIRE_BATCH or i + 1 == len(texts):
                    part = kept.slice(start, len(ids))
                    columns = [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "ids", "decoded"])
                    start, ids, decoded, size = i + 1, [], [], 0

    return given.mapInArrow(encode, out)
