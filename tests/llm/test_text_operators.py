"""Language model, near duplicates and encoding against plain Python on small texts made up here."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import bpe, katz, near_dup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts):
    return [(i, t, "en", "a", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def prose():
    random.seed(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choices(words, weights=range(60, 0, -1), k=random.randint(1, 120))) for _ in range(120)]
    return [*texts, None, "", " \t\n", texts[0], "x" * 20_000, "É é É"]


class PlainKatz:
    """The same model with dictionaries and a recursive look-up for each token."""

    def __init__(self, texts, min_count):
        tokens = [self.tokens(t) for t in texts]
        self.one = Counter(w for t in tokens for w in t[1:])
        self.after = Counter(w for t in tokens for w in t[:-1])
        pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
        d1, d2 = (katz.discounts(Counter(c.values())) for c in (self.one, pairs))
        self.total = sum(self.one.values())
        self.p1 = {w: self.less(n, d1) / (self.total + 1) for w, n in self.one.items()}
        self.unknown = 1 - sum(self.p1.values())
        self.p2 = {p: self.less(n, d2) / (self.after[p[0]] + 1) for p, n in pairs.items() if n >= min_count}

    @staticmethod
    def tokens(text):
        return ["<s>", *(text or "").encode().lower().split(), "</s>"]

    @staticmethod
    def less(n, discount):
        return n * (discount[n - 1] if n <= len(discount) else 1.0)

    def probability(self, word, context):
        if (context, word) in self.p2:
            return self.p2[context, word]
        seen = [w for c, w in self.p2 if c == context]
        left = 1 - sum(self.p2[context, w] for w in seen)
        return left / (1 - sum(self.p1[w] for w in seen)) * self.p1.get(word, self.unknown)

    def score(self, text):
        t = self.tokens(text)
        return sum(math.log10(self.probability(w, c)) for c, w in zip(t, t[1:]))


@pytest.mark.parametrize("min_count,frequent", [(1, 1), (1, 0.002), (2, 1e-5)])
def test_language_model_equals_recursive_evaluation(spark, prose, min_count, frequent):
    plain = PlainKatz(prose, min_count)
    for context in ("<s>", b"w0", b"w7", b"w59", b"never-seen"):
        total = sum(plain.probability(w, context) for w in plain.one) + plain.probability("unseen", context)
        assert total == pytest.approx(1.0, abs=1e-12)
    model = katz.train(spark.createDataFrame(rows(prose), SCHEMA), min_count=min_count, frequent=frequent)
    asked = [*prose, "W0 w1\tnever-seen w0", "never seen"]
    for r in katz.score(spark.createDataFrame(rows(asked), SCHEMA), model).collect():
        text = asked[r["doc_id"]]
        assert r["score"] == pytest.approx(plain.score(text), abs=1e-8)
        assert r["n_tokens"] == len(plain.tokens(text)) - 1
        assert r["n_known"] == sum(w in plain.one for w in plain.tokens(text)[1:])


def test_chunks_hold_their_words_once():
    words_each = katz.CHUNK_TOKENS // 100
    batch = pa.record_batch({"id": list(range(101)), "text": ["a b " * (words_each // 2)] * 101})
    list(katz.chunks(iter([batch])))  # tables that are kept are made here
    tracemalloc.start()
    _, keys, _ = next(katz.chunks(iter([batch])))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(keys) >= katz.CHUNK_TOKENS
    assert held < 1.5 * keys.nbytes


def test_union_of_key_sets_holds_few_of_them_at_a_time():
    keys = np.arange(100_000, dtype=np.uint64)
    tracemalloc.start()
    every = katz.union(keys + np.uint64(i) for i in range(60))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert every.tolist() == list(range(100_059))
    assert peak < 10 * keys.nbytes  # all sets together take 60 times as much
    assert len(katz.union(iter([]))) == 0


def test_repeated_numbers_are_packed_once():
    values = np.random.default_rng(1).choice(np.random.default_rng(2).normal(size=50), 10_000)
    packed = katz.pack_repeated(values)
    assert (katz.unpack_repeated(packed, "<f8") == values).all()
    assert len(packed) < len(katz.pack_small(values)) / 3


def test_pairs_of_words_seen_once_are_stored(spark):
    model = katz.train(spark.createDataFrame(rows(["a b c", "a b d"]), SCHEMA))
    assert model.blocks.groupBy().sum("size").first()[0] == 6  # with the marks around each text


def test_held_out_text_is_more_likely_than_by_single_words(spark):
    random.seed(5)
    follows = {w: random.choices(range(200), k=4) for w in range(200)}

    def walk():
        w, out = random.randrange(200), []
        for _ in range(80):
            out.append(f"w{w}")
            w = random.choice(follows[w])
        return " ".join(out)

    scored = katz.score_held_out(spark.createDataFrame(rows([walk() for _ in range(400)]), SCHEMA)).toPandas()
    held_out = scored[scored.held_out]
    assert 10 < len(held_out) < 100
    assert (held_out.score > held_out.base_score).all()


def test_language_model_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert katz.score_held_out(empty).count() == 0
    unkeyed = spark.createDataFrame([(None, "a b", None, None, None), (None, None, None, None, None)], SCHEMA)
    assert [r["held_out"] for r in katz.score_held_out(unkeyed).collect()] == [True, True]


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return frozenset(zip(*(w[i:] for i in range(width)))) if len(w) >= width else frozenset([tuple(w)] if w else [])


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, prose, width):
    random.seed(7)
    base = [f"t{random.randrange(900)}" for _ in range(150)]
    texts = list(prose)
    for edits in [0, 0, *range(1, 25)] * 3:  # from exact copies to texts just outside the limit
        words = list(base)
        for at in random.sample(range(len(base)), edits):
            words[at] = f"edit{random.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dup.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), width=width).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    kept = near_dup.keep_one_of_each(spark.createDataFrame(rows(texts), SCHEMA), width=width)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for g in group})


def test_rare_shingles_find_every_link_and_spare_distant_copies(spark):
    random.seed(11)
    base = [f"t{i}" for i in range(100)]
    texts = []
    for edits in [*range(8)] * 4 + [20] * 60:  # 20 changed words leave two copies a similarity under 0.5
        words = base[: random.randint(85, 100)]
        for at in random.sample(range(len(words)), edits):
            words[at] = f"edit{random.randrange(30 if edits < 8 else 10**6)}"
        texts.append(" ".join(words))
    sets = [shingles(t, 2) for t in texts]
    linked = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    apart = docs.selectExpr("doc_id as id", "doc_id as component", "-1L as main")
    rare = near_dup.rare_shingles(docs, apart.select("id"), "doc_id", "text", 2, 0.8)
    found = {(r["a"], r["b"]) for r in near_dup.possible_pairs(apart, rare, 0.8).collect()}
    assert linked and linked <= found
    assert not any(i >= 32 and j >= 32 for i, j in found)


def test_long_chains_of_links_take_few_rounds(spark, monkeypatch):
    rounds = []
    write = near_dup.materialize
    monkeypatch.setattr(near_dup, "materialize", lambda df, name="": rounds.append(name) or write(df, name))
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = near_dup.components(links).collect()
    assert len(found) == 1001 and {r["component"] for r in found} == {0}
    assert len(rounds) < 30


def test_near_duplicates_without_keys_or_rows(spark):
    odd = spark.createDataFrame([(None, "a b", None, None, None), (4, "a b", None, None, 1), (4, "a b", None, None, 1)], SCHEMA)
    found = near_dup.near_duplicates(odd, width=2).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (4, 4), (4, 4)]
    assert near_dup.keep_one_of_each(odd).count() == 2
    assert near_dup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, prose):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    random.seed(11)
    made_up = ["".join(random.choices("abcdefghinorst", k=random.randint(1, 25))) for _ in range(3000)]
    texts = [*prose, " ".join(made_up), "it's <|endoftext|>we'll 12 ½ \x1cx\u2003ΟΔΟΣ !!?<|", "naïve e\u0301 日本語 😀", "a" * 500]
    for r in bpe.encode_documents(spark.createDataFrame(rows(texts), SCHEMA), path).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
