"""Packing, fill-in-middle and hard negatives against plain Python on small rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import bpe, fill_middle, hard_negatives, packing

TEXTS = [
    None, "", " \n", "\n\n\n", "Don't stop\nat   line 2!\n", "É é İ ΑΣ ας", "ab՘c ֋ xא́", "a\x1cb\x85c d", "x" * 9_000,
    "one <|endoftext|> two <|STARTOFTEXT|>", "word " * 9_000, "no end", "<S> is a mark", "क्ष 123 ½ ²", "same", "same",
]


def table(spark, texts):
    return spark.createDataFrame([(i, t, i % 3, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, ids string")


def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_first_fit(sizes, capacity):
    room, placed = [], []
    for size in sizes:
        at = next((i for i, r in enumerate(room) if r >= size), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= size
        placed.append(at)
    return placed


def test_first_fit_equals_looking_at_every_bin():
    random.seed(5)
    for n in (0, 1, 2, 7, 300):
        for largest in (1, 30, 100):
            sizes = sorted((random.randint(1, largest) for _ in range(n)), reverse=True)
            assert packing.first_fit(sizes, 100) == plain_first_fit(sizes, 100)


def test_packed_pieces_hold_every_token_once(spark, monkeypatch):
    random.seed(6)
    monkeypatch.setattr(packing, "GROUP_CHARS", 60_000)
    texts = TEXTS + [" ".join(random.choices(["tree", "Bird", "quizzical", "42", "--"], k=random.randint(0, 900))) for _ in range(300)]
    rows = packing.pack_documents(table(spark, texts), length=512).toPandas()
    tokenizer = library()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), np.uint32).tolist()
        assert ids == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert (pieces.doc_tokens == len(ids)).all()
        assert pieces.start.tolist() == np.r_[0, pieces.length.cumsum()[:-1]].tolist()
    assert rows.doc_id.nunique() == len(texts)
    filled = []
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == np.r_[0, pieces.length.cumsum()[:-1]].tolist()
        filled.append(pieces.length.sum())
    assert max(filled) <= 512
    assert sum(filled) > 0.95 * 512 * len(filled)


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(table(spark, TEXTS).limit(0)).count() == 0


def test_encoding_equals_the_library_for_newer_letters_and_marks(spark):
    tokenizer = library()
    for row in bpe.encode_documents(table(spark, TEXTS).drop("ids")).collect():
        assert np.frombuffer(row.ids, np.uint32).tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids


def test_long_strings_are_not_remembered():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    codec, encoder = bpe.codec(source), packing.encoder(source)
    long = "ab" * 5_000
    assert codec.encode(long)[0] == encoder.encode([long])[0]
    assert long not in codec.chunks and long not in encoder.chunks and long not in encoder.pieces


def test_a_full_encoder_keeps_the_words_of_the_last_texts(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 3)
    encoder = packing.Encoder(library().to_str())
    for text in ["some birds don't sing", "old birds sing, most don't"]:
        assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == library().encode(text, add_special_tokens=False).ids
    assert encoder.chunks.keys() == {"old", "birds", "sing,", "most", "don't"}
    encoder.encode(["old trees"])
    assert encoder.chunks.keys() == {"old", "trees"}


@pytest.mark.parametrize("n", [1, 5, 40, 3_000])
def test_skip_list_finds_each_unit(n):
    random.seed(n)
    sizes = [random.randint(1, 9) for _ in range(n)]
    units = fill_middle.SkipList(sizes)
    assert [units.characters_before(i) for i in range(n + 1)] == np.r_[0, np.cumsum(sizes)].tolist()


def test_fill_in_middle_is_undone_exactly(spark):
    texts = [*TEXTS, "".join(f"line {i} é\n" for i in range(4_000)), *("a\nb\nc" for _ in range(60)), "ends with <", "P> begins"]
    made = fill_middle.fill_in_middle(table(spark, texts).withColumn("form", F.lit("old")), seed=3)
    rows = made.withColumn("back", fill_middle.restored("output", "form")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.back == text
        assert row.n == len(re.findall(fill_middle.LINES, text))
        if not text or any(m in text for m in fill_middle.MARKS):
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
        else:
            cuts = row.prefix_chars, row.prefix_chars + row.middle_chars
            prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
            assert all(c in (0, len(text)) or text[c - 1] == "\n" for c in cuts)
            assert row.output == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[row.form]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_fill_in_middle_leaves_the_other_share_as_it_is(spark):
    rows = fill_middle.fill_in_middle(table(spark, ["a\nb"] * 400), percent=25, spm_percent=0).collect()
    assert {r.form for r in rows} == {"plain", "psm"}
    assert 60 < sum(r.form == "psm" for r in rows) < 140
    assert fill_middle.fill_in_middle(table(spark, TEXTS).limit(0)).count() == 0


def test_marks_must_be_told_apart(spark):
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(table(spark, TEXTS), marks=("aba", "x", "y"))


def plain_negatives(rows, anchors, positives=5, negatives=5, low=80, high=100):
    """Every anchor compared with every row."""
    whole = {i: (label, np.floor(np.array(v) * 256)) for i, label, v in rows}
    found = []
    for anchor in anchors:
        label, query = whole[anchor]
        scored = sorted(((-int(v @ query), i, own) for i, (own, v) in whole.items() if i != anchor and len(v) == len(query)))
        for below, positive, _ in [s for s in scored if s[2] == label][:positives]:
            score = -below
            inside = [s for s in scored if s[2] != label and low * score <= -100 * s[0] <= high * score][:negatives]
            found += [(anchor, positive, r, i, score, -b) for r, (b, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 200)
    monkeypatch.setattr(hard_negatives, "VISIT", 20)
    random = np.random.default_rng(8)
    centres = random.standard_normal((6, 8))
    rows = [(i, int(random.integers(3)), (centres[i % 6] + spread * random.standard_normal(8)).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[0][2]) for i in range(900, 1_100)]  # many copies of one vector
    rows += [(1_100, 0, [0.0] * 8), (1_101, 1, [1.0, 2.0, 3.0]), (1_102, 1, [1.0, 2.0, 2.5]), (1_103, 2, [1.0, 2.0, 2.4])]
    odd = [(2_000, None, [1.0] * 8), (2_001, 1, None), (2_002, 1, [None] * 8), (2_003, 1, [float("nan")] * 8), (None, 1, [1.0] * 8), (2_004, 1, [])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, label int, embedding array<double>")
    anchors = [i for i, *_ in rows if i % 25 == 0 or i >= 1_100]
    mined = hard_negatives.mine_hard_negatives(table, table.filter(F.col("vec_id").isin(anchors + [2_000, 2_001, 2_003])))
    assert sorted(map(tuple, mined.collect())) == plain_negatives(rows, anchors)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, table).count() == 0
