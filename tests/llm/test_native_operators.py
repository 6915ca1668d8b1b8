"""Quality rules, licences, line dedup, mixing, sharding, search and extraction on small made-up rows."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import licenses, line_dedup, main_text, mixing, near_dup, neighbours, quality, queries, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the plan of the city was to open a road and it is on the map that was made for it by the council"


def frame(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, 0) for i, t in enumerate(texts)], SCHEMA)


def repeated_words(text):
    w = [x for x in re.split("[\x20\x09-\x0D]+", text or "") if x]
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    return len({i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)})


def test_quality_counts_and_verdicts(spark):
    prose = [f"{PROSE} number {i} with a word w{i} from the list, and this is as it was at the end" for i in range(40)]
    shout = " ".join(f"{w.upper()}!!" for w in PROSE.split() * 3)
    table = " | ".join(f"cell{i}" for i in range(80))
    texts = [*prose, shout, table, "a b c d e " * 5, "x", None, "", "one\ntwo\none\n\n\none two three", "x " * 30_000]
    found = {r["doc_id"]: r for r in quality.judge(quality.measure(frame(spark, texts))).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = [x for x in re.split("[\x20\x09-\x0D]+", text) if x]
        lines = [x for x in text.split("\n") if x.strip()]
        r = found[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == repeated_words(text)
        assert r["base_failed"] == (len(words) < 10 or 100 * repeated_words(text) > 20 * len(words))
    assert all(found[i]["kept"] for i in range(40))
    assert not found[40]["kept"] and not found[41]["kept"]
    assert quality.keep_good(frame(spark, texts)).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert quality.keep_good(frame(spark, texts, lang=None)).count() == 40
    assert quality.keep_good(frame(spark, [])).count() == 0


def test_licenses_by_place_and_label(spark):
    texts = [
        "Released under the MIT License. Again: under the\nMIT license",
        "Licensed under the Apache License, Version 2.0. CC BY-NC 4.0",
        "This is licensed under the GNU General Public License, version 3.",
        "mit der Lizenz under the license",
        None,
        "",
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [found[i]["n_base"] for i in range(6)] == [2, 2, 0, 0, 0, 0]
    assert (found[0]["first_word"], found[0]["last_word"], found[0]["base_labels"]) == (1, 6, "mit")
    assert found[1]["labels"] == "apache-2,cc-by-nc"
    assert (found[2]["base_labels"], found[2]["labels"]) == ("", "gpl-3") and found[2]["score"] == 1.0
    assert found[3]["labels"] == "" and found[4]["first_word"] is None and found[4]["n_words"] == 0


def test_licenses_by_their_own_notices(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
        "option) any later version."
    )
    versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
    short = [f"This work is licensed under CC BY {v}." for v in versions]
    long = [f"This work is licensed under a Creative Commons Attribution {v} License." for v in versions]
    texts = [gpl.format(2), gpl.format(3), *short, *long, "This work is licensed under CC BY-SA 3.0."]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [found[i]["labels"] for i in range(13)] == ["gpl-2", "gpl-3", *["cc-by"] * 10, "cc-by-sa"]
    assert all(r["score"] == 1.0 for r in list(found.values())[:12])


def test_site_boilerplate_goes_and_content_stays(spark):
    menu = [f"  Home | About  \nstory {i}\nshared {i % 20}" for i in range(60)]
    rows = [(i, t, None, "a", 0) for i, t in enumerate(menu)] + [(100, "Home | About", None, "b", 0), (101, None, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("site", F.lit("clash")).withColumn("line", F.lit(1))
    out = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(docs, max_ratio=0.2).collect()}
    assert all(out[i]["text"] == f"story {i}\nshared {i % 20}" and out[i]["n_lines_dropped"] == 1 for i in range(60))
    assert out[100]["text"] == "Home | About" and out[101]["text"] is None and out[101]["site"] == "clash"
    assert line_dedup.drop_boilerplate(frame(spark, [])).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    story = "\n".join(f"{PROSE} in part {i}" for i in range(5))
    texts = [f"Home | About\n{PROSE} {i}\nplace w{i} of the list x{i}" for i in range(400)] + [f"Home | About\n{story}"] * 30
    out = line_dedup.drop_boilerplate(frame(spark, texts), dropped=None)
    assert {r["text"] for r in out.filter("doc_id >= 400").collect()} == {story}
    assert out.filter(F.col("text").contains("Home")).count() == 0
    assert near_dup.keep_one_of_each(out).filter("doc_id >= 400").count() == 1


def test_mix_meets_weights_and_moves_shortages(spark):
    rows = [(i, "w " * 10, "en" if i < 800 else "de" if i < 950 else None, f"s{i % 3}", 0) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(docs, {"lang": {"en": 0.5, "de": 0.5}}, budget=2000, max_epochs=1)
    assert {r["lang"]: r["count"] for r in mix.groupBy("lang").count().collect()} == pytest.approx({"en": 100, "de": 100}, abs=3)
    # German has 1,500 tokens at most; English takes what is left
    mix = mixing.mix_sources(docs, {"lang": {"en": 0.5, "de": 0.5}}, budget=6000, max_epochs=1)
    assert {r["lang"]: r["count"] for r in mix.groupBy("lang").count().collect()} == pytest.approx({"en": 450, "de": 150}, abs=3)
    assert mix.select("doc_id").distinct().count() == mix.count()
    twice = mixing.mix_sources(docs, {"lang": {"de": 1.0}}, budget=3000, max_epochs=2)
    assert {r["count"] for r in twice.groupBy("doc_id").count().collect()} == {2}
    assert mixing.mix_sources(frame(spark, []), {}).count() == 0
    assert mixing.mix_sources(frame(spark, [None, "", None]), {}).count() == 0


def test_mix_keeps_languages_without_a_weight(spark, tmp_path):
    langs = ["en"] * 600 + ["de"] * 150 + ["fr"] * 100 + ["es"] * 50 + ["it"] * 40 + [None] * 60
    docs = spark.createDataFrame([(i, "w " * 10, x, f"s{i % 3}", 0) for i, x in enumerate(langs)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter(r["lang"] for r in queries.mixed_sources(spark, str(tmp_path)).collect())
    listed = {x: 900 * w for x, w in queries.LANGUAGE_WEIGHTS["lang"].items()}
    assert found == pytest.approx({**listed, "it": 40, None: 60}, abs=3)


def test_pipeline_mix_meets_weights_on_a_skewed_corpus(spark):
    langs = ["en"] * 1800 + ["de"] * 100 + ["fr"] * 60 + ["es"] * 40
    docs = spark.createDataFrame([(i, "w " * 10, x, f"s{i % 3}", 0) for i, x in enumerate(langs)], SCHEMA)
    found = Counter(r["lang"] for r in corpus_pipeline.mix_languages(spark, docs, "").collect())
    assert found == pytest.approx({x: 1900 * w for x, w in queries.LANGUAGE_WEIGHTS["lang"].items()}, abs=3)


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    docs = frame(spark, [f"text {i}" for i in range(3000)] + [None]).union(frame(spark, ["text 0"] * 1))
    placed = sharding.shard_documents(docs, 16).toPandas()
    for _, group in placed.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    moved = placed[placed.shard != placed.grown_shard]
    assert set(moved.grown_shard) == {16} and 100 < len(moved) < 260
    weighted = docs.withColumn("s", sharding.rendezvous_shard("doc_id", {0: 1, 1: 3, 2: 0})).groupBy("s").count()
    counts = {r["s"]: r["count"] for r in weighted.collect()}
    assert set(counts) == {0, 1} and 2.5 < counts[1] / counts[0] < 3.6


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    points = random.standard_normal((3000, 16)).astype("f4")
    points[7:12] = points[6]  # equal vectors: ties go to the smaller id
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [float("nan")] * 16, 0), (5003, [None] * 16, 0), (5004, [1.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0 or vec_id in (6, 5003, 5004)")).toPandas()
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1)[:, None]
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(group.vec_id))
        assert list(group.sort_values("rank").score) == pytest.approx(sorted(group.score, reverse=True))
        assert np.allclose(group.score, scores[group.vec_id])
    assert hits >= 0.9 * 5 * 61
    assert list(found[found.query_id == 6].sort_values("rank").vec_id) == [7, 8, 9, 10, 11]
    assert found.query_id.max() < 5000


def test_main_text_keeps_the_article_only(spark):
    def page(body):
        return f"<html><head><title>t</title><script>var a='</p>';</script></head><body><div>Our shop</div>{body}<div>Call us</div>"

    rows = [
        (1, "http://a.example/x/1", page("<div>First &amp; only</div>")),
        (2, "http://a.example/x/2", page("<div>Second<br>story</div><p>more</p>")),
        (3, "http://b.example/1", "<nav>Menu</nav><article><header><h1>Title</h1></header><p>One\n two<p>Three"
         "<div class='comments'><p>Nice!</p></div></article><div id=cookie-notice>Cookies</div><form>Go</form><footer>f</footer>"),
        (4, None, None),
        (5, "http://b.example/2", ""),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        1: "First & only", 2: "Second story\nmore", 3: "Title\nOne two\nThree", 4: "", 5: ""
    }
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_broken_markup_is_read_in_one_pass():
    # made-up broken pages of 1 MB or more
    pages = {
        "<p>start</p>" + "<b " * 350_000: ["start"],
        "<p>start</p>" + "<i x>" * 150_000 + "</b>" * 150_000 + "end": ["start", "end"],
        "<a '>' " * 150_000 + '"<p>end</p>': None,
        "<title>x" + "</title " * 150_000: [],
        "<! " * 350_000: [],
    }
    began = time.monotonic()
    for html, lines in pages.items():
        found = [line for _, line in main_text.blocks(html)]
        assert lines is None or found == lines
    assert time.monotonic() - began < 30
    assert main_text.blocks("<p title='a > b'>1 < 2</p><p class=\"x>2</p>") == [(0, "1 < 2"), (0, "2")]


def test_main_text_loses_large_unmarked_menus(spark):
    menu = "".join(f"<div>All the offers of department {i}</div>" for i in range(40))
    rows = [(i, f"http://a.example/{i:02}", f"{menu}<div>Story w{i}</div>") for i in range(12)]
    rows += [(20 + i, f"http://a.example/05?copy={i}", rows[5][2]) for i in range(9)]
    story = "".join(f"<div>Sentence {i} of a long story</div>" for i in range(40))
    near = [(40, "http://b.example/1", f"<div>Menu</div>{story}<div>Monday</div>")]
    near += [(41, "http://b.example/1?print", f"<div>Menu</div>{story}<div>Tuesday</div>")]
    near += [(42, "http://b.example/2", "<div>Menu</div><div>Other news</div>")]
    pages = spark.createDataFrame(rows + near, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert [found[i] for i in range(12)] == [f"Story w{i}" for i in range(12)]
    assert {found[20 + i] for i in range(9)} == {"Story w5"}
    assert found[40].startswith("Sentence 0") and found[40].endswith("story\nMonday") and found[42] == "Other news"


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    random = np.random.default_rng(4)
    for _ in range(300):
        a, b = ([str(x) for x in random.integers(0, 6, random.integers(0, 15))] for _ in range(2))
        assert len(main_text.shared_lines(a, b)) == longest(a, b)


def test_a_story_in_many_near_copies_keeps_its_lines(spark):
    random = np.random.default_rng(4)

    def line(n):
        return " ".join(f"w{x}" for x in random.integers(5_000, size=n))

    menu, story = "Home | News | Contact", [line(30) for _ in range(6)]
    pages = [f"{menu}\n{line(60)}\n{line(40)}" for _ in range(370)]
    copies = ["\n".join([menu, *story, f"Updated on day {i}"]) for i in range(30)]
    docs = frame(spark, pages + copies)
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(menu not in text for text in cleaned.values())
    assert all("\n".join(story) in cleaned[370 + i] for i in range(30))
    kept = near_dup.keep_one_of_each(line_dedup.drop_boilerplate(docs, dropped=None))
    assert [r.doc_id >= 370 for r in kept.collect()].count(True) == 1


def test_languages_are_judged_by_their_own_documents(spark):
    random = np.random.default_rng(5)

    def words(letters):
        return " ".join("".join(random.choice(list(letters), 5)) for _ in range(80))

    russian = frame(spark, [words("абвгдежзиклмнопрстуя") for _ in range(90)], "ru")
    korean = frame(spark, [words("가나다라마바사아자차카타파하") for _ in range(10)], "ko")
    judged = quality.keep_good(russian.union(korean)).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in judged} == {"ru": 90, "ko": 10}
