"""Licence notices found through a positional index of their rarest words.

Each notice is a short sequence of words with a key phrase that must be there word
for word. Of each notice, the words that fewest documents hold form the index. An
occurrence of such a word in a document says where the notice would have to start;
only those places are compared, so most documents cost one look-up per word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice; `key` is the phrase of `words` that has to match exactly."""

    label: str
    words: str
    key: str
    phrase: bool = False  # counted by place in n_base

    @property
    def key_at(self) -> int:
        words, key = self.words.split(), self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


PHRASES = (
    Notice("mit", "under the mit license", "under the mit license", True),
    Notice("apache-2", "apache license version 2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", True),
)

#: The GPL's own notice, up to its version.
GPL_NOTICE = "gnu general public license as published by the free software foundation either version"
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

#: Opening words of well-known licences and of the notices that refer to them.
NOTICES = (
    *PHRASES,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "granted free of charge to any person"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    *(Notice(f"gpl-{v}", f"under the terms of the {GPL_NOTICE} {v} of the license", f"{GPL_NOTICE} {v}") for v in (2, 3)),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "in source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("isc", "permission to use copy modify and or distribute this software", "copy modify and or distribute this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *(Notice("cc-by", f"licensed under cc by {v}", f"cc by {v}") for v in CC_VERSIONS),
    *(
        Notice("cc-by", f"licensed under a creative commons attribution {v}", f"creative commons attribution {v}")
        for v in CC_VERSIONS
    ),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc0", "licensed under cc0 1 0", "cc0 1 0"),
)


def words_of(text: Column) -> Column:
    """Lower-case runs of digits, ASCII letters and characters beyond ASCII; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), NOT_A_WORD), lambda w: w != "")


def document_frequencies(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, int]:
    """In how many documents each notice word stands; at most one entry for each such word."""
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    held = F.array_distinct(F.filter(words_of(F.col(text)), lambda w: w.isin(vocabulary)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["n"] for r in rows}


def scan_licenses(
    docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES, rare: int = 2
) -> DataFrame:
    """The rows of `docs` with n_words, n_base, first_word, last_word, base_labels, labels and score.

    Places of the exact PHRASES give n_base, first_word and last_word (word numbers
    from 0, null without any) and base_labels. `labels` adds the notices whose key
    phrase stands where one of the notice's `rare` rarest key words puts it. `score`
    is the largest share of a found notice's words that are in their places; 0
    without any. Null texts have no words; input columns with these names are replaced.
    """
    frequency = document_frequencies(docs, notices, text)
    entries = []
    for number, notice in enumerate(notices):
        key = notice.key.split()
        for word in sorted(set(key), key=lambda w: (frequency[w], w))[:rare]:
            entries += [(word, number, notice.key_at + i) for i, w in enumerate(key) if w == word]
    index = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(n).alias("n"), F.lit(i).alias("at")) for w, n, i in entries])
    table = F.array(
        *[
            F.struct(
                F.lit(n.label).alias("label"),
                F.lit(n.phrase).alias("phrase"),
                F.split(F.lit(n.words), " ").alias("words"),
                F.split(F.lit(n.key), " ").alias("key"),
                F.lit(n.key_at).alias("key_at"),
            )
            for n in notices
        ]
    )
    indexed = sorted({w for w, _, _ in entries})
    words = F.col("__words")

    def starts(word: Column, i: Column) -> Column:
        """Where notices would start for this word to be in its place."""
        return F.transform(
            F.filter(index, lambda e: e["word"] == word), lambda e: F.struct(e["n"].alias("n"), (i - e["at"]).alias("start"))
        )

    nothing = F.array().cast("array<struct<n:int,start:int>>")
    places = F.array_distinct(
        F.flatten(F.transform(words, lambda w, i: F.when(w.isin(indexed), starts(w, i)).otherwise(nothing)))
    )

    def holds(place: Column) -> Column:
        notice = F.get(table, place["n"])
        at = place["start"] + notice["key_at"]
        return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(notice["key"])) == notice["key"])

    def described(place: Column) -> Column:
        notice = F.get(table, place["n"])
        in_place = F.filter(
            notice["words"],
            lambda w, i: (place["start"] + i >= 0) & F.coalesce(F.get(words, place["start"] + i) == w, F.lit(False)),
        )
        return F.struct(
            notice["label"].alias("label"),
            notice["phrase"].alias("phrase"),
            place["start"].cast("long").alias("start"),
            (F.size(in_place) / F.size(notice["words"])).alias("share"),
        )

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    result = (
        docs.withColumn("__words", words_of(F.col(text)))
        .withColumn("__any", F.size(F.filter("__words", lambda w: w.isin(indexed))) > 0)
        .withColumn("__places", F.when(F.col("__any"), places).otherwise(nothing))
        .withColumn("__found", F.transform(F.filter("__places", holds), described))
        .withColumn("__base", F.filter("__found", lambda x: x["phrase"]))
    )
    return result.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "n_base": F.size("__base").cast("long"),
            "first_word": F.array_min(F.col("__base")["start"]),
            "last_word": F.array_max(F.col("__base")["start"]),
            "base_labels": joined(F.col("__base")["label"]),
            "labels": joined(F.col("__found")["label"]),
            "score": F.coalesce(F.array_max(F.col("__found")["share"]), F.lit(0.0)),
        }
    ).drop("__words", "__any", "__places", "__found", "__base")
