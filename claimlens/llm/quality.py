"""Text quality rules: length, repetition, and divergence from how a language is written.

Each document's histogram of character classes and of its language's most common
words is compared with the corpus's own references for that language by
Jensen-Shannon distance. Shouting, symbol noise and word lists lie far from them;
prose on any subject lies near. Everything runs as native column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: The most common words of each language with a word reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
    "it": "di e il la che in a per un del è le con non una i si da al sono",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook als bij",
    "pt": "de a o que e do da em um para com não uma os no se na por mais as",
}
N_COMMON = 20

#: Classes of characters, as patterns of runs; white space and all others make two more.
CHARACTER_CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, also where body uses it per element."""
    return F.transform(F.array(value), body)[0]


def with_repeated_words(docs: DataFrame, name: str, words: str = "__words") -> DataFrame:
    """Add the number of words inside five-word windows that the text holds twice or more.

    All places count, the first too. The keys of windows are built up in columns of
    their own: hashes of words, then of two, four and five words in a row.
    """
    width = 5

    def joined(a: str, b: str, shift: int) -> Column:
        """Keys of a[i] together with b[i + shift], as far as both reach."""
        n = F.greatest(F.size(b) - shift, F.lit(0))
        return F.zip_with(F.slice(a, 1, n), F.slice(b, shift + 1, n), lambda x, y: F.xxhash64(x, y))

    def covered(keys: Column) -> Column:
        pairs = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def same(p: Column, i: Column, j: Column) -> Column:
            return p[i]["k"] == p[j]["k"]

        def repeated(p: Column) -> Column:
            last = F.size(p) - 1
            return F.sort_array(
                F.filter(
                    p,
                    lambda x, i: ((i > 0) & same(p, i, F.greatest(i - 1, F.lit(0))))
                    | ((i < last) & same(p, i, F.least(i + 1, last))),
                )["i"]
            )

        def length(at: Column) -> Column:
            steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width)))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return let(let(pairs, repeated), length)

    return (
        docs.withColumn("__one", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("__two", joined("__one", "__one", 1))
        .withColumn("__four", joined("__two", "__two", 2))
        .withColumn("__five", joined("__four", "__one", 4))
        .withColumn(
            name,
            F.when(F.size(F.array_distinct("__five")) < F.size("__five"), covered(F.col("__five")))
            .otherwise(0)
            .cast("long"),
        )
        .drop("__one", "__two", "__four", "__five")
    )


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add __words (the words of the text) and the count columns; a null text has no words."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    plain = docs.withColumn("__words", F.filter(F.split(body, SPACE), lambda w: w != ""))
    return with_repeated_words(plain, "n_repeat_words").withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )


def with_histograms(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add __lang, __chars (shares of character classes) and __common (shares of common words, then the rest).

    Needs the columns of `with_counts`. Words count as they are spelled: a capital at
    the start of a sentence makes another word, in the references as well.
    """
    label = F.lower(F.col(lang).cast("string")) if lang in docs.columns else F.lit(None).cast("string")
    listed = {k: v.split() for k, v in sorted(COMMON_WORDS.items())}
    # without a label, the language whose common words the text holds most often
    def held(words: list[str]) -> Column:
        return F.size(F.filter("__hits", lambda w: w.isin(words)))

    counted = [F.struct(held(v).alias("n"), F.lit(k).alias("k")) for k, v in listed.items()]
    common = F.lit(None).cast("array<string>")
    for k, v in listed.items():
        common = F.when(F.col("__lang") == k, F.array(*map(F.lit, v))).otherwise(common)

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    length = F.length(body)
    classes = [length - F.length(F.regexp_replace(body, p, "")) for p in CHARACTER_CLASSES.values()]

    def shares(n: Column, parts: Column) -> Column:
        rest = F.aggregate(parts, n, lambda left, x: left - x)
        return F.transform(F.concat(parts, F.array(rest)), lambda x: F.try_divide(x, n))

    every = [w for v in listed.values() for w in v]
    return (
        docs.withColumn("__hits", F.filter("__words", lambda w: w.isin(every)))
        .withColumn(
            "__lang",
            F.when(label.isin(list(listed)), label)
            .when(label.isNull(), F.array_max(F.array(*counted))["k"])
            .otherwise(label),
        )
        .withColumn("__list", common)
        .withColumn("__found", F.transform("__list", lambda c: F.size("__hits") - F.size(F.array_remove("__hits", c))))
        .withColumns(
            {
                "__chars": let(
                    F.array(*classes, (length - F.col("word_chars")).cast("int")), lambda x: shares(length, x)
                ),
                "__common": let(F.col("__found"), lambda x: shares(F.col("n_words").cast("int"), x)),
            }
        )
        .drop("__hits", "__list", "__found")
    )


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Everything that `judge` needs from the text itself, which may be dropped afterwards."""
    return with_histograms(with_counts(docs, text), text, lang).drop("__words")


def language_references(measured: DataFrame, min_words: int = 50, min_docs: int = 3) -> DataFrame:
    """Mean histograms of each language over all documents of `min_words` words or more.

    Languages with fewer than `min_docs` such documents have none.
    """

    def mean(column: str, n: int) -> Column:
        return F.array(*[F.avg(F.get(F.col(column), F.lit(i))) for i in range(n)])

    return (
        measured.filter(F.col("n_words") >= min_words)
        .groupBy(F.col("__lang").alias("__of"))
        .agg(
            mean("__chars", len(CHARACTER_CLASSES) + 2).alias("__ref_chars"),
            mean("__common", N_COMMON + 1).alias("__ref_common"),
            F.count(F.lit(1)).alias("__docs"),
        )
        .filter(F.col("__docs") >= min_docs)
        .drop("__docs")
    )


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence of two histograms in bits, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2


def judge(measured: DataFrame, max_chars: float = 0.25, max_common: float = 0.18, min_words: int = 50) -> DataFrame:
    """Add base_failed, char_distance, word_distance and kept to what `measure` returns.

    base_failed: fewer than 10 words, or more than a fifth of the words in repeated
    passages. Otherwise a document is dropped when a distance (the root of the
    divergence, less what chance alone makes of a text of its length) exceeds its
    maximum. Texts under `min_words` words pass these two rules, as do texts whose
    language has no reference. Null texts count as empty; repeated rows are judged
    alike; columns of the input with the same names as new ones are replaced.
    """
    rows = materialize(measured, "quality-measures")
    # one short row a language; written first, so that its true size decides how it is joined
    references = materialize(language_references(rows, min_words), "language-references")

    def distance(own: str, reference: str, bins: int, n: Column) -> Column:
        chance = F.lit(bins / 4.0) / n
        return F.sqrt(F.greatest(divergence(F.col(own), F.col(reference)) - chance, F.lit(0.0)))

    near = F.coalesce(F.col("char_distance") <= max_chars, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= max_common, F.lit(True)
    )
    return (
        rows.join(references, F.col("__lang") == F.col("__of"), "left")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
                "char_distance": distance(
                    "__chars", "__ref_chars", len(CHARACTER_CLASSES) + 2, F.nullif("word_chars", F.lit(0))
                ),
                "word_distance": distance("__common", "__ref_common", N_COMMON + 1, F.nullif("n_words", F.lit(0))),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | near))
        .drop("__lang", "__chars", "__common", "__of", "__ref_chars", "__ref_common")
    )


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", **limits) -> DataFrame:
    """The documents that pass `judge`, with the input's columns."""
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return judge(measure(docs.withColumn("__row", given), text, lang), **limits).filter("kept").select("__row.*")
