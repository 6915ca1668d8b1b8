"""Boilerplate lines by their frequency within one site.

A line that a large share of a site's pages repeat is a menu, a footer or a
notice, whatever it says; the same line on few pages is content. Lines are
counted per site, once for each group of pages that say nearly the same, and pages lose
the lines above the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.storage import materialize

EDGES = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"


def line_key(line: Column) -> Column:
    """64-bit key of a line without the white space around it."""
    return F.xxhash64(F.regexp_replace(line, EDGES, ""))


def likeness(text: Column) -> Column:
    """A key that nearly equal texts mostly share: the three smallest hashes of two words in a row.

    Two texts agree on it about as often as the third power of their similarity.
    """
    words = F.array(F.split(text, r"[\x20\x09-\x0D]+"))  # in an array, so that the text is split once
    pairs = F.transform(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return F.xxhash64(F.slice(F.sort_array(pairs[0]), 1, 3))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.02, min_pages: int = 10
) -> DataFrame:
    """One row per site with an array of the keys of its boilerplate lines.

    A line is boilerplate when at least `min_pages` different pages of the site hold
    it and they are more than `max_ratio` of the site's different pages. Copies of a
    page, and near copies that share its `likeness`, count as one page: however many there
    are, they show only once that a line is repeated. The array stays short: a site has
    at most (mean lines a page / max_ratio) such lines. Blank lines never count. Pages
    without a site form a site of their own.
    """
    blank = line_key(F.lit(""))
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(F.split(body, "\n"), line_key)
    # every page gets a blank line, whose count is that of the site's pages
    pages = docs.select(
        F.col(site).alias("site"), F.array_union(lines, F.array(blank)).alias("lines"), likeness(body).alias("page")
    )
    counts = materialize(
        pages.select("site", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .filter((F.col("pages") >= min_pages) | (F.col("line") == blank)),
        "line-counts",
    )
    totals = counts.filter(F.col("line") == blank).select(F.col("site").alias("__of"), F.col("pages").alias("total"))
    return (
        counts.filter(F.col("line") != blank)
        .join(totals, F.col("site").eqNullSafe(F.col("__of")))
        .filter(F.col("pages") > F.col("total") * max_ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.02,
    min_pages: int = 10,
    dropped: str | None = "n_lines_dropped",
) -> DataFrame:
    """The same rows with boilerplate lines removed from `text`, and how many were.

    The remaining lines keep their order and spelling. Null texts stay null; a
    text of boilerplate alone becomes empty. Repeated rows count as one page
    and each come back. Other columns pass through, whatever their names.
    `dropped=None` leaves the count out.
    """
    # written first: its true size then decides between a broadcast and a shuffled join
    rules = materialize(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate").select(
        F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate")
    )
    joined = docs.join(rules, docs[site].eqNullSafe(F.col("__site")), "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains(F.col("__boilerplate"), line_key(x)))
    change = F.col("__boilerplate").isNotNull() & F.col(text).isNotNull()
    joined = joined.withColumn("__kept", F.when(change, kept))
    out = {text: F.when(F.col("__kept").isNull(), F.col(text)).otherwise(F.array_join("__kept", "\n"))}
    if dropped:
        lines = F.size(F.split(F.col(text), "\n")) - F.size("__kept")
        out[dropped] = F.when(F.col("__kept").isNull(), F.lit(0)).otherwise(lines)
    columns = [c for c in docs.columns if c not in out]
    return joined.select(*columns, *[v.alias(k) for k, v in out.items()]).select(
        *docs.columns, *([dropped] if dropped and dropped not in docs.columns else [])
    )
