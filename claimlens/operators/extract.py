"""Extraction jobs over captured pages.

All of them start from one HTML pass (`parse_captures`): an Arrow-batched
mapInArrow that reads each capture once on the executors and returns the
matched parts as nested columns. Everything after it is native Spark
expressions, so Catalyst plans, prunes and code-generates the rest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import layout
from claimlens.functions import html as page_html
from claimlens.functions.text import ustrip

KEYS = ["snapshot_id", "capture_id", "entity_num", "kind", "page_no", "row_pos", "captured_at"]

_CHECK = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
_GRID_ROW = T.StructType(
    [
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("has_expander", T.BooleanType()),
        T.StructField("has_detail_button", T.BooleanType()),
    ]
)

PARSED_FIELDS = T.StructType(
    [
        T.StructField("truncated", T.BooleanType()),
        T.StructField("has_grid", T.BooleanType()),
        T.StructField("has_notice", T.BooleanType()),
        T.StructField("empty_message", T.BooleanType()),
        T.StructField("is_last", T.BooleanType()),
        T.StructField("checks", T.ArrayType(_CHECK)),
        T.StructField("debtor_fallback", T.StringType()),
        T.StructField("headers_raw", T.ArrayType(T.StringType())),
        T.StructField("grid_rows", T.ArrayType(_GRID_ROW)),
        T.StructField("container_rank", T.IntegerType()),
        T.StructField("sub_headers", T.ArrayType(T.StringType())),
        T.StructField("sub_rows", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("panel_rank", T.IntegerType()),
        T.StructField("detail_text", T.StringType()),
        T.StructField("benef_rank", T.IntegerType()),
        T.StructField("beneficiaries", T.StringType()),
        T.StructField("close_rank", T.IntegerType()),
        T.StructField("catalog_items", T.ArrayType(T.StringType())),
    ]
)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


_PARSED_ARROW = [(f.name, _arrow_type(f.dataType)) for f in PARSED_FIELDS.fields]


#: Captures whose parsed parts a task holds as Python objects at a time; a list page has some hundred of them.
CAPTURES_AT_ONCE = 64


def _parse_batches(batches):
    for batch in (b.slice(i, CAPTURES_AT_ONCE) for b in batches for i in range(0, b.num_rows, CAPTURES_AT_ONCE)):
        kinds = batch.column("kind").to_pylist()
        htmls = batch.column("html").to_pylist()
        pages = batch.column("page_no").to_pylist()
        positions = batch.column("row_pos").to_pylist()
        read = [page_html.read_capture(k, h, p, r) for k, h, p, r in zip(kinds, htmls, pages, positions)]
        arrays = [batch.column(k) for k in KEYS]
        names = list(KEYS)
        for name, typ in _PARSED_ARROW:
            arrays.append(pa.array([r.get(name) for r in read], type=typ))
            names.append(name)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def parsed_schema(captures: DataFrame) -> T.StructType:
    key_fields = [captures.schema[k] for k in KEYS]
    return T.StructType(key_fields + list(PARSED_FIELDS.fields))


def parse_captures(captures: DataFrame) -> DataFrame:
    """Read every capture once; one output row per input row, html dropped.

    Large inputs arrive in many file splits and are parsed where they are read.
    A small input that yields fewer splits than the cluster has cores is spread
    round-robin first, so the Python pass still runs on every core.
    """
    src = captures.select(*KEYS, "html")
    cores = captures.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        src = src.repartition(cores)
    return src.mapInArrow(_parse_batches, parsed_schema(captures))


# ---- the stored form of parsed captures -------------------------------------------

STORED_COLUMNS = (
    "snapshot_id bigint, capture_id int, entity_num bigint, kind string, page_no int, row_pos int, "
    "captured_at timestamp, problem string, fields map<string,string>, selector_ranks map<string,int>, "
    "text_debtor string, declared_total bigint, unavailable boolean, is_last boolean, headers array<string>, "
    "n_blank_dropped int, grid_rows array<array<string>>, sub_headers array<string>, sub_rows array<array<string>>, "
    "detail_text string, beneficiaries string, has_panel boolean, names array<string>"
)


def stored_captures(parsed: DataFrame) -> DataFrame:
    """One row per capture with everything extraction needs from it, unusable captures included.

    `problem` says why a capture can't be used. Each other column holds what
    its extraction job gives for the capture, and NULL where that gives nothing:
    usable list pages have fields, totals, headers and rows; fragments and
    catalog segments have their own parts.
    """
    is_list = F.col("kind") == "list"
    usable = is_list & ~F.col("truncated") & (F.col("has_grid") | F.col("has_notice"))
    fields = [f for f, _ in page_html.PROFILE_FIELDS] + ["footer"]
    checks = F.filter("checks", lambda c: c["field"].isin(*fields))

    def by_field(part: str, kind: str) -> Column:
        values = F.transform(checks, lambda c: F.when(usable, c[part]))
        return F.when(is_list, F.map_from_arrays(F.transform(checks, lambda c: c["field"]), values)).cast(f"map<string,{kind}>")

    headers = F.filter("headers_raw", lambda h: h != F.lit(""))
    subtable = (F.col("kind") == "subtable") & F.col("container_rank").isNotNull()
    detail = F.col("kind") == "detail"
    footer = F.when(_check("footer")["rank"].isNotNull(), _check("footer")["value"])
    values = {
        "problem": reason_unusable(),
        "fields": by_field("value", "string"),
        "selector_ranks": by_field("rank", "int"),
        "text_debtor": F.when(usable, F.coalesce("debtor_fallback", F.lit(""))),
        "declared_total": F.when(usable, declared_total(footer)),
        "unavailable": F.when(usable, F.col("has_notice")),
        "is_last": F.when(usable, F.col("is_last")),
        "headers": F.when(usable, headers),
        "n_blank_dropped": F.when(usable, F.size("headers_raw") - F.size(headers)),
        "grid_rows": F.when(usable, F.transform("grid_rows", lambda r: r["cells"])),
        "sub_headers": F.when(subtable, F.col("sub_headers")),
        "sub_rows": F.when(subtable, F.col("sub_rows")),
        "detail_text": F.when(detail, F.coalesce("detail_text", F.lit(""))),
        "beneficiaries": F.when(detail, F.coalesce("beneficiaries", F.lit(""))),
        "has_panel": F.when(detail, F.col("panel_rank").isNotNull()),
        "names": F.when(F.col("kind") == "catalog", F.col("catalog_items")),
    }
    return parsed.select(*KEYS, *[c.alias(n) for n, c in values.items()])


def reason_unusable() -> Column:
    """Why extraction cannot use a capture, or NULL when it can.

    Catalog segments have no <html> wrapper; like fragments they are judged by
    whether their outermost element is closed.
    """
    kind = F.col("kind")
    reason = (
        F.when(F.col("truncated"), F.lit("truncated"))
        .when((kind == "list") & ~F.col("has_grid") & ~F.col("has_notice"), F.lit("error_page"))
        .when((kind == "detail") & F.col("panel_rank").isNull(), F.lit("no_panel"))
        .when((kind == "subtable") & F.col("container_rank").isNull(), F.lit("no_subtable"))
    )
    return reason


def with_reason(parsed: DataFrame, list_keys: DataFrame) -> DataFrame:
    """Add `reason` (NULL when usable). `list_keys` holds (capture_id, entity_num,
    page_no) of every list capture; fragments without one are orphans."""
    keyed = list_keys.select("capture_id", "entity_num", "page_no").distinct().withColumn(
        "_has_list", F.lit(True)
    )
    joined = parsed.join(keyed, ["capture_id", "entity_num", "page_no"], "left")
    orphan = F.col("kind").isin("subtable", "detail") & F.col("_has_list").isNull()
    return joined.withColumn(
        "reason", F.coalesce(reason_unusable(), F.when(orphan, F.lit("orphan")))
    ).drop("_has_list")


def usable_list_pages(parsed: DataFrame) -> DataFrame:
    """List pages that are complete and show either a grid or the closed-list notice."""
    return parsed.where(
        (F.col("kind") == "list") & ~F.col("truncated") & (F.col("has_grid") | F.col("has_notice"))
    )


def _check(field: str) -> Column:
    return F.get(F.filter("checks", lambda c: c["field"] == F.lit(field)), 0)


def extract_fields(parsed_lists: DataFrame) -> DataFrame:
    """One row per list capture and field: winning selector rank and value.

    Pages that cannot be used give NULL rank and value.
    """
    fields = [f for f, _ in page_html.PROFILE_FIELDS] + ["footer"]
    ok = ~F.col("truncated") & (F.col("has_grid") | F.col("has_notice"))
    picked = F.filter("checks", lambda c: c["field"].isin(*fields))
    return parsed_lists.select(
        "snapshot_id", ok.alias("_ok"), F.explode(picked).alias("c")
    ).select(
        "snapshot_id",
        F.col("c.field").alias("field"),
        F.when(F.col("_ok"), F.col("c.rank")).alias("selector_rank"),
        F.when(F.col("_ok"), F.col("c.value")).alias("value"),
    )


def profile_columns() -> list[Column]:
    """Profile values of one list page; a field not found gives ''."""
    cols = []
    for field, _ in page_html.PROFILE_FIELDS:
        v = F.coalesce(_check(field)["value"], F.lit(""))
        if field == "debtor":
            v = F.when(v == F.lit(""), F.coalesce(F.col("debtor_fallback"), F.lit(""))).otherwise(v)
        cols.append(v.alias(field))
    return cols


def first_page_order() -> Column:
    """Ordering key that makes min_by pick the lowest page, then the latest capture."""
    return F.struct(
        F.col("page_no"), (-F.unix_micros("captured_at")).alias("t"), (-F.col("snapshot_id")).alias("s")
    )


def extract_entity_profiles(parsed_lists: DataFrame) -> DataFrame:
    """Per capture and entity, the profile read from its lowest usable list page.

    min_by is a partial aggregate, so an entity with very many pages is
    combined map-side before the shuffle.
    """
    pages = usable_list_pages(parsed_lists).select(
        "capture_id",
        "entity_num",
        F.struct(*profile_columns(), F.col("has_notice").alias("unavailable")).alias("p"),
        first_page_order().alias("o"),
    )
    return (
        pages.groupBy("capture_id", "entity_num")
        .agg(F.min_by("p", "o").alias("p"))
        .select("capture_id", "entity_num", "p.*")
    )


def flag_unavailable(parsed_lists: DataFrame) -> DataFrame:
    return (
        usable_list_pages(parsed_lists)
        .groupBy("capture_id", "entity_num")
        .agg(F.bool_or("has_notice").alias("unavailable"))
    )


def declared_total(footer_text: Column) -> Column:
    """Declared row total from footer text; the first pattern that matches decides.

    Patterns, ignoring case with Unicode folding: 'de N registro(s)' or
    'de N precatório(s)'; else 'total de N'; else the last run of digits and
    dots. Dots are removed; a token of only dots gives NULL.
    """
    p1 = F.regexp_extract(footer_text, r"(?iU)de\s+([\d.]+)\s+(registros?|precatórios?)", 1)
    p2 = F.regexp_extract(footer_text, r"(?iU)total\s+de\s+([\d.]+)", 1)
    p3 = F.try_element_at(F.regexp_extract_all(footer_text, F.lit(r"(?U)[\d.]+"), F.lit(0)), F.lit(-1))
    token = F.when(p1 != "", p1).when(p2 != "", p2).otherwise(p3)
    digits = F.replace(token, F.lit("."), F.lit(""))
    return F.when(digits != "", digits.try_cast("bigint"))


def extract_declared_totals(parsed_lists: DataFrame) -> DataFrame:
    ok = ~F.col("truncated") & (F.col("has_grid") | F.col("has_notice"))
    footer = F.when(ok & _check("footer")["rank"].isNotNull(), _check("footer")["value"])
    return parsed_lists.select(
        "snapshot_id", "capture_id", "entity_num", "page_no", footer.alias("footer_text")
    ).withColumn("declared_total", declared_total(F.col("footer_text")))


def extract_grid_headers(parsed_lists: DataFrame) -> DataFrame:
    pages = usable_list_pages(parsed_lists).where(F.col("headers_raw").isNotNull())
    kept = F.filter("headers_raw", lambda h: h != F.lit(""))
    return pages.select(
        "snapshot_id",
        "capture_id",
        "entity_num",
        "page_no",
        kept.alias("headers"),
        (F.size("headers_raw") - F.size(kept)).cast("int").alias("n_blank_dropped"),
    )


def grid_rows_with_flags(parsed_lists: DataFrame) -> DataFrame:
    """Grid rows of usable list pages, with the page's capture time and row flags."""
    return usable_list_pages(parsed_lists).select(
        "snapshot_id",
        "capture_id",
        "entity_num",
        "page_no",
        "captured_at",
        F.filter("headers_raw", lambda h: h != F.lit("")).alias("headers"),
        F.posexplode("grid_rows").alias("row_idx", "r"),
    ).select(
        "snapshot_id",
        "capture_id",
        "entity_num",
        "page_no",
        F.col("row_idx").cast("int").alias("row_idx"),
        ((F.col("page_no") - 1) * F.lit(layout.PAGE_SIZE) + F.col("row_idx")).cast("int").alias("row_pos"),
        F.col("r.cells").alias("cells"),
        F.col("r.has_expander").alias("has_expander"),
        F.col("r.has_detail_button").alias("has_detail_button"),
        "captured_at",
        "headers",
    )


def extract_grid_rows(parsed_lists: DataFrame) -> DataFrame:
    return grid_rows_with_flags(parsed_lists).select(
        "snapshot_id", "capture_id", "entity_num", "page_no", "row_idx", "row_pos", "cells"
    )


def extract_subtables(parsed_subtables: DataFrame) -> DataFrame:
    return parsed_subtables.where(
        (F.col("kind") == "subtable") & F.col("container_rank").isNotNull()
    ).select(
        "snapshot_id",
        "capture_id",
        "entity_num",
        "row_pos",
        F.col("sub_headers").alias("headers"),
        F.col("sub_rows").alias("rows"),
    )


def extract_detail_panels(parsed_details: DataFrame) -> DataFrame:
    return parsed_details.where(F.col("kind") == "detail").select(
        "snapshot_id",
        "capture_id",
        "entity_num",
        "row_pos",
        F.coalesce("detail_text", F.lit("")).alias("detail_text"),
        F.coalesce("beneficiaries", F.lit("")).alias("beneficiaries"),
        F.col("panel_rank").isNotNull().alias("has_panel"),
    )


def detect_last_page(parsed_lists: DataFrame) -> DataFrame:
    return (
        usable_list_pages(parsed_lists)
        .groupBy("capture_id", "entity_num")
        .agg(
            F.max("page_no").alias("last_page_seen"),
            F.countDistinct("page_no").alias("n_pages"),
            F.bool_or("is_last").alias("reached_end"),
        )
        .select("capture_id", "entity_num", "last_page_seen", "n_pages", "reached_end")
    )


def extract_entity_catalog(parsed_catalog: DataFrame) -> DataFrame:
    """Entities of each capture with their 1-based catalog position.

    Segments are numbered by an offset computed over the (few) segments of a
    capture, then each segment's items are exploded in place: no task holds
    a whole catalog.
    """
    from pyspark.sql import Window

    seg = parsed_catalog.where(
        (F.col("kind") == "catalog") & F.col("catalog_items").isNotNull()
    ).select("capture_id", "page_no", "snapshot_id", "catalog_items", F.size("catalog_items").alias("n"))
    w = Window.partitionBy("capture_id").orderBy("page_no", "snapshot_id")
    sized = seg.select(
        "capture_id",
        "page_no",
        "snapshot_id",
        "n",
        (F.sum("n").over(w) - F.col("n")).alias("offset"),
        F.sum("n").over(Window.partitionBy("capture_id")).alias("n_entities"),
    )
    items = seg.select("snapshot_id", F.posexplode("catalog_items").alias("i", "name"))
    return items.join(sized, "snapshot_id").select(
        "capture_id",
        (F.col("offset") + F.col("i") + 1).cast("bigint").alias("position"),
        "name",
        F.col("n_entities").cast("bigint").alias("n_entities"),
    )
