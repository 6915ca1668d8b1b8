"""Jobs over the captured-pages table: extraction, reshaping and capture reports.

Each job reads page_captures (only the kinds it needs, a filter that reaches
the Parquet scan), runs the HTML pass once, and derives its result with native
expressions, partial aggregates and equi-joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens import layout, schemas, storage
from claimlens.functions import html as page_html
from claimlens.functions.text import ustrip
from claimlens.operators import consistency, extract, reshape
from claimlens.plans import ingest
from claimlens.plans.parsed_captures import parsed
from claimlens.sources.tables import read_table

# ---- extraction -----------------------------------------------------------------


def quarantine_bad_pages(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Unusable captures with a reason, written to a side table and returned."""
    p = parsed(spark, tables_dir)
    out = side_table or storage.new_work_dir(spark, "quarantine")
    ingest.quarantine(p, unplaced=False).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_fields(parsed(spark, tables_dir, ("list",)))


def extract_entity_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_entity_catalog(parsed(spark, tables_dir, ("catalog",)))


def extract_entity_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_entity_profiles(parsed(spark, tables_dir, ("list",)))


def flag_unavailable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.flag_unavailable(parsed(spark, tables_dir, ("list",)))


def extract_declared_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_declared_totals(parsed(spark, tables_dir, ("list",)))


def extract_grid_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_grid_headers(parsed(spark, tables_dir, ("list",)))


def extract_grid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_grid_rows(parsed(spark, tables_dir, ("list",)))


def extract_subtables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_subtables(parsed(spark, tables_dir, ("subtable",)))


def extract_detail_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_detail_panels(parsed(spark, tables_dir, ("detail",)))


def detect_last_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.detect_last_page(parsed(spark, tables_dir, ("list",)))


# ---- reshaping ------------------------------------------------------------------


def parse_labelled_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.parse_labelled_fields(extract_detail_panels(spark, tables_dir))


def parse_subtable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.parse_subtable_pairs(extract_subtables(spark, tables_dir))


def flatten_subtables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.flatten_subtables(extract_subtables(spark, tables_dir))


def bind_cells_to_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells bound to the header labels of the same page, read in one pass per page."""
    pages = extract.usable_list_pages(parsed(spark, tables_dir, ("list",))).where(
        F.col("headers_raw").isNotNull()
    )
    headers = F.filter("headers_raw", lambda h: h != F.lit(""))
    rows = pages.select(
        "snapshot_id", "page_no", headers.alias("headers"), F.posexplode("grid_rows").alias("row_idx", "r")
    )
    return rows.select(
        "snapshot_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        ((F.col("page_no") - 1) * F.lit(layout.PAGE_SIZE) + F.col("row_idx")).cast("int").alias("row_pos"),
        reshape.bound_cells("headers", "r.cells").alias("fields"),
        (F.size("r.cells") != F.size("headers")).alias("width_mismatch"),
    )


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir, ("list",))
    return ingest.numbered_rows(p).select(
        "capture_id", "entity_num", "row_pos", "page_no", "row_idx", "record_no", "snapshot_id"
    )


def attach_entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir, ("list",))
    rows = ingest.numbered_rows(p)
    profiles = ingest.entity_profiles(p)
    joined = rows.join(profiles, ["capture_id", "entity_num"], "left")
    return joined.select(
        "capture_id",
        "entity_num",
        "row_pos",
        *[
            F.coalesce(F.nullif(F.trim(f"profile.{f}"), F.lit("")), F.lit(layout.PROFILE_PLACEHOLDER)).alias(f)
            for f, _ in page_html.PROFILE_FIELDS
        ],
        F.coalesce(~F.col("profile.unavailable"), F.lit(True)).alias("list_available"),
    )


def attach_row_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with its latest fragments, also when those are cut short or hold nothing."""
    p = parsed(spark, tables_dir)
    rows = ingest.numbered_rows(p).select(*ingest.SLOT_KEY)
    joined = rows.join(ingest.latest_subtables(p, usable=False), ingest.SLOT_KEY, "left").join(
        ingest.latest_details(p, usable=False), ingest.SLOT_KEY, "left"
    )
    return joined.select(
        *ingest.SLOT_KEY,
        F.coalesce(F.col("sub.has_subtable"), F.lit(False)).alias("has_subtable"),
        F.coalesce(F.col("sub.sub_rows_text"), F.lit("")).alias("sub_rows_text"),
        F.coalesce("detail_text", F.lit("")).alias("detail_text"),
        F.coalesce("beneficiaries", F.lit("")).alias("beneficiaries"),
    )


def consolidate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column ledger rows the captures yield, without writing them."""
    return ingest.ledger_rows(parsed(spark, tables_dir))


def ingest_captures_to_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, _ = ingest.ingest_captures_to_ledger(spark, tables_dir)
    return ledger


def rows_after_checkpoint(spark: SparkSession, tables_dir: str, capture_id: int = 1) -> DataFrame:
    """Grid rows of one crawl not yet saved according to the ledger's resume points."""
    from claimlens.operators import progress

    resume = progress.resume_points(read_table(spark, tables_dir, "claim_ledger")).select(
        "entity_num", "resume_page", "resume_row"
    )
    caps = read_table(spark, tables_dir, "page_captures").where(
        (F.col("kind") == "list") & (F.col("capture_id") == F.lit(capture_id))
    )
    rows = extract.extract_grid_rows(extract.parse_captures(caps))
    keep = (
        F.col("resume_page").isNull()
        | (F.col("page_no") > F.col("resume_page"))
        | ((F.col("page_no") == F.col("resume_page")) & (F.col("row_idx") >= F.col("resume_row")))
    )
    return rows.join(resume, "entity_num", "left").where(keep).select(
        "snapshot_id", "capture_id", "entity_num", "page_no", "row_idx", "row_pos", "cells"
    )


# ---- capture reports --------------------------------------------------------------


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir, ("list", "catalog"))
    catalog = extract.extract_entity_catalog(p).select(
        "capture_id", F.col("position").alias("entity_num"), "name"
    )
    pages = extract.usable_list_pages(p)
    last = pages.groupBy("capture_id", "entity_num").agg(F.max("page_no").alias("last_page"))
    records = ingest.numbered_rows(p).groupBy("capture_id", "entity_num").agg(F.count(F.lit(1)).alias("records"))
    heads = (
        extract.extract_grid_headers(p)
        .join(pages.select("snapshot_id", "captured_at"), "snapshot_id")
        .groupBy("capture_id", "entity_num")
        .agg(F.min_by("headers", F.struct(F.col("page_no"), -F.unix_micros("captured_at"), -F.col("snapshot_id"))).alias("headers"))
    )
    keys = ["capture_id", "entity_num"]
    return (
        catalog.join(last, keys, "left")
        .join(records, keys, "left")
        .join(heads, keys, "left")
        .select(
            "capture_id",
            F.col("entity_num").cast("bigint").alias("entity_num"),
            "name",
            "last_page",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            "headers",
        )
    )


def record_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir)
    rows = ingest.numbered_rows(p)
    subs = extract.extract_subtables(p).join(
        p.select("snapshot_id", "captured_at"), "snapshot_id"
    )
    sub_latest = ingest.latest(subs, ingest.SLOT_KEY, F.size("rows")).select(
        *ingest.SLOT_KEY, F.col("v").alias("subtable_rows")
    )
    dets = p.where((F.col("kind") == "detail") & F.col("panel_rank").isNotNull())
    det_latest = ingest.latest(dets, ingest.SLOT_KEY, F.coalesce("beneficiaries", F.lit(""))).select(
        *ingest.SLOT_KEY, F.lit(True).alias("has_panel"), (ustrip(F.col("v")) != F.lit("")).alias("has_beneficiaries")
    )
    preview = F.when(F.size("cells") > 0, F.array_join(F.slice("cells", 1, 3), " | ")).otherwise(
        F.lit(layout.PROFILE_PLACEHOLDER)
    )
    return (
        rows.join(sub_latest, ingest.SLOT_KEY, "left")
        .join(det_latest, ingest.SLOT_KEY, "left")
        .select(
            *ingest.SLOT_KEY,
            preview.alias("preview"),
            F.coalesce("subtable_rows", F.lit(0)).cast("int").alias("subtable_rows"),
            F.coalesce("has_panel", F.lit(False)).alias("has_panel"),
            F.coalesce("has_beneficiaries", F.lit(False)).alias("has_beneficiaries"),
        )
    )


def selector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = extract.usable_list_pages(parsed(spark, tables_dir, ("list",)))
    checks = pages.select(F.explode("checks").alias("c")).select("c.*")
    passed = F.when(
        F.col("field") == F.lit("notice"),
        F.coalesce(F.col("value").contains(layout.UNAVAILABLE_NOTICE), F.lit(False)),
    ).otherwise(F.col("rank").isNotNull())
    length = F.when(F.col("rank").isNotNull(), F.length("value"))
    return checks.groupBy("field", F.col("rank").alias("selector_rank")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(passed).alias("passes"),
        F.count_if(~passed).alias("failures"),
        F.min(length).cast("int").alias("min_text_length"),
        F.max(length).cast("int").alias("max_text_length"),
    )


ROW_PARTS = ("expander", "subtable", "detail_button", "panel", "beneficiaries", "close_button")


def row_selector_health(spark: SparkSession, tables_dir: str, rows: int = 2) -> DataFrame:
    """For the first `rows` records of each entity and crawl, whether each row part exists.

    A row missing from the capture counts as one failed precondition for every
    part. Output: one row per part with checked rows, passes and failures.
    """
    p = parsed(spark, tables_dir)
    grid = ingest.latest(
        extract.grid_rows_with_flags(p),
        ingest.SLOT_KEY,
        F.struct("has_expander", "has_detail_button", "page_no"),
    ).select(*ingest.SLOT_KEY, "v.*")
    numbered = ingest.numbered_rows(p).select(*ingest.SLOT_KEY, "record_no")
    entities = extract.usable_list_pages(p).select("capture_id", "entity_num").distinct()
    wanted = entities.select("capture_id", "entity_num", F.explode(F.sequence(F.lit(1), F.lit(rows))).alias("record_no"))
    subs = p.where((F.col("kind") == "subtable") & F.col("container_rank").isNotNull()).groupBy(*ingest.SLOT_KEY).agg(
        F.lit(True).alias("sub_ok")
    )
    dets = p.where(F.col("kind") == "detail").groupBy(*ingest.SLOT_KEY).agg(
        F.bool_or(F.col("panel_rank").isNotNull()).alias("panel_ok"),
        F.bool_or(F.col("benef_rank").isNotNull()).alias("benef_ok"),
        F.bool_or(F.col("close_rank").isNotNull()).alias("close_ok"),
    )
    checked = (
        wanted.join(numbered, ["capture_id", "entity_num", "record_no"], "left")
        .join(grid, ingest.SLOT_KEY, "left")
        .join(subs, ingest.SLOT_KEY, "left")
        .join(dets, ingest.SLOT_KEY, "left")
    )
    present = F.col("row_pos").isNotNull()
    parts = F.array(
        *[
            F.struct(F.lit(name).alias("part"), (present & F.coalesce(c, F.lit(False))).alias("ok"))
            for name, c in zip(
                ROW_PARTS,
                (
                    F.col("has_expander"),
                    F.col("sub_ok"),
                    F.col("has_detail_button"),
                    F.col("panel_ok"),
                    F.col("benef_ok"),
                    F.col("close_ok"),
                ),
            )
        ]
    )
    return (
        checked.select(present.alias("present"), F.explode(parts).alias("x"))
        .groupBy(F.col("x.part").alias("part"))
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if("x.ok").alias("passes"),
            F.count_if(~F.col("x.ok")).alias("failures"),
            F.count_if(~F.col("present")).alias("rows_missing"),
        )
    )


def grid_preview(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    pages = extract.usable_list_pages(parsed(spark, tables_dir, ("list",))).where(F.size("grid_rows") > 0)
    return pages.select(
        "snapshot_id",
        F.size("grid_rows").cast("bigint").alias("rows_on_page"),
        F.posexplode(F.slice("grid_rows", 1, n)).alias("row_idx", "r"),
    ).select(
        "snapshot_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        "rows_on_page",
        F.array_join(F.filter("r.cells", lambda c: c != F.lit("")), " | ").alias("preview"),
    )


def selector_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from claimlens.functions.text import utc_day

    lists = parsed(spark, tables_dir, ("list",))
    ok = ~F.col("truncated") & (F.col("has_grid") | F.col("has_notice"))
    names = [f for f, _ in page_html.PROFILE_FIELDS] + ["footer"]
    rows = lists.select(
        utc_day("captured_at").alias("day"),
        ok.alias("ok"),
        F.explode(F.filter("checks", lambda c: c["field"].isin(*names))).alias("c"),
    ).select("day", F.col("c.field").alias("field"), F.when(F.col("ok"), F.col("c.rank")).alias("rank"))
    agg = rows.groupBy("day", "field").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("rank") == 1).alias("primary"),
        F.count_if(F.col("rank") > 1).alias("fallback"),
        F.count_if(F.col("rank").isNull()).alias("missing"),
    )
    return agg.withColumn(
        "fallback_share", ((F.col("fallback") + F.col("missing")) / F.col("pages")).cast("double")
    )


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    heads = extract.extract_grid_headers(parsed(spark, tables_dir, ("list",)))
    keys = ["capture_id", "entity_num"]
    freq = heads.groupBy(*keys, "headers").agg(
        F.count(F.lit(1)).alias("n"), F.min("page_no").alias("first_page")
    )
    usual = freq.groupBy(*keys).agg(
        F.max_by("headers", F.struct(F.col("n"), -F.col("first_page"))).alias("usual_headers")
    )
    return heads.join(usual, keys).where(F.col("headers") != F.col("usual_headers")).select(
        "snapshot_id", *keys, "page_no", "headers", "usual_headers", "n_blank_dropped"
    )


def _missing_pages(p: DataFrame) -> DataFrame:
    keys = ["capture_id", "entity_num"]
    totals = extract.extract_declared_totals(p).groupBy(*keys).agg(F.max("declared_total").alias("declared_total"))
    closed = extract.flag_unavailable(p).where(F.col("unavailable")).select(*keys)
    expected_pages = F.ceil(F.col("declared_total") / F.lit(layout.PAGE_SIZE))
    expected = (
        totals.where(F.col("declared_total").isNotNull() & (expected_pages >= 1))
        .join(closed, keys, "left_anti")
        .select(*keys, "declared_total", F.explode(F.sequence(F.lit(1), expected_pages.cast("int"))).alias("page_no"))
    )
    present = (
        extract.usable_list_pages(p)
        .where(F.col("has_grid") | F.col("empty_message"))
        .select(*keys, "page_no")
        .distinct()
    )
    return expected.join(present, [*keys, "page_no"], "left_anti").select(
        *keys, F.col("page_no").cast("int").alias("page_no"), "declared_total"
    )


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _missing_pages(parsed(spark, tables_dir, ("list",)))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir)
    keys = ["capture_id", "entity_num", "page_no", "row_pos", "need"]
    missing = _missing_pages(p).select(
        "capture_id", "entity_num", "page_no", F.lit(None).cast("int").alias("row_pos"), F.lit("page").alias("need")
    )
    bad_lists = ingest.quarantine(p, unplaced=False).where(F.col("kind") == "list").select(
        "capture_id", "entity_num", "page_no", F.lit(None).cast("int").alias("row_pos"), F.lit("page").alias("need")
    )
    rows = ingest.numbered_rows(p).select(*ingest.SLOT_KEY, "page_no")
    needs = []
    for kind, found in (("subtable", "container_rank"), ("detail", "panel_rank")):
        usable = (
            p.where((F.col("kind") == kind) & ~F.col("truncated") & F.col(found).isNotNull())
            .select(*ingest.SLOT_KEY)
            .distinct()
        )
        needs.append(
            rows.join(usable, ingest.SLOT_KEY, "left_anti").select(
                "capture_id", "entity_num", "page_no", "row_pos", F.lit(kind).alias("need")
            )
        )
    out = missing.unionByName(bad_lists)
    for n in needs:
        out = out.unionByName(n)
    return out.distinct().select(*keys)


def repeated_page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures of one page or fragment repeated within a crawl, and whether their markup differs.

    Markup is compared through its SHA-256 digest, so the shuffle carries
    64 characters per capture instead of the page.
    """
    caps = read_table(spark, tables_dir, "page_captures")
    keys = ["capture_id", "entity_num", "kind", "page_no", "row_pos"]
    return (
        caps.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.sha2("html", 256)).alias("distinct_html"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )


def capture_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = parsed(spark, tables_dir, ("list",))
    latest = extract.usable_list_pages(p).groupBy("entity_num").agg(
        F.max("captured_at").alias("last_captured_at"),
        F.max_by("capture_id", F.struct("captured_at", "snapshot_id")).alias("last_capture_id"),
    )
    ends = extract.detect_last_page(p).select(
        F.col("capture_id").alias("last_capture_id"), "entity_num", "reached_end"
    )
    return latest.join(ends, ["last_capture_id", "entity_num"], "left").select(
        "entity_num", "last_captured_at", "last_capture_id", "reached_end"
    )


def profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile fields that changed between consecutive crawls of an entity.

    The window holds one row per crawl of an entity, a small bounded group.
    """
    prof = extract.extract_entity_profiles(parsed(spark, tables_dir, ("list",)))
    w = Window.partitionBy("entity_num").orderBy("capture_id")
    fields = [f for f, _ in page_html.PROFILE_FIELDS]
    prev = prof.select(
        "entity_num",
        "capture_id",
        F.lag("capture_id").over(w).alias("from_capture"),
        *fields,
        *[F.lag(f).over(w).alias(f"old_{f}") for f in fields],
    ).where(F.col("from_capture").isNotNull())
    changes = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"), F.col(f).alias("new_value"))
            for f in fields
        ]
    )
    return (
        prev.select("entity_num", "from_capture", F.col("capture_id").alias("to_capture"), F.explode(changes).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select(
            "entity_num",
            F.col("from_capture").cast("int").alias("from_capture"),
            F.col("to_capture").cast("int").alias("to_capture"),
            "c.field",
            "c.old_value",
            "c.new_value",
        )
    )


# ---- claims across crawls ----------------------------------------------------------


def _snapshots_and_ends(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    from claimlens.operators import history

    p = parsed(spark, tables_dir)
    snaps = storage.materialize(history.claim_snapshots(ingest.ledger_rows(p, number=False)))
    ends = extract.detect_last_page(p).where(F.col("reached_end")).select("capture_id", "entity_num")
    return snaps, ends


def claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from claimlens.operators import history

    snaps, _ = _snapshots_and_ends(spark, tables_dir)
    return history.claim_history(snaps)


def capture_diff(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    from claimlens.operators import history

    snaps, ends = _snapshots_and_ends(spark, tables_dir)
    return history.capture_diff(snaps, ends, a, b)


def queue_rank_movement(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    from claimlens.operators import history

    snaps, ends = _snapshots_and_ends(spark, tables_dir)
    return history.queue_rank_movement(snaps, ends, a, b)


def claim_payment_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims newly paid or dropped from the queue between consecutive complete crawls of an entity."""
    from claimlens.operators import history

    snaps, ends = _snapshots_and_ends(spark, tables_dir)
    return history.payment_progress(snaps, ends)


def queue_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims that passed still-waiting claims between consecutive complete crawls of an entity."""
    from claimlens.operators import history

    snaps, ends = _snapshots_and_ends(spark, tables_dir)
    return history.queue_jumps(snaps, ends)


def rank_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from claimlens.operators import history

    p = parsed(spark, tables_dir)
    rows = ingest.numbered_rows(p).select(*ingest.SLOT_KEY, "page_no")
    subs = ingest.latest_subtables(p)
    raw = ustrip(F.try_element_at(F.col("sub.fields"), F.lit(layout.QUEUE_RANK_KEY)))
    ranked = rows.join(subs, ingest.SLOT_KEY).select(
        *ingest.SLOT_KEY,
        "page_no",
        F.when(raw.rlike("^[0-9]+$"), raw.try_cast("bigint")).alias("rank"),
    ).where(F.col("rank").isNotNull())
    return history.rank_order_violations(ranked)


def amount_ahead_in_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and money that stand before each claim still listed, after merging every crawl."""
    from claimlens.operators import history
    from claimlens.plans import register

    return history.amount_ahead(register.current_claims(spark, tables_dir).where("active"))


def mixed_claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose grid row, subtable and detail panel describe different claims."""
    return consistency.mixed_claim_rows(ingest.ledger_rows(parsed(spark, tables_dir), number=False))


# ---- declared totals from footers --------------------------------------------------


#: Sequence numbers of footer readings start here, after all those of the log.
FOOTER_SEQ = 2**60


def validate_declared_totals(
    spark: SparkSession, tables_dir: str, missing: str = "skip", log_dir: str | None = None
) -> DataFrame:
    """Read footer totals, append them to a declared-totals log, publish the latest per entity.

    `log_dir` keeps the whole log; only readings that it lacks are added, so a
    second run adds nothing. Among equal times a footer reading wins.
    """
    from claimlens.operators import totals

    log = storage.StoredTable(spark, log_dir or storage.new_work_dir(spark, "declared_totals_log"), schemas.DECLARED_TOTALS_LOG)
    readings = ingest.footer_readings(parsed(spark, tables_dir, ("list",)), missing).select(
        (F.lit(FOOTER_SEQ) + F.col("snapshot_id")).alias("seq"),
        "entity_num", "principal_debtor", "debtor", "declared_total", "extracted_at", "worker_id",
    )
    every = read_table(spark, tables_dir, "declared_totals_log").unionByName(readings)
    new = storage.materialize(every.join(log.read().select("seq"), "seq", "left_anti"), "new-readings")
    if not new.isEmpty():
        log.add(uuid.uuid4().hex, new)
    return totals.upsert_declared_totals(log.read(), "skip").select(*totals.TOTALS_COLUMNS[:-1])


# ---- workbook export -----------------------------------------------------------------

# Record fields before and after the columns of the discovered keys.
EXPORT_FIRST = (
    "entity_num", *(f for f, _ in page_html.PROFILE_FIELDS), "list_available", "record_no", "page_no", "row_pos",
)
EXPORT_LAST = ("has_subtable", "beneficiaries", "sub_rows_text")

#: Up to so many keys, the export is one sheet; more than that are spread over sheets of this width.
SHEET_KEYS = 1000


def _write_further_sheets(records: DataFrame, rare: DataFrame, main_keys: list[str], out: str) -> None:
    """Write the columns of rare keys as CSV tables, `SHEET_KEYS` to a sheet, in order of first appearance.

    A sheet lists only the records that have one of its keys, so all sheets
    together grow with the records. Their first row holds the column names.
    """
    place = "key string, i bigint"
    numbered = rare.orderBy("first", "key").select("key").rdd.zipWithIndex().map(lambda x: (x[0].key, x[1])).toDF(place)
    places = storage.materialize(
        numbered.select("key", F.floor(F.col("i") / SHEET_KEYS).cast("int").alias("sheet"), (F.col("i") % SHEET_KEYS).alias("at"))
    )
    position = ["capture_id", "entity_num", "row_pos"]
    own = F.map_filter("fields", lambda k, _: ~k.isin(main_keys))
    values = records.select(*position, F.explode(own).alias("key", "value")).join(places, "key").drop("key")
    names = places.select("sheet", "at", F.col("key").alias("value"))
    rows = values.unionByName(names, allowMissingColumns=True).groupBy("sheet", *position).agg(
        F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("cells")
    )
    rows.repartition(places.count() // SHEET_KEYS + 1, "sheet").sortWithinPartitions("sheet", *position).select(
        "sheet",
        *[F.coalesce(F.col(c).cast("string"), F.lit(c)).alias(c) for c in position],
        *[F.coalesce(F.col("cells")[F.lit(i).cast("bigint")], F.lit("")).alias(f"key_{i}") for i in range(SHEET_KEYS)],
    ).write.partitionBy("sheet").csv(out)


def export_wide(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Workbook export of the captured records: one column per discovered field key.

    Grid labels, subtable keys and detail fields are merged per record (later
    sources win, so the panel's status replaces the grid's). The key list is
    discovered from the data in order of first appearance; a record without a
    key shows "". Booleans read Sim/Não. Written as CSV with a header.

    Malformed subtables show values where labels belong, so keys can grow with
    the records. Beyond `SHEET_KEYS` keys, those in fewer than one of `SHEET_KEYS`
    records get their columns on further sheets, in the folder `target`-further-sheets;
    the returned rows hold them in the map `other_fields`.
    """
    from pyspark.sql import types as T

    p = parsed(spark, tables_dir)
    entries = ", ".join(f"map_entries(coalesce({m}, cast(map() as map<string,string>)))" for m in ("grid", "sub.fields", "details"))
    rec = ingest.joined_records(p).select(
        "capture_id",
        "entity_num",
        "row_pos",
        "page_no",
        "record_no",
        *[F.coalesce(F.col(f"profile.{f}"), F.lit(layout.PROFILE_PLACEHOLDER)).alias(f) for f, _ in page_html.PROFILE_FIELDS],
        F.coalesce(~F.col("profile.unavailable"), F.lit(True)).alias("list_available"),
        F.coalesce(F.col("sub.has_subtable"), F.lit(False)).alias("has_subtable"),
        F.coalesce("beneficiaries", F.lit("")).alias("beneficiaries"),
        F.coalesce(F.col("sub.sub_rows_text"), F.lit("")).alias("sub_rows_text"),
        reshape.last_wins_map(f"concat({entries})").alias("fields"),
    )
    rec = storage.materialize(rec)
    order = F.struct("capture_id", "entity_num", "row_pos")
    found = storage.materialize(
        rec.select(order.alias("o"), F.explode(F.map_keys("fields")).alias("key"))
        .groupBy("key")
        .agg(F.min("o").alias("first"), F.count(F.lit(1)).alias("n"))
    )
    one_sheet = found.count() <= SHEET_KEYS
    common = F.lit(True) if one_sheet else F.col("n") * SHEET_KEYS >= rec.count()
    keys = [r.key for r in found.where(common).orderBy("first", "key").collect()]

    def shown(name: str) -> Column:
        c = F.col(name)
        if isinstance(rec.schema[name].dataType, T.BooleanType):
            c = F.when(c, F.lit("Sim")).when(~c, F.lit("Não"))
        return F.coalesce(c.cast("string"), F.lit(""))

    columns = [
        *[shown(f).alias(f) for f in EXPORT_FIRST],
        *[F.coalesce(F.col("fields")[k], F.lit("")).alias(k) for k in keys],
        *[shown(f).alias(f) for f in EXPORT_LAST],
    ]
    out = target or storage.new_work_dir(spark, "export_wide")
    rows = rec.orderBy(order)
    rows.select(*columns).write.option("header", "true").csv(out)
    if one_sheet:
        return rows.select(*columns)
    _write_further_sheets(rec, found.where(~common), keys, f"{out}-further-sheets")
    return rows.select(*columns, F.map_filter("fields", lambda k, _: ~k.isin(keys)).alias("other_fields"))
