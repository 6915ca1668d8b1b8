"""Captured pages -> ledger rows, and the replay-safe append to the ledger table.

Plan: one HTML pass over all captures (materialized once, since list pages,
subtables, details and the quarantine all read it); then per-slot
deduplication, per-entity profiles, fragment attachment and record numbers,
all as partial aggregates and equi-joins on (capture_id, entity_num, row_pos),
so a debtor with a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import layout, schemas, storage
from claimlens.operators import extract, reshape
from claimlens.operators.numbering import record_numbers
from claimlens.plans import parsed_captures

SLOT_KEY = ["capture_id", "entity_num", "row_pos"]

# Ledger ids pack (capture_id, entity_num, row_pos) into one ordered long.
ID_CAPTURE_FACTOR = 10**14
ID_ENTITY_FACTOR = 10**8
MAX_CAPTURE_ID = 92_233
MAX_ENTITY_NUM = 10**6 - 1
MAX_ROW_POS = 10**8 - 1


def ledger_id(capture_id: Column, entity_num: Column, row_pos: Column) -> Column:
    """Ledger id that capture, entity and position alone decide; ordered like them.

    Rows beyond the packed ranges get a negative id, a hash of the three.
    """
    in_range = (
        capture_id.between(0, MAX_CAPTURE_ID)
        & entity_num.between(0, MAX_ENTITY_NUM)
        & row_pos.between(0, MAX_ROW_POS)
    )
    packed = (
        capture_id.cast("bigint") * F.lit(ID_CAPTURE_FACTOR)
        + entity_num.cast("bigint") * F.lit(ID_ENTITY_FACTOR)
        + row_pos.cast("bigint")
    )
    hashed = F.xxhash64(capture_id.cast("bigint"), entity_num.cast("bigint"), row_pos.cast("bigint"))
    return F.when(in_range, packed).otherwise(hashed.bitwiseOR(F.lit(-(2**63)))).cast("bigint")


def latest(df: DataFrame, key: list[str], value: Column) -> DataFrame:
    """Per key, `value` of the row with the latest captured_at, then highest snapshot_id.

    Few captures share a key, so rows are dealt out by key first: sorting whole input
    splits to combine them there would take much memory and save nothing. Rows that
    lack a part of the key have no slot and are left out.
    """
    order = F.struct(F.col("captured_at"), F.col("snapshot_id"))
    rows = df.dropna(subset=key).select(*key, value.alias("v"), order.alias("o"))
    return rows.repartition(*key).groupBy(*key).agg(F.max_by("v", "o").alias("v"))


def quarantine(parsed: DataFrame, unplaced: bool = True) -> DataFrame:
    """Captures extraction cannot use, with the first reason that applies.

    With `unplaced`, readable list pages without an entity or page number are
    among them, since their rows have no place in a list.
    """
    list_keys = parsed.where(F.col("kind") == "list")
    no_place = F.lit(unplaced) & (F.col("kind") == "list") & (F.col("entity_num").isNull() | F.col("page_no").isNull())
    return (
        extract.with_reason(parsed, list_keys)
        .withColumn("reason", F.coalesce("reason", F.when(no_place, F.lit("no_place"))))
        .where(F.col("reason").isNotNull())
        .select("snapshot_id", "capture_id", "entity_num", "kind", "page_no", "row_pos", "reason")
    )


def kept_grid_rows(parsed: DataFrame) -> DataFrame:
    """One grid row per slot: the one on the latest captured list page, with its page's headers.

    A list page without an entity or page number gives rows that have no slot;
    they cannot become ledger rows, and the page is listed in the quarantine.
    """
    rows = extract.grid_rows_with_flags(parsed).where(
        F.col("entity_num").isNotNull() & F.col("row_pos").isNotNull()
    )
    value = F.struct("page_no", "row_idx", "snapshot_id", "captured_at", "cells", "headers")
    return latest(rows, SLOT_KEY, value).select(*SLOT_KEY, "v.*")


def numbered_rows(parsed: DataFrame) -> DataFrame:
    kept = kept_grid_rows(parsed)
    numbers = record_numbers(kept.select(*SLOT_KEY, "page_no"), ["capture_id", "entity_num"])
    return kept.join(numbers, SLOT_KEY)


def _fragments(parsed: DataFrame, kind: str, found: str, usable: bool) -> DataFrame:
    of_kind = parsed.where(F.col("kind") == kind)
    return of_kind.where(~F.col("truncated") & F.col(found).isNotNull()) if usable else of_kind


def latest_subtables(parsed: DataFrame, usable: bool = True) -> DataFrame:
    """The latest subtable of each slot (by default of the usable ones), flattened."""
    subs = _fragments(parsed, "subtable", "container_rank", usable)
    won = latest(subs, SLOT_KEY, F.struct("sub_headers", "sub_rows")).select(*SLOT_KEY, "v.*")
    return reshape.with_flat_subtable(won, "sub_headers", "sub_rows", "sub").select(
        *SLOT_KEY, "sub", F.size("sub_rows").alias("sub_n_rows")
    )


def latest_details(parsed: DataFrame, usable: bool = True) -> DataFrame:
    """The latest detail panel of each slot (by default of the usable ones), with its labelled fields as a map."""
    dets = _fragments(parsed, "detail", "panel_rank", usable)
    return latest(dets, SLOT_KEY, F.struct("detail_text", "beneficiaries")).select(
        *SLOT_KEY,
        F.col("v.detail_text").alias("detail_text"),
        F.col("v.beneficiaries").alias("beneficiaries"),
        reshape.detail_field_map("v.detail_text").alias("details"),
    )


def entity_profiles(parsed: DataFrame) -> DataFrame:
    """Profile of the lowest page, and whether any page of the entity is closed."""
    pages = extract.usable_list_pages(parsed).select(
        "capture_id",
        "entity_num",
        "has_notice",
        F.struct(*extract.profile_columns(), F.col("has_notice").alias("unavailable")).alias("p"),
        extract.first_page_order().alias("o"),
    )
    return pages.groupBy("capture_id", "entity_num").agg(
        F.min_by("p", "o").alias("profile"), F.bool_or("has_notice").alias("any_notice")
    )


def consolidate(rows: DataFrame) -> DataFrame:
    """Nested row parts -> the 44 ledger columns plus id, capture_id and created_at.

    Later sources overwrite earlier ones: profile, position, grid, subtable,
    detail fields (whose status overwrites the grid's, even when blank), then
    beneficiaries.
    """
    grid = F.col("grid")
    sub_fields = F.coalesce(F.col("sub.fields"), F.create_map().cast("map<string,string>"))
    details = F.coalesce(F.col("details"), F.create_map().cast("map<string,string>"))
    prefix = layout.SUBTABLE_PREFIX

    cols: dict[str, Column] = {
        "entity_num": F.col("entity_num"),
    }
    for field, _ in extract.page_html.PROFILE_FIELDS:
        cols[field] = F.coalesce(F.col(f"profile.{field}"), F.lit(layout.PROFILE_PLACEHOLDER))
    cols["list_available"] = F.coalesce(~F.col("profile.unavailable"), F.lit(True))
    cols["record_no"] = F.col("record_no")
    cols["page_no"] = F.col("page_no")
    cols["row_pos"] = F.col("row_pos")
    for label, column in layout.GRID_COLUMNS:
        cols[column] = F.try_element_at(grid, F.lit(label))
    status_from_detail = F.try_element_at(details, F.lit(layout.STATUS_FIELD))
    cols["claim_status"] = F.when(
        F.map_contains_key(details, F.lit(layout.STATUS_FIELD)), status_from_detail
    ).otherwise(cols["claim_status"])
    cols["has_subtable"] = F.coalesce(F.col("sub.has_subtable"), F.lit(False))
    for key, column in layout.SUBTABLE_COLUMNS:
        cols[column] = F.try_element_at(sub_fields, F.lit(prefix + key))
    for field, column in layout.DETAIL_COLUMNS:
        cols[column] = F.coalesce(F.try_element_at(details, F.lit(field)), F.lit(""))
    cols["beneficiaries"] = F.coalesce(F.col("beneficiaries"), F.lit(""))
    cols["sub_rows_text"] = F.coalesce(F.col("sub.sub_rows_text"), F.lit(""))

    ordered = [cols[name].cast(dt).alias(name) for name, dt in schemas.LEDGER_WRITTEN]
    return rows.select(
        ledger_id(F.col("capture_id"), F.col("entity_num"), F.col("row_pos")).alias("id"),
        F.col("capture_id").cast("int").alias("capture_id"),
        *ordered,
        F.col("captured_at").alias("created_at"),
    )


def ledger_rows(parsed: DataFrame, number: bool = True) -> DataFrame:
    """Ledger rows (one per capture and slot) from parsed captures.

    With number=False the record numbers are left NULL, as in streaming, where
    a micro-batch does not see the earlier pages of an entity.
    """
    return consolidate(joined_records(parsed, number))


def joined_records(parsed: DataFrame, number: bool = True) -> DataFrame:
    """Each kept grid row with its grid map, subtable, detail fields and entity profile."""
    rows = numbered_rows(parsed) if number else kept_grid_rows(parsed).withColumn(
        "record_no", F.lit(None).cast("int")
    )
    rows = rows.withColumn(
        "grid", reshape.bound_cells("coalesce(headers, cast(array() as array<string>))", "cells")
    )
    profiles = entity_profiles(parsed)
    joined = (
        rows.join(latest_subtables(parsed), SLOT_KEY, "left")
        .join(latest_details(parsed), SLOT_KEY, "left")
        .join(profiles, ["capture_id", "entity_num"], "left")
        .where(~F.coalesce(F.col("any_notice"), F.lit(False)))
    )
    return joined


def footer_readings(p: DataFrame, missing: str = "skip") -> DataFrame:
    """One declared-total reading per (entity, crawl), from its lowest usable list page."""
    pages = extract.usable_list_pages(p).select(
        "capture_id",
        "entity_num",
        F.struct(
            F.col("entity_num"),
            *[c for c in extract.profile_columns() if c is not None],
            extract.declared_total(
                F.when(extract._check("footer")["rank"].isNotNull(), extract._check("footer")["value"])
            ).alias("declared_total"),
            F.col("captured_at").alias("extracted_at"),
            F.col("snapshot_id"),
        ).alias("r"),
        extract.first_page_order().alias("o"),
    )
    first = pages.groupBy("capture_id", "entity_num").agg(F.min_by("r", "o").alias("r")).select("r.*")
    readings = first.select(
        "entity_num",
        "principal_debtor",
        "debtor",
        "declared_total",
        "extracted_at",
        F.lit(None).cast("string").alias("worker_id"),
        "snapshot_id",
    )
    if missing == "zero":
        return readings.withColumn("declared_total", F.coalesce("declared_total", F.lit(0).cast("bigint")))
    if missing == "skip":
        return readings.where(F.col("declared_total").isNotNull())
    raise ValueError("missing must be 'skip' or 'zero'")


def append_ledger(
    spark: SparkSession, rows: DataFrame, target: str, partition_by: list[str] | None = None
) -> int:
    """Append rows whose id the target lacks; return how many were added.

    Repeated ids in the input are added once (the earliest created_at). The new
    rows are materialized once so that counting and writing see the same set.
    """
    columns = rows.columns
    first = rows.groupBy("id").agg(
        F.min_by(F.struct(*columns), F.struct("created_at")).alias("r")
    ).select("r.*")
    existing = _existing_ids(spark, target)
    new = first if existing is None else first.join(existing, "id", "left_anti")
    new = storage.materialize(new)
    added = new.count()
    if added:
        writer = new.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
    return added


def _existing_ids(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target).select("id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def ingest_captures_to_ledger(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, quarantine_dir: str | None = None
) -> tuple[DataFrame, list[int]]:
    """Run the batch ingest twice (the second run must add nothing).

    Returns the ledger table and the rows added by each run.
    """
    out = ledger_dir or storage.new_work_dir(spark, "ledger")
    qdir = quarantine_dir or storage.new_work_dir(spark, "quarantine")
    parsed = parsed_captures.parsed(spark, tables_dir)
    quarantine(parsed).write.mode("append").parquet(qdir)
    rows = storage.materialize(ledger_rows(parsed))
    added = [append_ledger(spark, rows, out, ["capture_id"]) for _ in range(2)]
    return spark.read.schema(schemas.INGESTED_LEDGER).parquet(out), added
