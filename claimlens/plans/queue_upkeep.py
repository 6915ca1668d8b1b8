"""Upkeep of the extraction queue between runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import layout, schemas, storage
from claimlens.operators import extract, progress
from claimlens.plans import register
from claimlens.plans.parsed_captures import parsed
from claimlens.sources.tables import read_table


def prepare_extraction_queue(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    idle: dt.timedelta = dt.timedelta(hours=6),
    target: str | None = None,
) -> DataFrame:
    """Add newly listed debtors to the queue and put unfinished ones back to pending; returns each row's reason.

    `target` keeps the control table: its newest version is updated, and on the first
    run the given one. `as_of` is the latest event's time unless given. Rows that the
    update leaves as they are have no reason, so running it again changes nothing
    and writes no version.
    """
    table = storage.StoredTable(spark, target or storage.new_work_dir(spark, "control"), schemas.CONTROL_ROWS)
    versions = len(table.parts())
    control = table.last() if versions else read_table(spark, tables_dir, "control_rows")
    events = read_table(spark, tables_dir, "progress_events")
    names = extract.extract_entity_catalog(parsed(spark, tables_dir, ("catalog",)))
    newest = names.agg(F.max("capture_id").alias("capture_id"))
    catalog = names.join(newest, "capture_id").select(F.col("position").alias("entity_num"), F.col("name").alias("principal_debtor"))
    report = register.update_register_by_crawl(spark, tables_dir)
    agreement = report.groupBy("entity_num").agg(F.max_by("class", "capture_id").alias("class"))
    short = agreement.where(F.col("class") == "short").select("entity_num")
    prepared = storage.materialize(progress.prepare_queue(control, events, catalog, short, as_of, idle), "queue")
    if not versions or not prepared.where(F.col("reason").isNotNull()).isEmpty():
        table.add(f"version-{versions:08d}", prepared)
    start = F.when(F.col("status") == layout.STATUS_PENDING, F.coalesce("last_page", F.lit(0)) + 1)
    return prepared.select("id", "entity_num", "principal_debtor", "status", "reason", start.cast("int").alias("start_page"))
