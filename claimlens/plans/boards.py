"""Reports for those who run the crawls and follow the queues, from the register's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import storage
from claimlens.operators import boards, history
from claimlens.plans import capture_jobs, ingest, ledger_audit, ledger_jobs, register
from claimlens.plans.parsed_captures import parsed
from claimlens.sources.tables import read_table


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a crawl: which debtors' lists it read whole, in part or not at all."""
    return boards.crawl_coverage(
        capture_jobs.extract_entity_catalog(spark, tables_dir),
        read_table(spark, tables_dir, "crawl_attempts"),
        read_table(spark, tables_dir, "page_captures"),
        capture_jobs.flag_unavailable(spark, tables_dir),
        capture_jobs.detect_last_page(spark, tables_dir),
        capture_jobs.missing_pages(spark, tables_dir),
    )


def register_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board: what queue, event log, site and ledger say of each debtor, and where they disagree."""
    return boards.status_board(
        read_table(spark, tables_dir, "control_rows"),
        read_table(spark, tables_dir, "declared_totals_log"),
        ledger_jobs.entity_status(spark, tables_dir),
        ledger_jobs.reconcile_totals(spark, tables_dir),
        ledger_audit.verdict_by_entity(spark, tables_dir),
    )


def forecast_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each claim still listed must wait, by the pace of its debtor's queue between crawls."""
    columns = ["capture_id", *history.KEY, "row_pos", "sub_open_rank", "sub_face_value", "face_value", "claim_status", "created_at"]
    rows = storage.materialize(ingest.ledger_rows(parsed(spark, tables_dir), number=False).select(*columns), "crawled-claims")
    times = rows.groupBy("capture_id", "entity_num").agg(F.min("created_at").alias("at"))
    claims = register.current_claims(spark, tables_dir).where("active")
    return boards.waiting_times(claims, history.claim_snapshots(rows), times)
