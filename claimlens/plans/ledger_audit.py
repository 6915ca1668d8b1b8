"""Audit jobs over a ledger table folder: each reads claim_ledger and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.operators import audit
from claimlens.sources.tables import scan_ledger


def audit_base(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    """Normalized ledger rows (the audit base), optionally for one entity."""
    return audit.normalize_ledger(scan_ledger(spark, tables_dir, entity_num))


def repeated_items(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    return audit.audit_repeated_items(audit_base(spark, tables_dir, entity_num))


def same_slot_repeats(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    return audit.audit_same_slot_repeats(audit_base(spark, tables_dir, entity_num))


def unstable_slots(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    return audit.audit_unstable_slots(audit_base(spark, tables_dir, entity_num))


def summary(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    return audit.audit_summary(audit_base(spark, tables_dir, entity_num))


def verdict_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_verdict_by_entity(audit_base(spark, tables_dir))


def sections(spark: SparkSession, tables_dir: str, entity_num: int | None = None) -> DataFrame:
    return audit.audit_sections(audit_base(spark, tables_dir, entity_num))


def top_findings(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return audit.audit_top_findings(sections(spark, tables_dir), k)


def audit_report(
    spark: SparkSession,
    tables_dir: str,
    limit: int = 400,
    entity_num: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The flagship report: write it as a table and return it in report order."""
    report = audit.ledger_audit_report(sections(spark, tables_dir, entity_num), limit)
    out = out_dir or storage.new_work_dir(spark, "audit_report")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).orderBy(*audit.report_order())


def audit_report_lazy(spark: SparkSession, tables_dir: str, limit: int = 400) -> DataFrame:
    """The flagship report as a lazy DataFrame, without writing it."""
    return audit.ledger_audit_report(sections(spark, tables_dir), limit)
