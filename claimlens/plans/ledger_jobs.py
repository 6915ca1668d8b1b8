"""Jobs over the ledger, the declared-totals log, the progress log and the control table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas, storage
from claimlens.operators import audit, claims, progress, totals
from claimlens.plans import ingest
from claimlens.sources.tables import read_table, scan_ledger


def _base(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return audit.normalize_ledger(read_table(spark, tables_dir, "claim_ledger"), extra=extra)


# ---- storage ----------------------------------------------------------------------


def append_ledger_twice(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the ledger to an empty table, then again: the second call must add nothing."""
    out = target or storage.new_work_dir(spark, "ledger_append")
    rows = read_table(spark, tables_dir, "claim_ledger")
    added = [ingest.append_ledger(spark, rows, out) for _ in range(2)]
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(added)], "call_no int, rows_added bigint"
    )


EARLIER_EXPORT_BEFORE = "2026-02-01T00:00:00Z"


def append_evolving(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """An earlier export without two columns, then newer rows with all of them, in one folder.

    Both are appended to the same Parquet folder and read back with
    mergeSchema, so columns are the union and a missing column reads as NULL.
    """
    out = target or storage.new_work_dir(spark, "export")
    ledger = read_table(spark, tables_dir, "claim_ledger")
    cutoff = F.lit(EARLIER_EXPORT_BEFORE).cast("timestamp")
    earlier = ledger.where(F.col("created_at") < cutoff).drop("sub_rows_text", "beneficiaries")
    newer = ledger.where(~(F.col("created_at") < cutoff) | F.col("created_at").isNull())
    earlier.write.mode("append").parquet(out)
    newer.write.mode("append").parquet(out)
    merged = spark.read.option("mergeSchema", "true").parquet(out)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CLAIM_LEDGER.fields])


def column_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.column_width_profile(read_table(spark, tables_dir, "claim_ledger"))


def ledger_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.ledger_fill_rates(read_table(spark, tables_dir, "claim_ledger"))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.resume_points(read_table(spark, tables_dir, "claim_ledger"))


def resume_points_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.resume_points_global(read_table(spark, tables_dir, "claim_ledger"))


# ---- claims -------------------------------------------------------------------------


def canonical_claims(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the canonical-claims table and return it."""
    out = target or storage.new_work_dir(spark, "canonical_claims")
    claims.canonical_claims(_base(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def due_year_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.due_year_backlog(claims.canonical_claims(_base(spark, tables_dir, ["due", "nature"]), ["due", "nature"]))


def face_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.face_value_totals(claims.canonical_claims(_base(spark, tables_dir)))


def beneficiary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.beneficiary_index(read_table(spark, tables_dir, "claim_ledger"))


def top_creditors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return claims.top_creditors(claims.canonical_claims(_base(spark, tables_dir, ["creditor"]), ["creditor"]), k)


def approx_top_creditors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return claims.approx_top_creditors(
        claims.canonical_claims(_base(spark, tables_dir, ["creditor"]), ["creditor"]), k
    )


def approx_distinct_items_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.approx_distinct_items_by_entity(_base(spark, tables_dir))


def approx_face_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.approx_face_value_quantiles(claims.canonical_claims(_base(spark, tables_dir)))


def claim_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.claim_identity_components(_base(spark, tables_dir))


def cumulative_resave_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return claims.cumulative_resave_batches(read_table(spark, tables_dir, "claim_ledger"))


# ---- progress -----------------------------------------------------------------------


def entity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.entity_status(
        read_table(spark, tables_dir, "control_rows"), read_table(spark, tables_dir, "progress_events")
    )


def extraction_backlog(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return progress.extraction_backlog(read_table(spark, tables_dir, "control_rows"), n)


def validation_backlog(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return progress.validation_backlog(read_table(spark, tables_dir, "control_rows"), n)


def queue_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.queue_status_counts(read_table(spark, tables_dir, "control_rows"))


def worker_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.worker_throughput(read_table(spark, tables_dir, "progress_events"))


def stalled_entities(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, idle: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Entities stuck in processing; as_of defaults to the last event time in the log."""
    events = read_table(spark, tables_dir, "progress_events")
    if as_of is None:
        as_of = events.agg(F.max("ts")).head()[0]
        if as_of is None:
            return progress.stalled_entities(events.limit(0), dt.datetime(1970, 1, 1), idle)
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return progress.stalled_entities(events, as_of, idle)


def entity_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.entity_run_durations(read_table(spark, tables_dir, "progress_events"))


# ---- declared totals ----------------------------------------------------------------


def upsert_declared_totals(spark: SparkSession, tables_dir: str, missing: str = "skip", target: str | None = None) -> DataFrame:
    """Merge the declared-totals log into the stored current totals, and return these.

    Each version of the stored table is a part of its own; a log that changes
    nothing adds none.
    """
    table = storage.StoredTable(spark, target or storage.new_work_dir(spark, "declared_totals"), schemas.DECLARED_TOTALS_LOG)
    stored = table.last()
    log = read_table(spark, tables_dir, "declared_totals_log")
    current = storage.materialize(totals.upsert_declared_totals(stored.unionByName(log), missing), "declared-totals")
    if not table.parts() or not current.select(*stored.columns).exceptAll(stored).isEmpty():
        table.add(f"version-{len(table.parts()):08d}", current)
    return table.last().select(*totals.TOTALS_COLUMNS)


def declared_total_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.declared_total_changes(read_table(spark, tables_dir, "declared_totals_log"))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = totals.upsert_declared_totals(read_table(spark, tables_dir, "declared_totals_log"))
    ledger = read_table(spark, tables_dir, "claim_ledger")
    return totals.reconcile_totals(current, ledger, audit.normalize_ledger(ledger))
