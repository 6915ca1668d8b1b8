"""Plan checks and partitioning properties of the table-level jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.operators import audit, claims, progress
from claimlens.plans import ledger_audit, ledger_jobs
from claimlens.sources.tables import read_table

from register_tables import spark_rows, tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")

NATIVE_JOBS = [
    ledger_audit.sections,
    ledger_audit.verdict_by_entity,
    ledger_jobs.canonical_claims,
    ledger_jobs.reconcile_totals,
    ledger_jobs.entity_status,
    ledger_jobs.entity_run_durations,
    ledger_jobs.extraction_backlog,
    ledger_jobs.ledger_fill_rates,
    ledger_jobs.face_value_totals,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_in_native_jobs(spark, job):
    plan = _plan(job(spark, tables_dir("0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark):
    df = ledger_audit.repeated_items(spark, tables_dir("0.001"), entity_num=3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(entity_num), EqualTo(entity_num,3)]" in plan
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.startswith("struct<entity_num:bigint,debtor:string,page_no:int,row_pos:int,claim_no:string")
    assert "beneficiaries" not in schema and "sub_rows_text" not in schema


def test_windows_are_partitioned(spark):
    backlog = ledger_jobs.extraction_backlog(spark, tables_dir("0.001"))
    backlog.collect()
    plan = _plan(backlog)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(_block" in line or "windowspecdefinition(_bucket" in line or "partition" in line.lower()


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_audit_does_not_depend_on_partitioning(spark, parts):
    ledger = read_table(spark, tables_dir("0.01"), "claim_ledger")
    want = spark_rows(audit.audit_sections(audit.normalize_ledger(ledger)))
    shuffled = ledger.repartition(parts, F.rand(seed=parts))
    assert spark_rows(audit.audit_sections(audit.normalize_ledger(shuffled))) == want


@pytest.mark.parametrize("parts", [1, 5])
def test_status_and_numbers_do_not_depend_on_partitioning(spark, parts):
    events = read_table(spark, tables_dir("0.01"), "progress_events")
    control = read_table(spark, tables_dir("0.01"), "control_rows")
    want = spark_rows(progress.entity_status(control, events))
    got = spark_rows(progress.entity_status(control.repartition(parts), events.repartition(parts, F.rand(seed=7))))
    assert got == want
    backlog = progress.validation_backlog(control)
    assert spark_rows(progress.validation_backlog(control.repartition(parts))) == spark_rows(backlog)


def test_canonical_law(spark):
    base = audit.normalize_ledger(read_table(spark, tables_dir("0.01"), "claim_ledger"))
    s = audit.audit_summary(base).head()
    assert claims.canonical_claims(base).count() == s.total_rows - s.item_excess


def test_staged_html_pass_is_read_as_a_pruned_parquet_table(spark):
    from claimlens.plans import capture_jobs, ingest

    staged = capture_jobs.parsed(spark, tables_dir("0.001"))
    plan = _plan(ingest.ledger_rows(staged))
    assert "ExistingRDD" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    # Every branch reads a narrow slice of the staged pass, with its kind filter pushed.
    for line in scans:
        schema = line.split("ReadSchema: ", 1)[1]
        assert schema.count(":") < 15, schema
    assert any("EqualTo(kind,list)" in line for line in scans)
    assert any("EqualTo(kind,detail)" in line for line in scans)
