from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators import claims, ledger_sql as sql, progress
from claimlens.operators.numbering import record_numbers
from claimlens.plans import ledger_jobs as jobs
from claimlens.sources import tables

from register_tables import duck, duck_rows, spark_rows, tables_dir

CASES = [
    (tables.scan_ledger, sql.SCAN_LEDGER_SQL),
    (jobs.upsert_declared_totals, sql.CURRENT_DECLARED_TOTALS_SQL),
    (jobs.declared_total_changes, sql.DECLARED_TOTAL_CHANGES_SQL),
    (jobs.reconcile_totals, sql.RECONCILE_TOTALS_SQL),
    (jobs.entity_status, sql.ENTITY_STATUS_SQL),
    (jobs.extraction_backlog, sql.EXTRACTION_BACKLOG_SQL),
    (jobs.validation_backlog, sql.VALIDATION_BACKLOG_SQL),
    (jobs.queue_status_counts, sql.QUEUE_STATUS_COUNTS_SQL),
    (jobs.resume_points, sql.RESUME_POINTS_SQL),
    (jobs.resume_points_global, sql.RESUME_POINTS_GLOBAL_SQL),
    (jobs.worker_throughput, sql.WORKER_THROUGHPUT_SQL),
    (jobs.entity_run_durations, sql.ENTITY_RUN_DURATIONS_SQL),
    (jobs.canonical_claims, sql.CANONICAL_CLAIMS_SQL),
    (jobs.face_value_totals, sql.FACE_VALUE_TOTALS_SQL),
    (jobs.due_year_backlog, sql.DUE_YEAR_BACKLOG_SQL),
    (jobs.top_creditors, sql.TOP_CREDITORS_SQL),
    (jobs.ledger_fill_rates, sql.LEDGER_FILL_RATES_SQL),
    (jobs.append_evolving, sql.APPEND_EVOLVING_SQL),
    (jobs.approx_distinct_items_by_entity, sql.DISTINCT_ITEMS_BY_ENTITY_SQL),
    (jobs.column_width_profile, sql.COLUMN_WIDTH_PROFILE_SQL),
    (jobs.stalled_entities, sql.STALLED_ENTITIES_SQL),
]


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, query):
    df = job(spark, tables_dir(sf))
    assert spark_rows(df) == duck_rows(duck(sf), query, df.columns)


def test_append_twice_adds_nothing_the_second_time(spark):
    df = jobs.append_ledger_twice(spark, tables_dir("0.01"))
    got = {r.call_no: r.rows_added for r in df.collect()}
    distinct_ids = tables.scan_ledger(spark, tables_dir("0.01")).select("id").distinct().count()
    assert got == {1: distinct_ids, 2: 0}


def _events(spark, rows):
    t0 = dt.datetime(2026, 3, 1)
    data = [
        (seq, ent, t0 + dt.timedelta(minutes=m), ev, w, page, n) for seq, ent, m, ev, w, page, n in rows
    ]
    return spark.createDataFrame(data, schemas.PROGRESS_EVENTS)


# Made-up worker events: delivered twice, out of order, a failed run retried.
EVENTS = [
    (1, 7, 0, "claimed", "w1", None, None),
    (2, 7, 5, "page_saved", "w1", 1, 15),
    (2, 7, 5, "page_saved", "w1", 1, 15),
    (4, 7, 9, "failed", "w1", None, None),
    (3, 7, 7, "page_saved", "w1", 2, 30),
    (5, 7, 20, "claimed", "w2", None, None),
    (6, 7, 25, "page_saved", "w2", 1, 15),
    (7, 7, 26, "validation_claimed", "v1", None, None),
    (8, 7, 30, "finished", "w2", None, 15),
    (9, 7, 31, "validation_released", "v1", None, None),
    (10, 8, 1, "validation_claimed", "v2", None, None),
]


def test_entity_status_latest_write_wins(spark):
    got = {r.entity_num: r.asDict() for r in progress.entity_status(None, _events(spark, EVENTS)).collect()}
    assert got[7]["status"] == "processada" and got[7]["worker_id"] == "w2"
    assert got[7]["last_page"] == 1 and got[7]["rows_extracted"] == 15
    assert got[7]["validation_holder"] is None and got[7]["validated"] is None
    assert got[8]["status"] == "pendente" and got[8]["validation_holder"] == "v2"


def test_run_durations(spark):
    runs = {r.run_no: r.asDict() for r in progress.entity_run_durations(_events(spark, EVENTS)).collect()}
    assert runs[1]["outcome"] == "failed" and runs[1]["pages"] == 2 and runs[1]["seconds"] == 540.0
    assert runs[2]["outcome"] == "finished" and runs[2]["worker_id"] == "w2" and runs[2]["pages"] == 1


@pytest.mark.parametrize("block", [1, 2, 1024])
def test_record_numbers_match_row_number(spark, block):
    # Made-up slots with gaps and an empty page, numbered with small blocks too.
    rows = [(1, e, p, pos) for e in (1, 2) for p in (1, 2, 4, 5) for pos in range((p - 1) * 15, (p - 1) * 15 + 15, 3)]
    df = spark.createDataFrame(rows, "capture_id int, entity_num bigint, page_no int, row_pos int")
    got = {
        (r.entity_num, r.row_pos): r.record_no
        for r in record_numbers(df, ["capture_id", "entity_num"], pages_per_block=block).collect()
    }
    want = {}
    for e in (1, 2):
        for i, pos in enumerate(sorted(r[3] for r in rows if r[1] == e), 1):
            want[(e, pos)] = i
    assert got == want


def test_identity_components_match_union_find(spark):
    base = jobs._base(spark, tables_dir("0.01"))
    got = {r.id: (r.component_id, r.component_size) for r in claims.claim_identity_components(base).collect()}
    rows = base.select("id", "debtor", "claim_no", "sei", "protocol").collect()
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = [("c", r.debtor, r.claim_no)]
        if r.sei != "SEM_SEI":
            keys.append(("s", r.sei))
        if r.protocol != "SEM_PROTOCOLO":
            keys.append(("p", r.protocol))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.id
    groups = {}
    for r in rows:
        groups.setdefault(find(r.id), []).append(r.id)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == want


def test_identity_rounds_carry_only_linked_claims(spark, monkeypatch):
    alone = [(i, "d", f"c{i}", f"s{i}", f"p{i}") for i in range(100, 200)] + [(i, "d", "c100", "s100", "p100") for i in range(200, 300)]
    linked = [(1, "d", "a", "x", "SEM_PROTOCOLO"), (2, "d", "b", "x", "y"), (3, "e", "a", "SEM_SEI", "y"), (4, "e", "a", "SEM_SEI", "z")]
    base = spark.createDataFrame(alone + linked, "id long, debtor string, claim_no string, sei string, protocol string")
    written = []
    keep = claims.storage.materialize
    monkeypatch.setattr(claims.storage, "materialize", lambda df, *job: written.append(keep(df, *job)) or written[-1])
    got = {r.id: (r.component_id, r.component_size) for r in claims.claim_identity_components(base).collect()}
    assert got == {i: (1, 4) for i in range(1, 5)} | {i: (i, 1) for i in range(101, 200)} | {i: (100, 101) for i in (100, *range(200, 300))}
    assert max(table.count() for table in written[1:]) <= 4


def test_quantiles_exact_for_small_entities(spark):
    base = jobs._base(spark, tables_dir("0.01"))
    canon = claims.canonical_claims(base)
    got = {r.entity_num: r for r in claims.approx_face_value_quantiles(canon).collect()}
    from claimlens.functions.text import parse_amount

    amounts = {}
    for r in canon.select("entity_num", parse_amount(F.col("amount_text")).alias("a")).collect():
        if r.a is not None:
            amounts.setdefault(r.entity_num, []).append(r.a)
    import math

    for ent, vals in amounts.items():
        vals.sort()
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            want = vals[max(1, math.ceil(p * len(vals))) - 1]
            assert getattr(got[ent], name) == want, (ent, name)
