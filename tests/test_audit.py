from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators import audit
from claimlens.operators import audit_sql as sql
from claimlens.plans import ledger_audit as jobs

from register_tables import duck, duck_rows, spark_rows, tables_dir

CASES = [
    (jobs.repeated_items, sql.REPEATED_ITEMS_SQL),
    (jobs.same_slot_repeats, sql.SAME_SLOT_REPEATS_SQL),
    (jobs.unstable_slots, sql.UNSTABLE_SLOTS_SQL),
    (jobs.summary, sql.AUDIT_SUMMARY_SQL),
    (jobs.verdict_by_entity, sql.AUDIT_VERDICT_BY_ENTITY_SQL),
    (jobs.audit_base, sql.NORMALIZED_LEDGER_SQL),
]


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, query):
    df = job(spark, tables_dir(sf))
    assert spark_rows(df) == duck_rows(duck(sf, ["claim_ledger"]), query, df.columns)


def _ledger(spark, rows):
    """Hand-made ledger rows; unspecified columns are NULL or blank."""
    blank = {n: None for n in schemas.LEDGER_WRITTEN_NAMES}
    t0 = dt.datetime(2026, 1, 5)
    out = []
    for r in rows:
        rid, ent, debtor, claim, sei, prot, rank, subv, face, page, pos = r
        d = dict(blank, id=rid, entity_num=ent, debtor=debtor, claim_no=claim, sei_no=sei,
                 protocol=prot, sub_open_rank=rank, sub_face_value=subv, face_value=face,
                 page_no=page, row_pos=pos, created_at=t0 + dt.timedelta(minutes=rid))
        out.append(d)
    return spark.createDataFrame(out, schemas.CLAIM_LEDGER)


HAND = [
    (1, 1, "A", "10", "S1", "P1", "1º", "R$ 5,00", "", 1, 0),
    (2, 1, " A ", "10", "S1", "P1", "1º", "", "R$ 5,00", 1, 0),
    (3, 1, "A", "10", "S1", "P1", "1º", "R$ 5,00", "", 2, 15),
    (4, 1, "A", "11", "", None, "Suspenso", "", "", 1, 1),
    (5, 1, "A", "11", "S2", None, "2º", "", "", 1, 1),
    (6, 2, "B", "20", "S3", "P3", "1º", "R$ 7,00", "", 1, 0),
    (7, 2, "B", "20", "S3", "P3", "1º", "R$ 8,00", "", 1, 0),
    (8, 2, "B", "21", "S4", "P4", "2º", "", "", 1, 0),
    (9, 3, "C", "30", "S5", "P5", "", "", "", None, None),
    (10, 3, "C", "30", "S5", "P5", "", "", "", None, None),
    (11, 4, "  ", "40", "S6", "P6", "", "", "", 1, 0),
    (12, 4, "D", None, "S6", "P6", "", "", "", 1, 1),
    (13, 5, "E", "50", "S7", "P7", "1º", "", "", 1, 0),
]


def test_hand_written_audit(spark):
    base = audit.normalize_ledger(_ledger(spark, HAND))
    s = audit.audit_summary(base).collect()[0].asDict()
    assert s == dict(total_rows=11, repeated_items=3, item_excess=4, same_slot_repeats=3,
                     slot_excess=3, unstable_slots=2)
    sections = audit.audit_sections(base)
    assert sections.count() == 9
    verdicts = {r.entity_num: r.verdict for r in audit.audit_verdict_by_entity(base).collect()}
    assert verdicts == {1: "error", 2: "error", 3: "error", 5: "ok"}
    a = sections.where(F.col("section") == "A_RESUMO").collect()[0]
    assert list(json.loads(a.details)) == [
        "total_linhas", "itens_logicos_repetidos", "excesso_total_por_item_logico",
        "repeticoes_no_mesmo_alvo", "excesso_total_no_mesmo_alvo", "xpaths_instaveis"]
    b = sections.where(F.col("section") == "B_TOP_ITENS_REPETIDOS").orderBy("claim_no").collect()[0]
    assert json.loads(b.details)["criado_em_min"] == "2026-01-05T00:01:00.000000Z"


def test_report_rows_and_their_order(spark):
    def saved(first, last):
        return {"criado_em_min": f"2026-01-05T00:{first:02}:00.000000Z", "criado_em_max": f"2026-01-05T00:{last:02}:00.000000Z"}

    repeated = [
        ("A", "10", "S1", "P1", None, None, 3, {"paginas_distintas": 2, "xpaths_distintos": 2} | saved(1, 3)),
        ("B", "20", "S3", "P3", None, None, 2, {"paginas_distintas": 1, "xpaths_distintos": 1} | saved(6, 7)),
        ("C", "30", "S5", "P5", None, None, 2, {"paginas_distintas": 0, "xpaths_distintos": 0} | saved(9, 10)),
    ]
    same_slot = [
        ("A", "10", "S1", "P1", 1, 0, 2, saved(1, 2)),
        ("B", "20", "S3", "P3", 1, 0, 2, saved(6, 7)),
        ("C", "30", "S5", "P5", None, None, 2, saved(9, 10)),
    ]
    unstable = [
        ("A", "11", None, None, 1, 1, 2, dict(seis_distintos=2, protocolos_distintos=1, ordens_distintas=1, valores_distintos=0)),
        ("B", "20", None, None, 1, 0, 2, dict(seis_distintos=1, protocolos_distintos=1, ordens_distintas=1, valores_distintos=2)),
    ]
    summary = dict(
        total_linhas=11, itens_logicos_repetidos=3, excesso_total_por_item_logico=4,
        repeticoes_no_mesmo_alvo=3, excesso_total_no_mesmo_alvo=3, xpaths_instaveis=2,
    )
    expected = [("A_RESUMO", *[None] * 7, summary, 1, 0)]
    for order, (name, rows) in enumerate(
        {"B_TOP_ITENS_REPETIDOS": repeated, "C_TOP_REPETICAO_MESMO_ALVO": same_slot, "D_XPATH_INSTAVEL": unstable}.items(), 2
    ):
        expected += [(name, *r, order, r[6]) for r in rows]

    def read(df):
        return [tuple(json.loads(v) if c == "details" else v for c, v in r.asDict().items()) for r in df.collect()]

    sections = audit.audit_sections(audit.normalize_ledger(_ledger(spark, HAND)))
    assert read(audit.ledger_audit_report(sections)) == expected
    assert read(audit.ledger_audit_report(sections, 5)) == expected[:5]
    top = read(audit.audit_top_findings(sections, 2).orderBy("section", "rank_in_section"))
    assert top == [(*expected[i], rank) for i, rank in ((4, 1), (5, 2), (7, 1), (8, 2))]


def test_empty_ledger_gives_zero_summary(spark):
    base = audit.normalize_ledger(spark.createDataFrame([], schemas.CLAIM_LEDGER))
    assert audit.audit_summary(base).collect()[0].asDict() == {c: 0 for c in audit.SUMMARY_COLUMNS}


def test_rank_digits_and_overflow(spark):
    rows = [(1, 1, "A", "1", "S", "P", "12/2020", "", "", 1, 0),
            (2, 1, "A", "2", "S", "P", "99999999999999999999", "", "", 1, 1),
            (3, 1, "A", "3", "S", "P", "Suspenso", "", "", 1, 2)]
    base = audit.normalize_ledger(_ledger(spark, rows))
    got = {r.claim_no: r.rank_no for r in base.collect()}
    assert got == {"1": 122020, "2": None, "3": None}


def test_report_limit_hides_later_sections(spark):
    df = jobs.audit_report_lazy(spark, tables_dir("0.1"), limit=400)
    rows = df.collect()
    full = jobs.sections(spark, tables_dir("0.1")).count()
    assert len(rows) == min(400, full)
    assert rows[0].section == "A_RESUMO"
    orders = [r.section_order for r in rows]
    assert orders == sorted(orders)


def test_laws(spark):
    base = jobs.audit_base(spark, tables_dir("0.01"))
    s = audit.audit_summary(base).collect()[0]
    distinct_items = base.select(*audit.ITEM).distinct().count()
    assert s.item_excess == s.total_rows - distinct_items
    assert s.slot_excess <= s.item_excess
