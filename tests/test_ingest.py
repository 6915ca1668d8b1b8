"""Captured pages to ledger rows, end to end, on a small crawl rendered from hand-made rows.

Every debtor, claim and page here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.plans import capture_jobs, ingest
from claimlens.operators import extract

NOTICE = "Ordem Cronológica de Pagamento não disponível nesta consulta!"
HEADERS = ["", "Precatório Nº", "Venc.", "Natureza", "N° SEI", "Protocolo", "Situação"]
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def list_html(rows, last, debtor="Município de Teste"):
    ths = "".join(f"<th>{x}</th>" for x in HEADERS)
    trs = "".join(
        '<tr><td><div class="ui-row-toggler"></div></td>' + "".join(f"<td> {c} </td>" for c in r) + "</tr>"
        for r in rows
    )
    nxt = "ui-paginator-next ui-state-disabled" if last else "ui-paginator-next"
    return (
        "<html><body><form>"
        f'<input id="entePrincipal" value="Estado de Teste"/><input id="enteDevedor" value="{debtor}"/>'
        '<span id="regimePagamento">Especial</span><span id="leiPequenoValor">Lei 1/2000</span>'
        f'<div id="resultado"><div id="resultado_paginator_top"><a class="{nxt}">N</a></div>'
        f'<div><table><thead id="resultado_head"><tr>{ths}</tr></thead><tbody id="resultado_data">{trs}</tbody>'
        '</table></div><div class="ui-datatable-footer"><span>Mostrando 1 a 15 de 4 precatórios</span></div>'
        "</div></form></body></html>"
    )


def subtable_html(pos, rows, headers=()):
    ths = "".join(f"<th>{h}</th>" for h in headers)
    trs = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<div id="resultado:{pos}:j_idt45_content"><table><tr>{ths}</tr>{trs}</table></div>'


def detail_html(lines, benef=None):
    body = "<br/>".join(lines)
    b = f'<div id="frm_detalhe:j_idt91:crontrol_lblBeneficiario">{benef}</div>' if benef else ""
    return f'<div id="frm_detalhe"><div id="frm_detalhe:j_idt91:j_idt104">{body}</div>{b}</div>'


def captures(spark):
    page1_old = list_html([("C-1", "2016", "Comum", "S-1", "P-1", "Aguardando"),
                           ("C-2", "2017", "Comum", "S-2", "P-2", "Antigo"),
                           ("C-3", "2018", "Alimentar", "", "P-3", "Suspenso")], last=False)
    page1_new = page1_old.replace("Antigo", "Novo")
    page2 = list_html([("C-4", "2019", "Comum", "S-4", "P-4", "Aguardando")], last=True)
    closed = (
        '<html><body><input id="entePrincipal" value="E2"/><div id="j_idt23"><div><ul><li>'
        f"<span>{NOTICE}</span></li></ul></div></div></body></html>"
    )
    error = "<html><body><h1>Erro 500</h1></body></html>"
    rows = [
        (1, 1, 1, "list", 1, None, 0, page1_old),
        (2, 1, 1, "list", 1, None, 5, page1_new),
        (3, 1, 1, "subtable", 1, 0, 1, subtable_html(0, [["1 Ordem Cronológica:", " 1 "], ["Origem:", "Vara"]])),
        (4, 1, 1, "subtable", 1, 1, 1, subtable_html(1, [["a", "b"], ["", "c"]], headers=("H1", "H2"))),
        (5, 1, 1, "detail", 1, 0, 2, detail_html(["Credor Principal: Fulano", "Situação: Pago",
                                                   "Valor de formação do Precatório (Valor de Face): R$ 1,00",
                                                   "=== Observação Importante ===", "Origem: ignorada"],
                                                  "Beneficiários: A; B")),
        (6, 1, 1, "list", 2, None, 3, page2),
        (7, 1, 1, "detail", 2, 15, 4, detail_html(["Credor Principal: Cortado"])[:-12]),
        (8, 1, 1, "detail", 9, 130, 4, detail_html(["Credor Principal: Órfão"])),
        (9, 1, 2, "list", 1, None, 6, closed),
        (10, 1, 3, "list", 1, None, 7, error),
    ]
    data = [(s, c, e, k, p, r, T0 + dt.timedelta(minutes=m), h) for s, c, e, k, p, r, m, h in rows]
    return spark.createDataFrame(data, schemas.PAGE_CAPTURES)


@pytest.fixture()
def parsed(spark):
    return extract.parse_captures(captures(spark)).cache()


def test_a_large_batch_is_parsed_in_small_portions():
    n = 2 * extract.CAPTURES_AT_ONCE + 1
    page = list_html([("C-1", "2016", "Comum", "S-1", "P-1", "Aguardando")], last=True)
    columns = {"snapshot_id": list(range(n)), "capture_id": [1] * n, "entity_num": [1] * n, "kind": ["list"] * n,
               "page_no": [1] * n, "row_pos": [None] * n, "captured_at": [T0] * n, "html": [page] * n}
    got = list(extract._parse_batches([pa.RecordBatch.from_pydict(columns)]))
    assert [b.num_rows for b in got] == [extract.CAPTURES_AT_ONCE, extract.CAPTURES_AT_ONCE, 1]
    assert [i for b in got for i in b.column("snapshot_id").to_pylist()] == list(range(n))
    assert all(rows[0]["cells"][0] == "C-1" for b in got for rows in b.column("grid_rows").to_pylist())


def test_ledger_rows(spark, parsed):
    rows = {r.row_pos: r for r in ingest.ledger_rows(parsed).collect()}
    assert sorted(rows) == [0, 1, 2, 15]
    assert [rows[p].record_no for p in (0, 1, 2, 15)] == [1, 2, 3, 4]
    r0, r1, r2, r15 = rows[0], rows[1], rows[2], rows[15]
    assert r0.id == ingest.ID_CAPTURE_FACTOR + ingest.ID_ENTITY_FACTOR + 0
    assert (r0.claim_no, r0.due, r0.sei_no, r0.protocol) == ("C-1", "2016", "S-1", "P-1")
    assert r0.claim_status == "Pago"
    assert r0.principal_creditor == "Fulano" and r0.face_value == "R$ 1,00" and r0.origin == ""
    assert r0.beneficiaries == "Beneficiários: A; B"
    assert r0.has_subtable and r0.sub_queue_rank == "1" and r0.sub_origin == "Vara"
    assert r1.claim_status == "Novo" and r1.created_at == T0 + dt.timedelta(minutes=5)
    assert r1.has_subtable and r1.sub_queue_rank is None and r1.sub_rows_text == ""
    assert r2.sei_no == "" and not r2.has_subtable and r2.principal_creditor == "" and r2.sub_rows_text == ""
    assert r15.principal_creditor == "" and r15.page_no == 2
    assert (r0.principal_debtor, r0.debtor, r0.list_available) == ("Estado de Teste", "Município de Teste", True)


def test_quarantine_reasons(spark, parsed):
    got = {r.snapshot_id: r.reason for r in ingest.quarantine(parsed).collect()}
    assert got == {7: "truncated", 8: "orphan", 10: "error_page"}


def test_last_page_and_closed_list(spark, parsed):
    ends = {(r.entity_num): (r.last_page_seen, r.n_pages, r.reached_end) for r in extract.detect_last_page(parsed).collect()}
    assert ends == {1: (2, 2, True), 2: (1, 1, True)}
    flags = {r.entity_num: r.unavailable for r in extract.flag_unavailable(parsed).collect()}
    assert flags == {1: False, 2: True}


def test_append_is_replay_safe(spark, parsed, scratch_dir):
    rows = ingest.ledger_rows(parsed)
    target = f"{scratch_dir}/ledger"
    assert ingest.append_ledger(spark, rows, target, ["capture_id"]) == 4
    assert ingest.append_ledger(spark, rows, target, ["capture_id"]) == 0
    assert spark.read.parquet(target).select("id").distinct().count() == 4


def test_real_captures_every_list_row_is_accounted_for(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ledger = capture_jobs.consolidate_ledger(spark, tables)
    assert ledger.count() == ledger.select("id").distinct().count()
    assert ledger.where(F.col("record_no").isNull()).count() == 0


def test_pages_without_entity_or_page_number_give_no_rows(spark):
    rows = captures(spark).collect()
    keyless = [r.asDict() for r in rows if r.snapshot_id == 6]
    keyless[0].update(snapshot_id=99, entity_num=None)
    more = spark.createDataFrame(keyless, schemas.PAGE_CAPTURES)
    parsed = extract.parse_captures(captures(spark).unionByName(more))
    got = ingest.ledger_rows(parsed, number=False).select("row_pos").collect()
    assert sorted(r.row_pos for r in got) == [0, 1, 2, 15]


def test_odd_tables_ingest_cleanly(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ledger = capture_jobs.consolidate_ledger(spark, tables)
    assert ledger.count() == ledger.select("id").distinct().count()


def test_wide_export_has_a_column_per_discovered_key(spark, scratch_dir, monkeypatch):
    df = captures(spark)
    monkeypatch.setattr(capture_jobs, "parsed", lambda *a, **k: extract.parse_captures(df))
    wide = capture_jobs.export_wide(spark, "unused", target=f"{scratch_dir}/wide")
    cols = wide.columns
    # Row 1's subtable has a key/value pair, which wins over its headers.
    for label in ("Precatório Nº", "Situação", "Subtabela - 1 Ordem Cronológica:", "Subtabela - a", "Credor Principal"):
        assert label in cols
    assert cols[:2] == ["entity_num", "principal_debtor"] and cols[-3:] == [
        "has_subtable", "beneficiaries", "sub_rows_text"]
    rows = wide.collect()
    assert len(rows) == 4
    first = rows[0].asDict()
    assert first["Situação"] == "Pago" and first["has_subtable"] == "Sim" and first["Subtabela - a"] == ""
    assert rows[1]["Subtabela - a"] == "b" and rows[1]["Situação"] == "Novo"
    assert rows[3]["Credor Principal"] == ""
    assert len(spark.read.option("header", "true").csv(f"{scratch_dir}/wide").collect()) == 4


def test_wide_export_puts_rare_keys_on_further_sheets(spark, scratch_dir, monkeypatch):
    made_up = [
        (1, 1, 1, "list", 1, None, T0, list_html([(f"C-{i}", "2016", "Comum", "S", "P", "Pago") for i in range(15)], last=True)),
        *[(i + 2, 1, 1, "subtable", 1, i, T0, subtable_html(i, [[f'R$ {i},"0', ""], [f"{i}º", f"v{i}"]])) for i in range(15)],
    ]
    df = spark.createDataFrame(made_up, schemas.PAGE_CAPTURES)
    monkeypatch.setattr(capture_jobs, "parsed", lambda *a, **k: extract.parse_captures(df))
    monkeypatch.setattr(capture_jobs, "SHEET_KEYS", 8)
    wide = capture_jobs.export_wide(spark, "unused", target=f"{scratch_dir}/wide")
    assert not [c for c in wide.columns if c.startswith("Subtabela")] and "Precatório Nº" in wide.columns
    assert [r.other_fields for r in wide.collect()] == [
        {f'Subtabela - R$ {i},"0': "", f"Subtabela - {i}º": f"v{i}"} for i in range(15)]
    found = {}
    for sheet in range(4):  # 30 keys, 8 to a sheet
        table = spark.read.option("header", "true").csv(f"{scratch_dir}/wide-further-sheets/sheet={sheet}")
        assert table.columns[:3] == ["capture_id", "entity_num", "row_pos"] and table.count() == (4 if sheet < 3 else 3)
        for r in table.collect():
            found |= {c: (r["row_pos"], v) for c, v in r.asDict().items() if v and c.endswith("º")}
        assert len([c for c in table.columns if c.startswith("Subtabela")]) == (8 if sheet < 3 else 6)
    assert found == {f"Subtabela - {i}º": (str(i), f"v{i}") for i in range(15)}


def test_latest_fragment_wins_even_without_a_panel(spark, monkeypatch):
    rows = [r.asDict() for r in captures(spark).collect()]
    later = dict(next(r for r in rows if r["snapshot_id"] == 5), snapshot_id=50, html="<div>Carregando</div>")
    later["captured_at"] += dt.timedelta(hours=1)
    cut = dict(next(r for r in rows if r["snapshot_id"] == 4), snapshot_id=51, html='<div id="resultado:1')
    cut["captured_at"] += dt.timedelta(hours=1)
    df = spark.createDataFrame([*rows, later, cut], schemas.PAGE_CAPTURES)
    monkeypatch.setattr(capture_jobs, "parsed", lambda *a, **k: extract.parse_captures(df))
    got = {r.row_pos: r for r in capture_jobs.attach_row_details(spark, "unused").collect()}
    assert sorted(got) == [0, 1, 2, 15]
    assert got[0].detail_text == "" and got[0].beneficiaries == "" and got[0].has_subtable
    assert not got[1].has_subtable and got[1].sub_rows_text == ""
    assert (got[2].has_subtable, got[2].detail_text) == (False, "")


def test_profile_fields_without_a_value_read_as_not_available(spark, monkeypatch):
    df = captures(spark).withColumn("html", F.replace("html", F.lit("Lei 1/2000"), F.lit(" ")))
    monkeypatch.setattr(capture_jobs, "parsed", lambda *a, **k: extract.parse_captures(df))
    got = capture_jobs.attach_entity_profile(spark, "unused").collect()
    assert len(got) == 4
    assert {(r.principal_debtor, r.small_claim_law) for r in got} == {("Estado de Teste", "N/A")}


def test_latest_capture_of_a_slot_is_found_after_dealing_out_by_slot(spark):
    rows = [(1, "e", "2024-01-01", 1, "old"), (1, "e", "2024-01-02", 2, "new"), (1, "e", "2024-01-02", 1, "same day"), (2, None, "2024-01-01", 3, "lost")]
    captures = spark.createDataFrame(rows, "slot int, entity string, captured_at string, snapshot_id long, text string")
    found = ingest.latest(captures, ["slot", "entity"], F.col("text"))
    assert [tuple(r) for r in found.collect()] == [(1, "e", "new")]
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
