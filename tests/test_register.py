"""The stored register and the jobs on it, on small crawls. Every debtor, claim and page here is made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimlens import schemas, storage
from claimlens.operators import extract, progress
from claimlens.plans import capture_jobs, parsed_captures, queue_upkeep, register
from test_ingest import NOTICE, detail_html, list_html, subtable_html

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def claim(number, status="Aguardando"):
    return (number, "2016", "Comum", f"S-{number}", f"P-{number}", status)


def catalog_html(names):
    return '<div id="entidade_devedora_panel"><ul>' + "".join(f"<li>{n}</li>" for n in names) + "</ul></div>"


def write_captures(spark, folder, rows):
    """rows: (capture_id, entity_num, kind, page_no, row_pos, html), captured a minute apart."""
    data = [(i, c, e, k, p, r, T0 + dt.timedelta(minutes=i), h) for i, (c, e, k, p, r, h) in enumerate(rows)]
    spark.createDataFrame(data, schemas.PAGE_CAPTURES).write.parquet(f"{folder}/page_captures.parquet")


CRAWLS = [
    (1, 1, "list", 1, None, list_html([claim("A"), claim("B"), claim("C")], last=True)),
    (1, 2, "list", 1, None, list_html([claim("Z")], last=True, debtor="Outro")),
    (2, 1, "list", 1, None, list_html([claim("B"), claim("A", "Pago"), claim("D")], last=True)),
    (2, 2, "list", 1, None, "<html><body><h1>Erro 500</h1></body></html>"),
    (3, 1, "list", 1, None, list_html([claim("C"), claim("A", "Pago")], last=False)),
    (3, None, "catalog", 1, None, catalog_html(["Município de Teste", "Outro", "Novo"])),
]
REPORT = {  # rows, new, reopened, changed, closed, active, declared, class
    (1, 1): (3, 3, 0, 0, 0, 3, 4, "short"),
    (1, 2): (1, 1, 0, 0, 0, 1, 4, "short"),
    (2, 1): (3, 1, 0, 2, 1, 3, 4, "short"),  # B and A change places, C leaves, D comes
    (3, 1): (2, 0, 1, 0, 0, 4, 4, "match"),  # the list wasn't read whole, so nothing closes
}


def by_key(rows, n=2):
    return {tuple(r[:n]): tuple(r[n:]) for r in rows.collect()}


def test_each_crawl_moves_the_register_forward_once(spark, scratch_dir):
    write_captures(spark, scratch_dir, CRAWLS)
    target = f"{scratch_dir}/register"
    stored = register.Register(spark, target)
    tables = (stored.ledger, stored.quarantine, stored.totals, stored.claims, stored.report)
    # an earlier run died after writing the first crawl's ledger rows
    pages = parsed_captures.parsed(spark, scratch_dir)
    stored.ledger.add(register.part_name(1), register.ingest.ledger_rows(pages.where("capture_id = 1")))
    assert by_key(register.update_register_by_crawl(spark, scratch_dir, target)) == REPORT
    before = [t.parts() for t in tables]
    assert by_key(register.update_register_by_crawl(spark, scratch_dir, target)) == REPORT
    assert [t.parts() for t in tables] == before
    assert stored.ledger.read().count() == 9
    assert [r.reason for r in stored.quarantine.read().collect()] == ["error_page"]
    merged = {r.claim_no: (r.row_pos, r.active, r.closed_in_capture) for r in register.current_claims(spark, scratch_dir, f"{target}/current_claims").collect()}
    assert merged == {"A": (1, True, None), "B": (0, True, None), "C": (0, True, None), "D": (2, True, None), "Z": (0, True, None)}


def test_crawls_are_not_applied_out_of_order(spark, scratch_dir):
    write_captures(spark, scratch_dir, CRAWLS)
    stored, pages = register.Register(spark, f"{scratch_dir}/register"), parsed_captures.parsed(spark, scratch_dir)
    assert stored.apply_crawl(pages, 2)
    with pytest.raises(ValueError):
        stored.apply_crawl(pages, 1)


def test_stored_captures_grow_by_portions_in_any_order(spark, scratch_dir):
    rows = CRAWLS + [
        (1, 1, "subtable", 1, 0, subtable_html(0, [["Origem:", "Vara"]])),
        (1, 1, "detail", 1, 0, detail_html(["Credor Principal: Fulano"], "Beneficiários: A")),
        (1, 3, "list", 1, None, f'<html><div id="j_idt23"><div><ul><li><span>{NOTICE}</span></li></ul></div></div></html>'),
        (1, 1, "detail", 1, 1, detail_html(["Credor Principal: Cortado"])[:-12]),
    ]
    write_captures(spark, scratch_dir, rows)
    captures = spark.read.schema(schemas.PAGE_CAPTURES).parquet(f"{scratch_dir}/page_captures.parquet")
    portions = storage.StoredTable(spark, f"{scratch_dir}/portions", extract.STORED_COLUMNS)
    for portion in ("snapshot_id % 3 = 2", "snapshot_id % 3 = 0", "snapshot_id < 7", "true", "true"):
        parsed_captures.add_parsed_captures(captures.where(portion), portions)
    assert len(portions.parts()) == 4
    whole = parsed_captures.store_parsed_captures(spark, scratch_dir, f"{scratch_dir}/whole")
    assert sorted(map(str, portions.read().collect())) == sorted(map(str, whole.collect()))
    assert parsed_captures.store_parsed_captures(spark, scratch_dir, f"{scratch_dir}/whole").count() == len(rows)
    stored = {r.snapshot_id: r for r in whole.collect()}
    assert stored[0].grid_rows == [list(claim(c)) for c in "ABC"] and stored[0].declared_total == 4 and stored[0].is_last
    assert stored[3].problem == "error_page" and stored[3].grid_rows is None and set(stored[3].fields.values()) == {None}
    assert stored[5].names == ["Município de Teste", "Outro", "Novo"]
    assert stored[6].sub_rows == [["Origem:", "Vara"]] and stored[7].beneficiaries == "Beneficiários: A" and stored[7].has_panel
    assert stored[8].unavailable and stored[9].problem == "truncated"
    fields = whole.where("kind = 'list'").select("snapshot_id", F.explode("fields"))
    from_markup = capture_jobs.extract_fields(spark, scratch_dir).select("snapshot_id", "field", "value")
    assert sorted(map(tuple, fields.collect()), key=str) == sorted(map(tuple, from_markup.collect()), key=str)


def ledger_table(spark, rows):
    """Legacy ledger rows from dicts; other columns are NULL."""
    names = schemas.CLAIM_LEDGER.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CLAIM_LEDGER)


def test_queue_upkeep_names_its_reasons_and_settles(spark, scratch_dir):
    write_captures(spark, scratch_dir, CRAWLS)
    names = schemas.CONTROL_ROWS.fieldNames()
    control = [
        {"id": 1, "entity_num": 1, "status": "processada", "last_page": 7},
        {"id": 2, "entity_num": 2, "status": "processada", "last_page": 7},
        {"id": 3, "entity_num": 4, "status": "erro", "last_page": 2},
        {"id": 4, "entity_num": 5, "status": "processando"},
        {"id": 5, "entity_num": 6, "status": "processando", "last_page": 3},
        {"id": 6, "entity_num": 7, "status": "pendente", "last_page": 4},
    ]
    table = spark.createDataFrame([tuple(({"principal_debtor": "x"} | r).get(n) for n in names) for r in control], schemas.CONTROL_ROWS)
    table.write.parquet(f"{scratch_dir}/control_rows.parquet")
    events = [(1, 5, T0, "claimed", "w", None, None), (2, 6, T0 + dt.timedelta(hours=7), "claimed", "w", None, None)]
    spark.createDataFrame(events, schemas.PROGRESS_EVENTS).write.parquet(f"{scratch_dir}/progress_events.parquet")

    def run():
        rows = queue_upkeep.prepare_extraction_queue(spark, scratch_dir, target=f"{scratch_dir}/control").collect()
        return {r.entity_num: (r.status, r.reason, r.start_page) for r in rows}

    first = run()
    assert first == {
        1: ("processada", None, None), 2: ("pendente", "incomplete", 1), 3: ("pendente", "new", 1), 4: ("pendente", "failed", 3),
        5: ("pendente", "stalled", 1), 6: ("processando", None, None), 7: ("pendente", None, 5),
    }
    stored = storage.StoredTable(spark, f"{scratch_dir}/control", schemas.CONTROL_ROWS)
    versions = stored.parts()
    assert run() == {e: (status, None, page) for e, (status, _, page) in first.items()}
    assert stored.parts() == versions
    assert progress.extraction_backlog(stored.last().where("id is not null")).count() == 4
