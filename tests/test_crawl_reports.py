"""What the reports on crawls say of a few small crawls. Every debtor, claim and page here is made up."""

from __future__ import annotations

import datetime as dt

import pytest

from claimlens.plans import capture_jobs as jobs
from test_ingest import list_html, subtable_html
from test_register import CRAWLS, T0, by_key, claim, ledger_table, write_captures


@pytest.fixture()
def crawls(spark, scratch_dir):
    """The crawls of the register, and a debtor who declares 40 claims but has one page of three."""
    page = list_html([claim("Q")], last=False).replace("de 4 prec", "de 40 prec")
    write_captures(
        spark, scratch_dir, [*CRAWLS, (3, 5, "list", 1, None, page), (3, 5, "subtable", 1, 0, subtable_html(0, [("Ordem", "1")]))]
    )
    return scratch_dir


def test_claims_added_removed_and_changed(spark, crawls):
    # the second debtor's page of the second crawl can't be read, so its claims aren't compared
    assert by_key(jobs.capture_diff(spark, crawls)) == {
        (1, "A"): ("changed", 0, 1), (1, "B"): ("changed", 1, 0), (1, "C"): ("removed", 2, None), (1, "D"): ("added", None, 2),
    }


def test_versions_of_claims(spark, crawls):
    found = {k: (v[0], v[1], v[4]) for k, v in by_key(jobs.claim_history(spark, crawls), 3).items()}
    assert found == {
        (1, "A", 1): (2, 0, "Aguardando"), (1, "A", 2): (None, 1, "Pago"),  # unchanged in the third crawl
        (1, "B", 1): (2, 1, "Aguardando"), (1, "B", 2): (None, 0, "Aguardando"),
        (1, "C", 1): (3, 2, "Aguardando"), (1, "C", 3): (None, 0, "Aguardando"),
        (1, "D", 2): (None, 2, "Aguardando"), (2, "Z", 1): (None, 0, "Aguardando"), (5, "Q", 3): (None, 0, "Aguardando"),
    }


def test_what_to_fetch_again(spark, crawls):
    assert by_key(jobs.missing_pages(spark, crawls), 3) == {(3, 5, 2): (40,), (3, 5, 3): (40,)}
    rows = {(1, 1): 3, (1, 2): 1, (2, 1): 3, (3, 1): 2, (3, 5): 1}
    needs = {(c, e, 1, row, need) for (c, e), n in rows.items() for row in range(n) for need in ("subtable", "detail")}
    needs -= {(3, 5, 1, 0, "subtable")}
    needs |= {(3, 5, 2, None, "page"), (3, 5, 3, None, "page"), (2, 2, 1, None, "page")}
    plan = [tuple(r) for r in jobs.refetch_plan(spark, crawls).collect()]
    assert len(plan) == len(needs) and set(plan) == needs


def test_rows_that_a_stopped_run_has_not_saved(spark, crawls):
    saved = [{"id": 7, "entity_num": 1, "page_no": 1, "row_pos": 1}, {"id": 8, "entity_num": 1, "page_no": 1, "row_pos": 0}]
    ledger_table(spark, saved).write.parquet(f"{crawls}/claim_ledger.parquet")
    left = {(r.entity_num, r.row_pos) for r in jobs.rows_after_checkpoint(spark, crawls).collect()}
    assert left == {(1, 1), (1, 2), (2, 0)}  # the row saved last counts, not the farthest


def test_freshness_is_that_of_the_last_usable_page(spark, crawls):
    found = {e: (at.replace(tzinfo=None) - T0, crawl, end) for (e,), (at, crawl, end) in by_key(jobs.capture_freshness(spark, crawls), 1).items()}
    minutes = {e: (at // dt.timedelta(minutes=1), crawl, end) for e, (at, crawl, end) in found.items()}
    assert minutes == {1: (4, 3, False), 2: (1, 1, True), 5: (6, 3, False)}
