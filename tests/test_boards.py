"""Coverage, status board and waiting times on small tables. Every debtor, claim and page here is made up."""

from __future__ import annotations

import datetime as dt

import pytest

from claimlens import schemas
from claimlens.operators import boards as operators
from claimlens.plans import boards
from test_ingest import NOTICE, list_html
from test_register import CRAWLS, T0, by_key, claim, write_captures


def test_coverage_tells_how_far_each_crawl_got(spark, scratch_dir):
    more = [
        (3, 7, "list", 1, None, list_html([claim("A")], last=False)),
        (3, 7, "list", 3, None, list_html([claim("B")], last=True)),
        (3, 8, "list", 1, None, f"<html><body><p>{NOTICE}</p></body></html>"),
    ]
    write_captures(spark, scratch_dir, [*CRAWLS, *more])
    later = T0 + dt.timedelta(hours=1)
    attempts = [
        (1, 1, 1, T0, None, "w", "v1"),
        (2, 3, 2, later, later, "w", "v1"),
        (4, 3, 2, later, None, "w", None),
        (3, 3, 2, T0, T0, "w", "v3"),
        (5, 3, 9, None, None, "w", "v1"),
        (6, 3, None, T0, T0, "w", "v1"),
    ]
    spark.createDataFrame(attempts, schemas.CRAWL_ATTEMPTS).write.parquet(f"{scratch_dir}/crawl_attempts.parquet")
    found = by_key(boards.crawl_coverage(spark, scratch_dir))
    assert {k: v[:3] for k, v in found.items()} == {
        (1, 1): ("whole", 1, 1), (1, 2): ("whole", 0, 0), (2, 1): ("whole", 0, 0), (2, 2): ("failed", 0, 0),
        (3, 1): ("cut_short", 0, 0), (3, 2): ("failed", 3, 1), (3, 3): ("not_tried", 0, 0), (3, 7): ("gaps", 0, 0),
        (3, 8): ("closed", 0, 0), (3, 9): ("failed", 1, 1),
    }
    assert found[3, 2][3].replace(tzinfo=None) == later and found[3, 2][4] is None  # the highest id of the latest start


def test_status_board_names_each_divergence(spark):
    names = schemas.CONTROL_ROWS.fieldNames()
    rows = [
        {"id": 1, "entity_num": 1, "status": "erro", "rows_extracted": 1},
        {"id": 2, "entity_num": 1, "status": "processada", "rows_extracted": 4},
        {"id": 3, "entity_num": 2, "status": "pendente", "rows_extracted": 9},
        {"id": 4, "entity_num": None, "status": "pendente"},
    ]
    board = operators.status_board(
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CONTROL_ROWS),
        spark.createDataFrame([(1,), (4,)], "entity_num bigint"),
        spark.createDataFrame([(1, "processada"), (2, "processada")], "entity_num bigint, status string"),
        spark.createDataFrame(
            [(1, 4, 4, "match"), (2, 5, 3, "short"), (3, None, 2, "undeclared")],
            "entity_num bigint, declared_total bigint, distinct_items bigint, class string",
        ),
        spark.createDataFrame([(1, "ok"), (2, "error"), (3, "error")], "entity_num bigint, verdict string"),
    )
    assert by_key(board, 1) == {
        (1,): ("processada", 4, "processada", 4, 4, "match", "ok", []),
        (2,): ("pendente", 9, "processada", 5, 3, "short", "error", ["status", "rows", "total", "audit"]),
        (3,): (None, None, None, None, 2, "undeclared", "error", ["audit"]),
        (4,): (None, None, None, None, 0, "undeclared", None, []),
    }


def test_waiting_times_follow_the_pace_of_the_queue(spark, scratch_dir):
    write_captures(spark, scratch_dir, CRAWLS)
    found = by_key(boards.forecast_waiting_times(spark, scratch_dir))
    # between the first and the last crawl, 4 minutes apart, A fell back one place and C moved up two
    pace = 0.5 * 1440 / 4
    assert {k: v[0] for k, v in found.items()} == {(1, "A"): 2, (1, "B"): 1, (1, "C"): 1, (1, "D"): 3, (2, "Z"): 1}
    for (entity, _), (place, counted_from, places_per_day, wait_days) in found.items():
        if entity == 1:
            assert (places_per_day, wait_days) == (pytest.approx(pace), pytest.approx(place / pace))
        else:
            assert (places_per_day, wait_days) == (None, None)
    assert found[1, "B"][1].replace(tzinfo=None) == T0 + dt.timedelta(minutes=2)  # last seen by the second crawl
