"""Explicit schemas of the register's tables.

Reading with a fixed schema keeps every job's plan stable and lets the Parquet
reader prune columns without sampling files first.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGE_CAPTURES = _struct(
    ("snapshot_id", _L),
    ("capture_id", _I),
    ("entity_num", _L),
    ("kind", _S),
    ("page_no", _I),
    ("row_pos", _I),
    ("captured_at", _TS),
    ("html", _S),
)

# The 44 written ledger columns, in table order.
LEDGER_WRITTEN: tuple[tuple[str, T.DataType], ...] = (
    ("entity_num", _L),
    ("principal_debtor", _S),
    ("debtor", _S),
    ("payment_regime", _S),
    ("small_claim_law", _S),
    ("list_available", _B),
    ("record_no", _I),
    ("page_no", _I),
    ("row_pos", _I),
    ("claim_no", _S),
    ("due", _S),
    ("nature", _S),
    ("sei_no", _S),
    ("eproc_no", _S),
    ("creditor", _S),
    ("protocol", _S),
    ("claim_status", _S),
    ("enforcement_no", _S),
    ("has_subtable", _B),
    ("sub_queue_rank", _S),
    ("sub_open_rank", _S),
    ("sub_face_value", _S),
    ("sub_enforcement_case", _S),
    ("sub_sei_case", _S),
    ("sub_eproc_case", _S),
    ("sub_origin", _S),
    ("sub_action", _S),
    ("sub_settlement", _S),
    ("sub_protocol_time", _S),
    ("sub_protocol_ref", _S),
    ("principal_creditor", _S),
    ("claim_no_and_nature", _S),
    ("due_year", _S),
    ("eproc_case", _S),
    ("face_value", _S),
    ("settlement_date", _S),
    ("protocol_time", _S),
    ("protocol_ref", _S),
    ("enforcement_case", _S),
    ("sei_case", _S),
    ("origin", _S),
    ("action", _S),
    ("beneficiaries", _S),
    ("sub_rows_text", _S),
)

LEDGER_WRITTEN_NAMES: tuple[str, ...] = tuple(n for n, _ in LEDGER_WRITTEN)

CLAIM_LEDGER = _struct(("id", _L), *LEDGER_WRITTEN, ("created_at", _TS))

# Ledger rows produced from captured pages also carry the crawl they came from.
INGESTED_LEDGER = _struct(("id", _L), ("capture_id", _I), *LEDGER_WRITTEN, ("created_at", _TS))

DECLARED_TOTALS_LOG = _struct(
    ("seq", _L),
    ("entity_num", _L),
    ("principal_debtor", _S),
    ("debtor", _S),
    ("declared_total", _L),
    ("extracted_at", _TS),
    ("worker_id", _S),
)

PROGRESS_EVENTS = _struct(
    ("seq", _L),
    ("entity_num", _L),
    ("ts", _TS),
    ("event", _S),
    ("worker_id", _S),
    ("page_no", _I),
    ("rows_extracted", _L),
)

CONTROL_ROWS = _struct(
    ("id", _L),
    ("entity_num", _L),
    ("principal_debtor", _S),
    ("status", _S),
    ("worker_id", _S),
    ("started_at", _TS),
    ("finished_at", _TS),
    ("last_page", _I),
    ("rows_extracted", _L),
    ("validated", _B),
    ("validation_worker_id", _S),
)

CRAWL_ATTEMPTS = _struct(
    ("attempt_id", _L),
    ("capture_id", _I),
    ("entity_num", _L),
    ("started_at", _TS),
    ("ended_at", _TS),
    ("worker_id", _S),
    ("crawler_version", _S),
)

TABLES: dict[str, T.StructType] = {
    "page_captures": PAGE_CAPTURES,
    "claim_ledger": CLAIM_LEDGER,
    "declared_totals_log": DECLARED_TOTALS_LOG,
    "progress_events": PROGRESS_EVENTS,
    "control_rows": CONTROL_ROWS,
    "crawl_attempts": CRAWL_ATTEMPTS,
}
