"""Plain SQL statements of the ledger, log and queue jobs, for checking them on another engine.

Each constant is a self-contained query over tables named claim_ledger,
declared_totals_log, progress_events, control_rows and page_captures, and
states what the matching Spark job returns.
"""

from claimlens import schemas
from claimlens.operators.audit_sql import AUDIT_BASE_SQL

SCAN_LEDGER_SQL = "SELECT * FROM claim_ledger"

SCAN_SNAPSHOTS_SQL = "SELECT * FROM page_captures"

CURRENT_DECLARED_TOTALS_SQL = """
SELECT entity_num, principal_debtor, debtor, declared_total, extracted_at, worker_id, seq
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_num ORDER BY extracted_at DESC, seq DESC) AS rn
      FROM declared_totals_log WHERE declared_total IS NOT NULL) t
WHERE rn = 1
"""

DECLARED_TOTAL_CHANGES_SQL = """
SELECT entity_num, seq, extracted_at, declared_total, previous_total,
       declared_total - previous_total AS delta
FROM (SELECT *, LAG(declared_total) OVER w AS previous_total, ROW_NUMBER() OVER w AS i
      FROM declared_totals_log WHERE declared_total IS NOT NULL
      WINDOW w AS (PARTITION BY entity_num ORDER BY extracted_at, seq)) t
WHERE i = 1 OR declared_total <> previous_total
"""

RECONCILE_TOTALS_SQL = f"""
WITH {AUDIT_BASE_SQL},
cur AS ({CURRENT_DECLARED_TOTALS_SQL}),
saved AS (SELECT entity_num, COUNT(*) AS n FROM claim_ledger GROUP BY entity_num),
items AS (SELECT entity_num, COUNT(*) AS n
          FROM (SELECT DISTINCT entity_num, debtor, claim_no, sei, protocol FROM base) d GROUP BY entity_num),
ents AS (SELECT entity_num FROM cur UNION SELECT entity_num FROM saved UNION SELECT entity_num FROM items)
SELECT e.entity_num, cur.declared_total,
       CAST(COALESCE(saved.n, 0) AS BIGINT) AS saved_rows,
       CAST(COALESCE(items.n, 0) AS BIGINT) AS distinct_items,
       COALESCE(items.n, 0) - cur.declared_total AS difference,
       CASE WHEN cur.declared_total IS NULL THEN 'undeclared'
            WHEN COALESCE(items.n, 0) = cur.declared_total THEN 'match'
            WHEN COALESCE(items.n, 0) < cur.declared_total THEN 'short'
            ELSE 'excess' END AS class
FROM ents e LEFT JOIN cur USING (entity_num) LEFT JOIN saved USING (entity_num)
     LEFT JOIN items USING (entity_num)
"""


def _latest_field(name: str, value: str, events: str) -> str:
    return f"""
{name} AS (SELECT entity_num, v AS {name} FROM (
   SELECT entity_num, {value} AS v, ROW_NUMBER() OVER (PARTITION BY entity_num ORDER BY seq DESC) AS rn
   FROM ev WHERE event IN ({events})) t WHERE rn = 1)"""


_STATUS_FIELDS = ",".join(
    [
        _latest_field(
            "status",
            "CASE event WHEN 'claimed' THEN 'processando' WHEN 'finished' THEN 'processada' ELSE 'erro' END",
            "'claimed', 'finished', 'failed'",
        ),
        _latest_field("worker_id", "worker_id", "'claimed'"),
        _latest_field("started_at", "ts", "'claimed'"),
        _latest_field("finished_at", "ts", "'finished'"),
        _latest_field("last_page", "page_no", "'page_saved'"),
        _latest_field("rows_extracted", "rows_extracted", "'finished'"),
        _latest_field("validated", "TRUE", "'validated'"),
        _latest_field(
            "validation_holder",
            "CASE WHEN event = 'validation_claimed' THEN worker_id END",
            "'validation_claimed', 'validated', 'validation_released'",
        ),
    ]
)


def _entity_status_sql(entities: str) -> str:
    joins = " ".join(
        f"LEFT JOIN {f} USING (entity_num)"
        for f in ("status", "worker_id", "started_at", "finished_at", "last_page", "rows_extracted", "validated",
                  "validation_holder")
    )
    return f"""
WITH ev AS (SELECT DISTINCT * FROM progress_events),
ents AS ({entities}),
{_STATUS_FIELDS}
SELECT ents.entity_num, COALESCE(status.status, 'pendente') AS status, worker_id.worker_id,
       started_at.started_at, finished_at.finished_at, last_page.last_page,
       rows_extracted.rows_extracted, validated.validated, validation_holder.validation_holder
FROM ents {joins}
"""


ENTITY_STATUS_SQL = _entity_status_sql(
    "SELECT entity_num FROM control_rows UNION SELECT entity_num FROM progress_events"
)

STREAM_ENTITY_STATUS_SQL = _entity_status_sql("SELECT DISTINCT entity_num FROM progress_events")

EXTRACTION_BACKLOG_SQL = """
SELECT id, entity_num, principal_debtor, CAST(COALESCE(last_page, 0) + 1 AS INTEGER) AS start_page,
       ROW_NUMBER() OVER (ORDER BY id) AS queue_rank
FROM control_rows WHERE status = 'pendente'
"""

VALIDATION_BACKLOG_SQL = """
SELECT id, entity_num, principal_debtor, status, ROW_NUMBER() OVER (ORDER BY id) AS queue_rank
FROM control_rows
WHERE (validated IS NULL OR NOT validated) AND validation_worker_id IS NULL
"""

QUEUE_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS entities, CAST(COALESCE(SUM(rows_extracted), 0) AS BIGINT) AS rows_extracted,
       COUNT(*) FILTER (WHERE validated) AS validations_done
FROM control_rows GROUP BY status
"""

_RESUME_COLUMNS = """
CAST(CASE WHEN row_pos IS NOT NULL THEN (row_pos + 1) // 15 + 1 ELSE page_no END AS INTEGER) AS resume_page,
CAST(CASE WHEN row_pos IS NOT NULL THEN (row_pos + 1) % 15 ELSE 0 END AS INTEGER) AS resume_row
"""

RESUME_POINTS_SQL = f"""
SELECT entity_num, id AS last_id, {_RESUME_COLUMNS}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_num ORDER BY id DESC) AS rn FROM claim_ledger) t
WHERE rn = 1 AND (row_pos IS NOT NULL OR page_no IS NOT NULL)
"""

RESUME_POINTS_GLOBAL_SQL = f"""
SELECT entity_num, id AS last_id, {_RESUME_COLUMNS}
FROM (SELECT * FROM claim_ledger ORDER BY id DESC LIMIT 1) t
WHERE row_pos IS NOT NULL OR page_no IS NOT NULL
"""

WORKER_THROUGHPUT_SQL = """
SELECT worker_id, date_trunc('hour', ts) AS hour,
       COUNT(DISTINCT seq) FILTER (WHERE event = 'page_saved') AS pages_saved,
       COUNT(DISTINCT seq) FILTER (WHERE event = 'finished') AS entities_finished
FROM progress_events WHERE event IN ('page_saved', 'finished')
GROUP BY worker_id, date_trunc('hour', ts)
"""

ENTITY_RUN_DURATIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM progress_events
            WHERE event NOT IN ('validation_claimed', 'validated', 'validation_released')),
r AS (SELECT * FROM (
        SELECT *, SUM(CASE WHEN event = 'claimed' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY entity_num ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_no
        FROM ev) t WHERE run_no > 0),
c AS (SELECT entity_num, run_no, worker_id, ts AS started_at FROM r WHERE event = 'claimed'),
e AS (SELECT entity_num, run_no, event, ts FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_num, run_no ORDER BY seq) AS k
        FROM r WHERE event IN ('finished', 'failed')) t WHERE k = 1),
p AS (SELECT entity_num, run_no, COUNT(DISTINCT page_no) FILTER (WHERE event = 'page_saved') AS pages
      FROM r GROUP BY entity_num, run_no)
SELECT c.entity_num, CAST(c.run_no AS INTEGER) AS run_no, c.worker_id, c.started_at, e.ts AS ended_at,
       (epoch_us(e.ts) - epoch_us(c.started_at)) / 1e6 AS seconds,
       CAST(p.pages AS BIGINT) AS pages, COALESCE(e.event, 'open') AS outcome
FROM c JOIN p USING (entity_num, run_no) LEFT JOIN e USING (entity_num, run_no)
"""

_CANONICAL = f"""
WITH {AUDIT_BASE_SQL}
SELECT * FROM (
  SELECT b.*, l.due, l.nature, l.creditor,
         ROW_NUMBER() OVER (PARTITION BY b.debtor, b.claim_no, b.sei, b.protocol ORDER BY b.id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY b.debtor, b.claim_no, b.sei, b.protocol) AS times_saved
  FROM base b JOIN claim_ledger l ON l.id = b.id) t
WHERE rn = 1
"""

CANONICAL_CLAIMS_SQL = f"""
SELECT debtor, claim_no, sei, protocol, id, entity_num, page_no, row_pos, rank_no, amount_text,
       created_at, times_saved
FROM ({_CANONICAL}) c
"""

_AMOUNT = r"""CASE WHEN regexp_full_match(replace(regexp_replace(replace(amount_text, 'R$', ''),
     '[\s\x{00A0}\x{2007}\x{202F}.]', '', 'g'), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
  THEN TRY_CAST(replace(regexp_replace(replace(amount_text, 'R$', ''),
     '[\s\x{00A0}\x{2007}\x{202F}.]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) END"""

FACE_VALUE_TOTALS_SQL = f"""
SELECT entity_num, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_amount,
       CAST(MAX(amount) AS DECIMAL(18, 2)) AS max_amount, COUNT(*) FILTER (WHERE amount IS NULL) AS unparsed
FROM (SELECT entity_num, {_AMOUNT} AS amount FROM ({_CANONICAL}) c) a
GROUP BY entity_num
"""

DUE_YEAR_BACKLOG_SQL = f"""
SELECT entity_num, due, nature, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(20, 2)) AS amount,
       COUNT(*) FILTER (WHERE amount IS NULL) AS unparsed
FROM (SELECT entity_num, NULLIF(trim(due, ' '), '') AS due, NULLIF(trim(nature, ' '), '') AS nature,
             {_AMOUNT} AS amount FROM ({_CANONICAL}) c) a
GROUP BY entity_num, due, nature
"""

TOP_CREDITORS_SQL = f"""
SELECT creditor_key, MIN(creditor) AS any_name, COUNT(*) AS claims, COUNT(DISTINCT debtor) AS debtors
FROM (SELECT debtor, trim(creditor) AS creditor,
             trim(regexp_replace(lower(nfc_normalize(trim(creditor))), '\\s+', ' ', 'g')) AS creditor_key
      FROM ({_CANONICAL}) c WHERE creditor IS NOT NULL AND trim(creditor) <> '') k
GROUP BY creditor_key
ORDER BY claims DESC, creditor_key ASC
LIMIT 100
"""

DISTINCT_ITEMS_BY_ENTITY_SQL = f"""
WITH {AUDIT_BASE_SQL}
SELECT entity_num, COUNT(*) AS approx_items
FROM (SELECT DISTINCT entity_num, debtor, claim_no, sei, protocol FROM base) d GROUP BY entity_num
"""


def _fill_rate_select(name: str, is_text: bool) -> str:
    stripped = rf"regexp_replace({name}, '^[\s\x{{00A0}}\x{{2007}}\x{{202F}}]+|[\s\x{{00A0}}\x{{2007}}\x{{202F}}]+$', '', 'g')"
    blank = f"COUNT(*) FILTER (WHERE {stripped} = '')" if is_text else "0"
    placeholder = f"COUNT(*) FILTER (WHERE {stripped} = 'N/A')" if is_text else "0"
    return f"""
SELECT entity_num, '{name}' AS column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count,
       CAST({blank} AS BIGINT) AS blank_count, CAST({placeholder} AS BIGINT) AS placeholder_count
FROM claim_ledger GROUP BY entity_num"""


LEDGER_FILL_RATES_SQL = (
    "SELECT *, rows - null_count - blank_count - placeholder_count AS filled FROM ("
    + " UNION ALL ".join(
        _fill_rate_select(n, t.typeName() == "string") for n, t in schemas.LEDGER_WRITTEN
    )
    + ") f"
)

APPEND_EVOLVING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN created_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN NULL ELSE {f.name} END AS {f.name}"
    if f.name in ("sub_rows_text", "beneficiaries")
    else f.name
    for f in schemas.CLAIM_LEDGER.fields
) + " FROM claim_ledger"

REPEATED_PAGE_CAPTURES_SQL = """
SELECT capture_id, entity_num, kind, page_no, row_pos, COUNT(*) AS copies,
       COUNT(DISTINCT html) AS distinct_html, MIN(captured_at) AS first_at, MAX(captured_at) AS last_at
FROM page_captures GROUP BY capture_id, entity_num, kind, page_no, row_pos HAVING COUNT(*) > 1
"""


def _width_length(name: str, type_name: str) -> str:
    if type_name == "string":
        return f"MAX(CASE WHEN {name} <> '' THEN length({name}) END)"
    if type_name == "boolean":
        return f"MAX(CASE WHEN {name} THEN 4 END)"
    if type_name == "timestamp":
        return f"MAX(CASE WHEN {name} IS NOT NULL THEN CASE WHEN epoch_us({name}) % 1000000 <> 0 THEN 26 ELSE 19 END END)"
    return f"MAX(CASE WHEN {name} <> 0 THEN length(CAST({name} AS VARCHAR)) END)"


COLUMN_WIDTH_PROFILE_SQL = (
    "SELECT column_name, CAST(greatest(length(column_name), COALESCE(m, 0)) AS INTEGER) AS max_length, "
    "CAST(least(greatest(length(column_name), COALESCE(m, 0)) + 2, 50) AS INTEGER) AS width FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f.name}' AS column_name, {_width_length(f.name, f.dataType.typeName())} AS m FROM claim_ledger"
        for f in schemas.CLAIM_LEDGER.fields
    )
    + ") w"
)

STALLED_ENTITIES_SQL = f"""
WITH st AS ({ENTITY_STATUS_SQL}),
last AS (SELECT entity_num, MAX(ts) AS last_event_at FROM progress_events GROUP BY entity_num),
latest_event AS (SELECT MAX(ts) AS t FROM progress_events)
SELECT st.entity_num, st.worker_id, st.last_page, last.last_event_at,
       CAST(floor((epoch_us(latest_event.t) - epoch_us(last.last_event_at)) / 60000000.0) AS BIGINT) AS idle_minutes
FROM st JOIN last USING (entity_num), latest_event
WHERE st.status = 'processando' AND last.last_event_at <= latest_event.t - INTERVAL 6 HOURS
"""
